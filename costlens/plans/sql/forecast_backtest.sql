WITH pts AS (
  SELECT Id, epoch(UsageDate) AS x, PreTaxCost AS y FROM cost_fact WHERE UsageDate IS NOT NULL AND PreTaxCost IS NOT NULL
),
rel AS (SELECT Id, x - min(x) OVER (PARTITION BY Id) AS dx, y FROM pts),
prior AS (
  SELECT Id, dx, y,
         count(*) OVER w AS n, sum(dx) OVER w AS sx, sum(y) OVER w AS sy, sum(dx * dx) OVER w AS sxx,
         sum(dx * y) OVER w AS sxy, min(dx) OVER w AS lo, max(dx) OVER w AS hi
  FROM rel
  WINDOW w AS (PARTITION BY Id ORDER BY dx, y ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
pred AS (
  SELECT Id, y - CASE WHEN n < 2 THEN NULL
                      WHEN lo = hi THEN sy / n
                      ELSE sy / n + (sxy - sx * sy / n) / (sxx - sx * sx / n) * (dx - sx / n) END AS err
  FROM prior
),
scored AS (SELECT Id, count(err) AS n_predictions, avg(abs(err)) AS mean_abs_error, avg(err) AS mean_error FROM pred GROUP BY Id)
SELECT i.Id, coalesce(s.n_predictions, 0) AS n_predictions, s.mean_abs_error, s.mean_error
FROM (SELECT DISTINCT Id FROM cost_fact) i LEFT JOIN scored s ON i.Id = s.Id
