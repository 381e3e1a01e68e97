WITH pts AS (
  SELECT Id, epoch(UsageDate) AS x, PreTaxCost AS y FROM cost_fact WHERE UsageDate IS NOT NULL AND PreTaxCost IS NOT NULL
),
rel AS (SELECT Id, x - min(x) OVER (PARTITION BY Id) AS dx, y FROM pts),
fc AS (SELECT Id, count(*) AS n, max(dx) AS hi, avg(y) AS my, avg(dx) AS mx, regr_slope(y, dx) AS slope FROM rel GROUP BY Id)
SELECT i.Id, coalesce(f.n, 0) AS n_points,
       CASE WHEN f.n IS NULL OR f.n < 2 THEN NULL WHEN f.hi = 0 THEN f.my ELSE f.my + f.slope * (f.hi + 600 - f.mx) END AS PrevisaoProxima
FROM (SELECT DISTINCT Id FROM cost_fact) i LEFT JOIN fc f ON i.Id = f.Id
