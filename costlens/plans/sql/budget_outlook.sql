WITH bounds AS (
  SELECT min(CAST(UsageDate AS DATE)) AS first_day, max(CAST(UsageDate AS DATE)) AS latest FROM cost_fact
),
chosen AS (
  SELECT * FROM (
    SELECT f.*, CAST(UsageDate AS DATE) AS usage_day,
           row_number() OVER (PARTITION BY Id, CAST(UsageDate AS DATE)
                              ORDER BY UsageDate DESC, PreTaxCost DESC NULLS LAST,
                                       Pct_Change DESC NULLS LAST, PrevisaoProxima DESC NULLS LAST) AS rn
    FROM cost_fact f WHERE UsageDate IS NOT NULL) t
  WHERE rn = 1 AND usage_day < (SELECT latest FROM bounds)
),
daily AS (
  SELECT d.ResourceGroup, c.usage_day, sum(coalesce(c.PreTaxCost, 0.0)) AS cost
  FROM chosen c LEFT JOIN resource_dim d ON c.Id = d.Id
  GROUP BY ALL
),
days AS (
  SELECT CAST(unnest(generate_series(first_day, latest - 1, INTERVAL 1 DAY)) AS DATE) AS usage_day FROM bounds
),
filled AS (
  SELECT g.ResourceGroup, date_diff('day', (SELECT first_day FROM bounds), s.usage_day) AS x, coalesce(d.cost, 0.0) AS y
  FROM (SELECT DISTINCT ResourceGroup FROM daily) g CROSS JOIN days s
  LEFT JOIN daily d ON d.ResourceGroup IS NOT DISTINCT FROM g.ResourceGroup AND d.usage_day = s.usage_day
)
SELECT ResourceGroup AS resourcegroup, sum(y) AS total_cost,
       CASE WHEN count(*) >= 2 THEN 30 * (regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 15.5)) END AS forecast_cost
FROM filled
GROUP BY ResourceGroup
