WITH chosen AS (
  SELECT * FROM (
    SELECT f.*, CAST(UsageDate AS DATE) AS usage_day,
           row_number() OVER (PARTITION BY Id, CAST(UsageDate AS DATE)
                              ORDER BY UsageDate DESC NULLS LAST, PreTaxCost DESC NULLS LAST,
                                       Pct_Change DESC NULLS LAST, PrevisaoProxima DESC NULLS LAST) AS rn
    FROM cost_fact f) t
  WHERE rn = 1
)
SELECT d.Provider, c.usage_day, sum(c.PreTaxCost) AS total_cost, count(DISTINCT c.Id) AS n_resources
FROM chosen c LEFT JOIN resource_dim d ON c.Id = d.Id
WHERE c.usage_day IS NOT NULL
GROUP BY d.Provider, c.usage_day
