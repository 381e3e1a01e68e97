WITH chosen AS (
  SELECT * FROM (
    SELECT f.*, CAST(UsageDate AS DATE) AS usage_day,
           row_number() OVER (PARTITION BY Id, CAST(UsageDate AS DATE)
                              ORDER BY UsageDate DESC NULLS LAST, PreTaxCost DESC NULLS LAST,
                                       Pct_Change DESC NULLS LAST, PrevisaoProxima DESC NULLS LAST) AS rn
    FROM cost_fact f) t
  WHERE rn = 1
),
stepped AS (
  SELECT Id, usage_day, PreTaxCost,
         lag(usage_day) OVER (PARTITION BY Id ORDER BY usage_day) AS previous_day,
         lag(PreTaxCost) OVER (PARTITION BY Id ORDER BY usage_day) AS previous_cost
  FROM chosen WHERE usage_day IS NOT NULL
)
SELECT *, PreTaxCost / previous_cost AS ratio FROM stepped
WHERE previous_cost > 0 AND PreTaxCost / previous_cost >= 2.0
