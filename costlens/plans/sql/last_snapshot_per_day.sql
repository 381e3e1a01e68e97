WITH chosen AS (
  SELECT * FROM (
    SELECT f.*, CAST(UsageDate AS DATE) AS usage_day,
           row_number() OVER (PARTITION BY Id, CAST(UsageDate AS DATE)
                              ORDER BY UsageDate DESC NULLS LAST, PreTaxCost DESC NULLS LAST,
                                       Pct_Change DESC NULLS LAST, PrevisaoProxima DESC NULLS LAST) AS rn
    FROM cost_fact f) t
  WHERE rn = 1
)
SELECT * REPLACE (CAST("UsageDate" AS TIMESTAMP) AS "UsageDate") FROM (
SELECT Id, usage_day, PreTaxCost, Pct_Change, PrevisaoProxima, UsageDate FROM chosen
) naive
