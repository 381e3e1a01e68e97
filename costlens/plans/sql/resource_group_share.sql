WITH totals AS (
  WITH chosen AS (
    SELECT * FROM (
      SELECT f.*, CAST(UsageDate AS DATE) AS usage_day,
             row_number() OVER (PARTITION BY Id, CAST(UsageDate AS DATE)
                                ORDER BY UsageDate DESC NULLS LAST, PreTaxCost DESC NULLS LAST,
                                         Pct_Change DESC NULLS LAST, PrevisaoProxima DESC NULLS LAST) AS rn
      FROM cost_fact f) t
    WHERE rn = 1
  )
  SELECT d.ResourceGroup AS resourcegroup, sum(c.PreTaxCost) AS total_pretaxcost
  FROM chosen c LEFT JOIN resource_dim d ON c.Id = d.Id
  GROUP BY d.ResourceGroup
),
grand AS (SELECT sum(total_pretaxcost) AS g FROM totals)
SELECT resourcegroup, total_pretaxcost,
       CASE WHEN g IS NULL OR g = 0 OR total_pretaxcost IS NULL THEN NULL ELSE total_pretaxcost / g END AS share
FROM totals, grand
