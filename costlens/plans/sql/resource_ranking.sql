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
  SELECT d.ResourceName AS resourcename, sum(c.PreTaxCost) AS total_pretaxcost
  FROM chosen c LEFT JOIN resource_dim d ON c.Id = d.Id
  GROUP BY d.ResourceName
)
SELECT resourcename, total_pretaxcost,
       CAST(row_number() OVER (ORDER BY total_pretaxcost DESC NULLS LAST, resourcename ASC NULLS LAST) AS INTEGER) AS position
FROM totals
