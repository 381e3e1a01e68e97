WITH closes AS (SELECT CAST(UsageDate AS DATE) AS d, max(UsageDate) AS t FROM cost_fact WHERE UsageDate IS NOT NULL GROUP BY 1)
SELECT c.d AS usagedate, sum(f.PreTaxCost) AS pretaxcost_sum
FROM closes c JOIN cost_fact f ON f.UsageDate = c.t
GROUP BY c.d
