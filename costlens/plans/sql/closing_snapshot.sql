WITH closes AS (SELECT CAST(UsageDate AS DATE) AS d, max(UsageDate) AS t FROM cost_fact WHERE UsageDate IS NOT NULL GROUP BY 1)
SELECT * REPLACE (CAST("UsageDate" AS TIMESTAMP) AS "UsageDate") FROM (
SELECT f.Id, f.PreTaxCost, f.Pct_Change, f.PrevisaoProxima, f.UsageDate
FROM cost_fact f JOIN closes c ON f.UsageDate = c.t
) naive
