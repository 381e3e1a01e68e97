SELECT * REPLACE (CAST("UsageDate" AS TIMESTAMP) AS "UsageDate") FROM (
SELECT f.Id, f.PreTaxCost, f.Pct_Change, f.PrevisaoProxima, f.UsageDate
FROM cost_fact f JOIN (SELECT Id, max(UsageDate) AS m FROM cost_fact GROUP BY Id) x ON f.Id = x.Id AND f.UsageDate = x.m
) naive
