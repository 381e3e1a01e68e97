SELECT * REPLACE (CAST("UsageDate" AS TIMESTAMP) AS "UsageDate") FROM (
SELECT f.Id, f.PreTaxCost, f.Pct_Change, f.PrevisaoProxima, f.UsageDate, d.ResourceName, d.SubscriptionId,
       d.ResourceGroup, d.Provider, d.StatusRecourse, d.Currency, d.TendenciaCusto
FROM cost_fact f LEFT JOIN resource_dim d ON f.Id = d.Id
) naive
