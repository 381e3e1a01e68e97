SELECT * REPLACE (CAST("UsageDate" AS TIMESTAMP) AS "UsageDate") FROM (
SELECT d.Id, d.ResourceName, d.SubscriptionId, d.ResourceGroup, d.Provider, d.StatusRecourse, d.Currency,
       d.TendenciaCusto, f.PreTaxCost, f.Pct_Change, f.PrevisaoProxima, f.UsageDate
FROM resource_dim d LEFT JOIN cost_fact f ON d.Id = f.Id
) naive
