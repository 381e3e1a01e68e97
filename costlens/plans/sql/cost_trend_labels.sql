SELECT * REPLACE (CAST("UsageDate" AS TIMESTAMP) AS "UsageDate") FROM (
SELECT Id, PreTaxCost, Pct_Change, PrevisaoProxima, UsageDate, CASE WHEN Pct_Change > 0 THEN 'Subindo' WHEN Pct_Change < 0 THEN 'Descendo' ELSE 'Estável' END AS TendenciaCusto FROM cost_fact
) naive
