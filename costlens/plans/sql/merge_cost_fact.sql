WITH gold AS (
{enrich_gold}
),
dimension AS (
{merge_resource_dimension}
),
triples AS (
  SELECT DISTINCT ResourceName, SubscriptionId, ResourceGroup FROM gold
),
known AS (
  SELECT t.*, (SELECT min(d.Id) FROM dimension d WHERE d.ResourceName IS NOT DISTINCT FROM t.ResourceName AND d.SubscriptionId IS NOT DISTINCT FROM t.SubscriptionId AND d.ResourceGroup IS NOT DISTINCT FROM t.ResourceGroup) AS Id FROM triples t
),
ids AS (
  SELECT * FROM known WHERE Id IS NOT NULL
  UNION ALL
  SELECT ResourceName, SubscriptionId, ResourceGroup,
         row_number() OVER (ORDER BY concat_ws('_', ResourceName, SubscriptionId, ResourceGroup), ResourceName NULLS FIRST, SubscriptionId NULLS FIRST, ResourceGroup NULLS FIRST)
           + greatest(coalesce((SELECT max(Id) FROM dimension), 0), coalesce((SELECT max(Id) FROM cost_fact), 0)) AS Id
  FROM known WHERE Id IS NULL
)
SELECT i.Id, g.PreTaxCost, g.Pct_Change, g.PrevisaoProxima, g.UsageDate
FROM gold g JOIN ids i ON g.ResourceName IS NOT DISTINCT FROM i.ResourceName AND g.SubscriptionId IS NOT DISTINCT FROM i.SubscriptionId AND g.ResourceGroup IS NOT DISTINCT FROM i.ResourceGroup
UNION ALL
SELECT Id, PreTaxCost, Pct_Change, PrevisaoProxima, UsageDate FROM cost_fact
WHERE NOT EXISTS (SELECT 1 FROM gold)
   OR UsageDate < (SELECT min(UsageDate) FROM gold) OR UsageDate > (SELECT max(UsageDate) FROM gold)
