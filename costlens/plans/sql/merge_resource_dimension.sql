WITH incoming AS (
{resource_dimension}
),
known AS (
  SELECT d.Id, d.ResourceName, d.SubscriptionId, d.ResourceGroup,
         CASE WHEN i.Id IS NULL THEN d.Provider ELSE i.Provider END AS Provider, CASE WHEN i.Id IS NULL THEN d.StatusRecourse ELSE i.StatusRecourse END AS StatusRecourse, CASE WHEN i.Id IS NULL THEN d.Currency ELSE i.Currency END AS Currency, CASE WHEN i.Id IS NULL THEN d.TendenciaCusto ELSE i.TendenciaCusto END AS TendenciaCusto
  FROM resource_dim d LEFT JOIN incoming i
    ON d.ResourceName IS NOT DISTINCT FROM i.ResourceName AND d.SubscriptionId IS NOT DISTINCT FROM i.SubscriptionId AND d.ResourceGroup IS NOT DISTINCT FROM i.ResourceGroup
),
added AS (
  SELECT row_number() OVER (ORDER BY concat_ws('_', ResourceName, SubscriptionId, ResourceGroup), ResourceName NULLS FIRST, SubscriptionId NULLS FIRST, ResourceGroup NULLS FIRST)
           + greatest(coalesce((SELECT max(Id) FROM resource_dim), 0), coalesce((SELECT max(Id) FROM cost_fact), 0)) AS Id,
         ResourceName, SubscriptionId, ResourceGroup, Provider, StatusRecourse, Currency, TendenciaCusto
  FROM incoming i
  WHERE NOT EXISTS (SELECT 1 FROM resource_dim d WHERE d.ResourceName IS NOT DISTINCT FROM i.ResourceName AND d.SubscriptionId IS NOT DISTINCT FROM i.SubscriptionId AND d.ResourceGroup IS NOT DISTINCT FROM i.ResourceGroup)
)
SELECT * FROM known UNION ALL SELECT * FROM added
