WITH gold AS (
  SELECT CASE WHEN ResourceId IS NULL THEN NULL WHEN strpos(ResourceId, '/') > 0 THEN string_split(ResourceId, '/')[-1] ELSE '' END AS ResourceName, regexp_extract(ResourceId, '/subscriptions/([^/]+)/resourcegroups', 1) AS SubscriptionId, ResourceGroup
  FROM bronze_store WHERE ResourceId IS NOT NULL
),
ids AS (
  SELECT row_number() OVER (ORDER BY concat_ws('_', ResourceName, SubscriptionId, ResourceGroup),
                                     ResourceName NULLS FIRST, SubscriptionId NULLS FIRST, ResourceGroup NULLS FIRST) AS Id,
         ResourceName, SubscriptionId, ResourceGroup
  FROM (SELECT DISTINCT ResourceName, SubscriptionId, ResourceGroup FROM gold) t
)
SELECT Id, ResourceName, SubscriptionId, ResourceGroup FROM ids
