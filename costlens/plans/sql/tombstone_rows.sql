WITH obs AS (SELECT regexp_extract(ResourceId, '/subscriptions/([^/]+)/resourcegroups', 1) AS SubscriptionId,
         ResourceGroup,
         regexp_extract(ResourceId, '/providers/([^/]+)/', 1) AS Provider,
         CASE WHEN ResourceId IS NULL THEN NULL WHEN strpos(ResourceId, '/') > 0 THEN string_split(ResourceId, '/')[-1] ELSE '' END AS ResourceName,
         PreTaxCost,
         Currency,
         CASE WHEN regexp_full_match(UsageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(UsageDate, '%Y-%m-%dT%H:%M') END AS UsageDate,
         TRY_CAST(data_ref AS DATE) AS data_ref
  FROM bronze_store),
active AS (SELECT DISTINCT ResourceName FROM obs WHERE UsageDate = (SELECT max(UsageDate) FROM obs)),
last_obs AS (
  SELECT o.* FROM obs o
  JOIN (SELECT ResourceName, max(UsageDate) AS m FROM obs GROUP BY ResourceName) x
    ON o.ResourceName IS NOT DISTINCT FROM x.ResourceName AND o.UsageDate = x.m
)
SELECT ResourceName, SubscriptionId, ResourceGroup, Provider, CAST(0.0 AS DOUBLE) AS PreTaxCost, Currency,
       CAST(CAST(UsageDate AS DATE) + 1 AS TIMESTAMP) AS UsageDate, CAST(UsageDate AS DATE) + 1 AS data_ref
FROM last_obs l
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.ResourceName IS NOT DISTINCT FROM l.ResourceName)
