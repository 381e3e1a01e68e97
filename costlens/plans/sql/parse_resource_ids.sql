SELECT DISTINCT ResourceId, regexp_extract(ResourceId, '/subscriptions/([^/]+)/resourcegroups', 1) AS SubscriptionId, regexp_extract(ResourceId, '/providers/([^/]+)/', 1) AS Provider,
       CASE WHEN ResourceId IS NULL THEN NULL WHEN strpos(ResourceId, '/') > 0 THEN string_split(ResourceId, '/')[-1] ELSE '' END AS ResourceName
FROM bronze_store WHERE ResourceId IS NOT NULL
