WITH obs AS (SELECT regexp_extract(ResourceId, '/subscriptions/([^/]+)/resourcegroups', 1) AS SubscriptionId,
         ResourceGroup,
         regexp_extract(ResourceId, '/providers/([^/]+)/', 1) AS Provider,
         CASE WHEN ResourceId IS NULL THEN NULL WHEN strpos(ResourceId, '/') > 0 THEN string_split(ResourceId, '/')[-1] ELSE '' END AS ResourceName,
         PreTaxCost,
         Currency,
         CASE WHEN regexp_full_match(UsageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(UsageDate, '%Y-%m-%dT%H:%M') END AS UsageDate,
         TRY_CAST(data_ref AS DATE) AS data_ref
  FROM bronze_store)
SELECT DISTINCT ResourceName FROM obs
WHERE ResourceName IS NOT NULL AND UsageDate = (SELECT max(UsageDate) FROM obs)
