WITH t AS (
  SELECT DISTINCT CASE WHEN ResourceId IS NULL THEN NULL WHEN strpos(ResourceId, '/') > 0 THEN string_split(ResourceId, '/')[-1] ELSE '' END AS ResourceName, regexp_extract(ResourceId, '/subscriptions/([^/]+)/resourcegroups', 1) AS SubscriptionId, ResourceGroup
  FROM bronze_store WHERE ResourceId IS NOT NULL
)
SELECT ResourceName, count(*) AS n_triples, list_sort(list_distinct(list(ResourceGroup))) AS groups
FROM t GROUP BY ResourceName HAVING count(*) >= 2
