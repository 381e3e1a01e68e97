WITH r AS (
  SELECT CASE WHEN ResourceId IS NULL THEN NULL WHEN strpos(ResourceId, '/') > 0 THEN string_split(ResourceId, '/')[-1] ELSE '' END AS ResourceName, regexp_extract(ResourceId, '/subscriptions/([^/]+)/resourcegroups', 1) AS SubscriptionId, ResourceGroup, PreTaxCost,
         CASE WHEN regexp_full_match(UsageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(UsageDate, '%Y-%m-%dT%H:%M') END AS UsageDate
  FROM bronze_store WHERE ResourceId IS NOT NULL
),
v AS (SELECT * FROM r WHERE UsageDate IS NOT NULL),
daily AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (PARTITION BY ResourceName, SubscriptionId, ResourceGroup, CAST(UsageDate AS DATE)
                                   ORDER BY UsageDate DESC, PreTaxCost DESC NULLS LAST) AS rn
    FROM v) t WHERE rn = 1
),
newest AS (
  SELECT ResourceName, SubscriptionId, ResourceGroup FROM (
    SELECT v.*, row_number() OVER (PARTITION BY ResourceName
                                   ORDER BY UsageDate DESC, PreTaxCost DESC NULLS LAST,
                                            SubscriptionId NULLS FIRST, ResourceGroup NULLS FIRST) AS rn
    FROM v) t WHERE rn = 1
)
SELECT CASE WHEN n.ResourceName IS NOT NULL THEN d.ResourceGroup END AS resourcegroup,
       sum(d.PreTaxCost) AS total_pretaxcost
FROM daily d
LEFT JOIN newest n
  ON d.ResourceName = n.ResourceName AND d.SubscriptionId IS NOT DISTINCT FROM n.SubscriptionId
 AND d.ResourceGroup IS NOT DISTINCT FROM n.ResourceGroup
GROUP BY 1
