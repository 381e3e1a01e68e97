WITH lines AS (
  SELECT DISTINCT PreTaxCost, UsageDate, ResourceGroup, ResourceId, Currency FROM archive_lines
),
archived AS (
  SELECT ResourceId, CAST(try_strptime(CAST(UsageDate AS VARCHAR), '%Y%m%d') AS DATE) AS usage_day, sum(PreTaxCost) AS cost
  FROM lines
  WHERE ResourceId IS NOT NULL AND length(CAST(UsageDate AS VARCHAR)) = 8 AND try_strptime(CAST(UsageDate AS VARCHAR), '%Y%m%d') IS NOT NULL
  GROUP BY ALL
),
polled AS (
{daily_resource_cost}
)
SELECT coalesce(a.ResourceId, p.ResourceId) AS ResourceId, coalesce(a.usage_day, p.usage_day) AS usage_day,
       a.cost AS archived_cost, p.PreTaxCost AS polled_cost,
       CASE WHEN p.ResourceId IS NULL THEN 'archive_only' WHEN a.ResourceId IS NULL THEN 'polls_only'
            WHEN (a.cost IS NULL AND p.PreTaxCost IS NULL) OR abs(a.cost - p.PreTaxCost) < 0.01 THEN 'equal' ELSE 'differs' END AS status
FROM archived a FULL JOIN polled p ON a.ResourceId = p.ResourceId AND a.usage_day = p.usage_day
