WITH daily AS (SELECT ResourceId, ResourceGroup, usage_day, coalesce(PreTaxCost, 0.0) AS cost FROM ({daily_resource_cost}) r),
paired AS (
  SELECT coalesce(n.usage_day, CAST(b.usage_day + INTERVAL 1 DAY AS DATE)) AS usage_day,
         CASE WHEN n.usage_day IS NULL THEN b.ResourceGroup ELSE n.ResourceGroup END AS ResourceGroup,
         n.cost AS now, b.cost AS before
  FROM daily n FULL JOIN daily b
    ON n.ResourceId = b.ResourceId AND coalesce('=' || n.ResourceGroup, '') = coalesce('=' || b.ResourceGroup, '')
   AND n.usage_day = CAST(b.usage_day + INTERVAL 1 DAY AS DATE)
)
SELECT usage_day, ResourceGroup,
       round(coalesce(sum(now), 0.0), 6) AS cost,
       round(coalesce(sum(before), 0.0), 6) AS previous_cost,
       round(coalesce(sum(now) FILTER (before IS NULL), 0.0), 6) AS new_cost,
       round(coalesce(-sum(before) FILTER (now IS NULL), 0.0), 6) AS stopped_cost,
       round(coalesce(sum(now - before), 0.0), 6) AS changed_cost
FROM paired
WHERE usage_day > (SELECT min(usage_day) FROM daily) AND usage_day < (SELECT max(usage_day) FROM daily)
GROUP BY usage_day, ResourceGroup
