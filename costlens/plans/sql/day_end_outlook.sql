WITH v AS (
  SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(UsageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(UsageDate, '%Y-%m-%dT%H:%M') END AS last_poll
        FROM bronze_store) b
  WHERE ResourceId IS NOT NULL AND last_poll IS NOT NULL
),
latest AS (SELECT max(last_poll) AS newest FROM v),
sides AS (
  SELECT 'whole' AS side, v.* FROM v
  UNION ALL SELECT 'part', v.* FROM v WHERE CAST(last_poll AS TIME) <= (SELECT CAST(newest AS TIME) FROM latest)
),
chosen AS (
  SELECT side, ResourceGroup, coalesce(PreTaxCost, 0.0) AS cost,
         CAST(last_poll AS DATE) = (SELECT CAST(newest AS DATE) FROM latest) AS today
  FROM (SELECT *, row_number() OVER (PARTITION BY side, ResourceId, CAST(last_poll AS DATE)
                                     ORDER BY last_poll DESC, PreTaxCost DESC NULLS LAST,
                                              ResourceGroup NULLS LAST, Currency NULLS LAST) AS rn FROM sides) t
  WHERE rn = 1
),
sums AS (
  SELECT ResourceGroup, sum(cost) FILTER (today AND side = 'whole') AS cost_so_far,
         coalesce(sum(cost) FILTER (NOT today AND side = 'part'), 0.0)
           / nullif(sum(cost) FILTER (NOT today AND side = 'whole'), 0.0) AS usual_share
  FROM chosen GROUP BY ResourceGroup
)
SELECT ResourceGroup, cost_so_far, usual_share, cost_so_far / nullif(usual_share, 0.0) AS forecast_cost
FROM sums WHERE cost_so_far IS NOT NULL
