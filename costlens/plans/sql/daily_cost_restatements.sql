WITH v AS (
  SELECT ResourceId, data_ref, PreTaxCost, last_poll, CAST(last_poll AS DATE) AS usage_day
  FROM (SELECT *, CASE WHEN regexp_full_match(UsageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(UsageDate, '%Y-%m-%dT%H:%M') END AS last_poll
        FROM bronze_store) b
  WHERE ResourceId IS NOT NULL AND last_poll IS NOT NULL
),
known AS (
  SELECT a.usage_day, a.data_ref, v.PreTaxCost,
         row_number() OVER (PARTITION BY a.usage_day, a.data_ref, v.ResourceId
                            ORDER BY v.last_poll DESC, v.PreTaxCost DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT usage_day, data_ref FROM v) a
  JOIN v ON v.usage_day = a.usage_day AND v.data_ref <= a.data_ref
),
sums AS (SELECT usage_day, data_ref, sum(coalesce(PreTaxCost, 0.0)) AS cost FROM known WHERE rn = 1 GROUP BY ALL)
SELECT usage_day, data_ref, round(cost, 6) AS known_cost,
       round(cost - lag(cost) OVER (PARTITION BY usage_day ORDER BY data_ref), 6) AS change
FROM sums
