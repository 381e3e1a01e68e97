WITH polls AS (
  SELECT ResourceId, ResourceGroup, last_poll, max(PreTaxCost) AS cost
  FROM (SELECT *, CASE WHEN regexp_full_match(UsageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(UsageDate, '%Y-%m-%dT%H:%M') END AS last_poll
        FROM bronze_store) b
  WHERE ResourceId IS NOT NULL AND PreTaxCost IS NOT NULL AND last_poll IS NOT NULL
  GROUP BY ALL
),
spent AS (
  SELECT ResourceGroup, last_poll,
         cost - coalesce(lag(cost) OVER (PARTITION BY ResourceId, ResourceGroup, CAST(last_poll AS DATE) ORDER BY last_poll), 0.0) AS spend
  FROM polls
)
SELECT ResourceGroup, date_trunc('hour', last_poll) AS hour, round(sum(spend), 6) AS spend
FROM spent GROUP BY ALL
