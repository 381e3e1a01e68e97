WITH v AS (
  SELECT ResourceId, ResourceGroup, Currency, PreTaxCost, CASE WHEN regexp_full_match(UsageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(UsageDate, '%Y-%m-%dT%H:%M') END AS last_poll
  FROM bronze_store WHERE ResourceId IS NOT NULL
)
SELECT ResourceId, usage_day, ResourceGroup, Currency, PreTaxCost, last_poll FROM (
  SELECT v.*, CAST(last_poll AS DATE) AS usage_day,
         row_number() OVER (PARTITION BY ResourceId, CAST(last_poll AS DATE)
                            ORDER BY last_poll DESC, PreTaxCost DESC NULLS LAST,
                                     ResourceGroup NULLS LAST, Currency NULLS LAST) AS rn
  FROM v WHERE last_poll IS NOT NULL) t
WHERE rn = 1
