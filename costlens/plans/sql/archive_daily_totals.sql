WITH d AS (SELECT DISTINCT PreTaxCost, UsageDate, ResourceGroup, ResourceId, Currency FROM archive_lines)
SELECT CASE WHEN regexp_full_match(lpad(CAST(UsageDate AS VARCHAR), 8, '0'), '[0-9]{8}') THEN TRY_CAST(try_strptime(lpad(CAST(UsageDate AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END AS usage_day, ResourceGroup, sum(PreTaxCost) AS total_cost, count(DISTINCT ResourceId) AS n_resources
FROM d GROUP BY 1, 2
