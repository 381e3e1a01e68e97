SELECT CAST(usage_start AS DATE) AS usage_day, CAST(count(DISTINCT ResourceId) AS DOUBLE) AS resources_est
FROM usage_lines GROUP BY 1
