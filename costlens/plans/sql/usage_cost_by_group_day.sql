WITH u AS (SELECT DISTINCT ON (line_id) * FROM usage_lines)
SELECT CAST(usage_start AS DATE) AS usage_day, ResourceGroup, sum(PreTaxCost) AS total_cost,
       count(DISTINCT line_id) AS n_lines, count(DISTINCT ResourceId) AS n_resources
FROM u GROUP BY 1, 2
