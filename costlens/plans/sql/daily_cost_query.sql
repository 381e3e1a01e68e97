WITH u AS (SELECT DISTINCT ON (line_id) * FROM usage_lines)
SELECT CAST(strftime(CAST(usage_start AS DATE), '%Y%m%d') AS BIGINT) AS UsageDate, ResourceGroup, ResourceId, Currency,
       sum(PreTaxCost) AS PreTaxCost
FROM u GROUP BY 1, 2, 3, 4
