WITH u AS (SELECT DISTINCT ON (line_id) * FROM usage_lines)
SELECT line_id, CAST(usage_start AS TIMESTAMP) AS usage_start, CAST(ingested_at AS TIMESTAMP) AS ingested_at,
       ResourceGroup, ResourceId, PreTaxCost, (epoch(ingested_at) - epoch(usage_start)) / 3600.0 AS delay_hours
FROM u WHERE ingested_at > usage_start + INTERVAL 1 DAY
