SELECT * REPLACE (CAST("modified_at" AS TIMESTAMP) AS "modified_at") FROM (
SELECT path, modified_at FROM landing_objects
WHERE ends_with(path, '.json') AND modified_at < TIMESTAMPTZ '2025-07-31 23:00:00+00' - INTERVAL 1 HOUR
) naive
