SELECT * REPLACE (CAST("last_usage" AS TIMESTAMP) AS "last_usage") FROM (
SELECT Id, max(UsageDate) AS last_usage, count(*) AS n_rows FROM cost_fact GROUP BY Id
) naive
