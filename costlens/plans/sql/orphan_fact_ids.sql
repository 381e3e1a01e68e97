SELECT * REPLACE (CAST("last_usage" AS TIMESTAMP) AS "last_usage") FROM (
SELECT Id, count(*) AS n_rows, max(UsageDate) AS last_usage
FROM cost_fact WHERE Id NOT IN (SELECT Id FROM resource_dim) GROUP BY Id
) naive
