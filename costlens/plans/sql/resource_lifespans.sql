SELECT Id, CAST(min(UsageDate) AS TIMESTAMP) AS first_poll, CAST(max(UsageDate) AS TIMESTAMP) AS last_poll,
       count(DISTINCT CAST(UsageDate AS DATE)) AS active_days,
       coalesce(max(UsageDate) = (SELECT max(UsageDate) FROM cost_fact), false) AS is_active
FROM cost_fact GROUP BY Id
