SELECT data_ref, count(*) AS n_rows,
       count(DISTINCT (PreTaxCost, UsageDate, ResourceGroup, ResourceId, Currency)) AS n_messages,
       count(DISTINCT ResourceId) AS n_resources
FROM bronze_store GROUP BY data_ref
