SELECT PreTaxCost, UsageDate, ResourceGroup, ResourceId, Currency, count(DISTINCT data_ref) AS n_dates, min(data_ref) AS first_ref,
       max(data_ref) AS last_ref, count(*) AS n_rows
FROM bronze_store GROUP BY PreTaxCost, UsageDate, ResourceGroup, ResourceId, Currency HAVING count(DISTINCT data_ref) >= 2
