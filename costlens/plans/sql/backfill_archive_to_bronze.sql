SELECT DISTINCT PreTaxCost, strftime(CASE WHEN regexp_full_match(lpad(CAST(UsageDate AS VARCHAR), 8, '0'), '[0-9]{8}') THEN TRY_CAST(try_strptime(lpad(CAST(UsageDate AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END, '%Y-%m-%dT00:00') AS UsageDate, ResourceGroup, ResourceId,
       Currency, '2025-08-01' AS data_ref
FROM archive_lines
EXCEPT
SELECT PreTaxCost, UsageDate, ResourceGroup, ResourceId, Currency, data_ref FROM bronze_store
