SELECT DISTINCT PreTaxCost, UsageDate, ResourceGroup, ResourceId, Currency, data_ref FROM bronze_store
