SELECT ResourceGroup, list_sort(list_distinct(list(Currency))) AS currencies, count(*) AS n_rows
FROM bronze_store GROUP BY ResourceGroup HAVING count(DISTINCT Currency) >= 2
