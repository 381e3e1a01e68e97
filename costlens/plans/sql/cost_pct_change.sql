WITH obs AS (
  SELECT CASE WHEN ResourceId IS NULL THEN NULL WHEN strpos(ResourceId, '/') > 0 THEN string_split(ResourceId, '/')[-1] ELSE '' END AS ResourceName, ResourceGroup, ResourceId, Currency, PreTaxCost,
         CASE WHEN regexp_full_match(UsageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(UsageDate, '%Y-%m-%dT%H:%M') END AS UsageDate, TRY_CAST(data_ref AS DATE) AS data_ref
  FROM bronze_store
),
stepped AS (
  SELECT o.*, lag(PreTaxCost) OVER (PARTITION BY ResourceName
                                    ORDER BY UsageDate NULLS FIRST, PreTaxCost NULLS FIRST, ResourceGroup NULLS FIRST,
                                             ResourceId NULLS FIRST, Currency NULLS FIRST, data_ref NULLS FIRST) AS prev
  FROM obs o
)
SELECT ResourceName, ResourceGroup, UsageDate, CAST(data_ref AS VARCHAR) AS data_ref, PreTaxCost,
       CASE WHEN prev IS NULL OR prev = 0 THEN 0.0
            WHEN PreTaxCost IS NULL THEN NULL
            ELSE CAST(round(CAST(CAST((PreTaxCost - prev) / prev * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS Pct_Change
FROM stepped
