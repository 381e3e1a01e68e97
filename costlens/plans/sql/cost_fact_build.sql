WITH scoped AS (
  SELECT PreTaxCost, UsageDate, ResourceGroup, ResourceId, Currency, max(data_ref) AS data_ref FROM bronze_store GROUP BY PreTaxCost, UsageDate, ResourceGroup, ResourceId, Currency
),
obs AS (
  SELECT regexp_extract(ResourceId, '/subscriptions/([^/]+)/resourcegroups', 1) AS SubscriptionId,
         ResourceGroup,
         regexp_extract(ResourceId, '/providers/([^/]+)/', 1) AS Provider,
         CASE WHEN ResourceId IS NULL THEN NULL WHEN strpos(ResourceId, '/') > 0 THEN string_split(ResourceId, '/')[-1] ELSE '' END AS ResourceName,
         PreTaxCost,
         Currency,
         CASE WHEN regexp_full_match(UsageDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(UsageDate, '%Y-%m-%dT%H:%M') END AS UsageDate,
         TRY_CAST(data_ref AS DATE) AS data_ref
  FROM scoped
),
active AS (
  SELECT DISTINCT ResourceName FROM obs WHERE UsageDate = (SELECT max(UsageDate) FROM obs)
),
last_obs AS (
  SELECT o.*
  FROM obs o
  JOIN (SELECT ResourceName, max(UsageDate) AS m FROM obs GROUP BY ResourceName) x
    ON o.ResourceName IS NOT DISTINCT FROM x.ResourceName AND o.UsageDate = x.m
),
tomb AS (
  SELECT SubscriptionId, ResourceGroup, Provider, ResourceName, CAST(0.0 AS DOUBLE) AS PreTaxCost, Currency,
         CAST(CAST(UsageDate AS DATE) + 1 AS TIMESTAMP) AS UsageDate,
         CAST(UsageDate AS DATE) + 1 AS data_ref
  FROM last_obs l
  WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.ResourceName IS NOT DISTINCT FROM l.ResourceName)
),
rows_all AS (
  SELECT * FROM obs UNION ALL SELECT * FROM tomb
),
stepped AS (
  SELECT r.*,
         CASE WHEN EXISTS (SELECT 1 FROM active a WHERE a.ResourceName IS NOT DISTINCT FROM r.ResourceName)
              THEN 'Ativo' ELSE 'Inativo' END AS StatusRecourse,
         lag(PreTaxCost) OVER (PARTITION BY ResourceName ORDER BY UsageDate NULLS FIRST, PreTaxCost NULLS FIRST, SubscriptionId NULLS FIRST, ResourceGroup NULLS FIRST, Provider NULLS FIRST, Currency NULLS FIRST, data_ref NULLS FIRST) AS prev
  FROM rows_all r
),
silver AS (
  SELECT SubscriptionId, ResourceGroup, Provider, ResourceName, StatusRecourse, PreTaxCost,
         CASE WHEN prev IS NULL OR prev = 0 THEN 0.0
              WHEN PreTaxCost IS NULL THEN NULL
              ELSE CAST(round(CAST(CAST((PreTaxCost - prev) / prev * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS Pct_Change,
         Currency, UsageDate, data_ref
  FROM stepped
),
pts AS (
  SELECT ResourceName, epoch(UsageDate) AS x, PreTaxCost AS y
  FROM silver WHERE UsageDate IS NOT NULL AND PreTaxCost IS NOT NULL
),
rel AS (
  SELECT ResourceName, x - min(x) OVER (PARTITION BY ResourceName) AS dx, y FROM pts
),
fc AS (
  SELECT ResourceName, count(*) AS n, max(dx) AS hi, avg(y) AS my, avg(dx) AS mx, regr_slope(y, dx) AS slope
  FROM rel GROUP BY ResourceName
),
gold AS (
  SELECT s.ResourceName, s.SubscriptionId, s.ResourceGroup, s.Provider, s.StatusRecourse, s.PreTaxCost,
         s.Pct_Change, s.Currency, s.UsageDate, s.data_ref,
         CASE WHEN s.Pct_Change > 0 THEN 'Subindo' WHEN s.Pct_Change < 0 THEN 'Descendo' ELSE 'Estável' END AS TendenciaCusto,
         CAST(epoch(s.UsageDate) AS BIGINT) AS UsageDate_num,
         CASE WHEN f.n IS NULL OR f.n < 2 THEN NULL
              WHEN f.hi = 0 THEN f.my
              ELSE f.my + f.slope * (f.hi + 600 - f.mx) END AS PrevisaoProxima
  FROM silver s LEFT JOIN fc f ON s.ResourceName IS NOT DISTINCT FROM f.ResourceName
),
ids AS (
  SELECT row_number() OVER (ORDER BY concat_ws('_', ResourceName, SubscriptionId, ResourceGroup),
                                     ResourceName NULLS FIRST, SubscriptionId NULLS FIRST, ResourceGroup NULLS FIRST) AS Id,
         ResourceName, SubscriptionId, ResourceGroup
  FROM (SELECT DISTINCT ResourceName, SubscriptionId, ResourceGroup FROM gold) t
)
SELECT i.Id, g.PreTaxCost, g.Pct_Change, g.PrevisaoProxima, g.UsageDate
FROM gold g JOIN ids i ON g.ResourceName IS NOT DISTINCT FROM i.ResourceName AND g.SubscriptionId IS NOT DISTINCT FROM i.SubscriptionId AND g.ResourceGroup IS NOT DISTINCT FROM i.ResourceGroup
