WITH r AS (
  SELECT response_id, requested_at, properties.columns AS cols, unnest(properties.rows) AS cells,
         generate_subscripts(properties.rows, 1) - 1 AS row_index
  FROM api_responses
  WHERE status_code = 200 AND properties IS NOT NULL AND properties.columns IS NOT NULL AND properties.rows IS NOT NULL
),
c AS (
  SELECT r.*, list_position(list_transform(cols, lambda x: x.name), 'PreTaxCost') AS p_cost,
         list_position(list_transform(cols, lambda x: x.name), 'UsageDate') AS p_date,
         list_position(list_transform(cols, lambda x: x.name), 'ResourceGroup') AS p_group,
         list_position(list_transform(cols, lambda x: x.name), 'ResourceId') AS p_id,
         list_position(list_transform(cols, lambda x: x.name), 'Currency') AS p_cur
  FROM r
)
SELECT response_id, CAST(row_index AS INTEGER) AS row_index,
       TRY_CAST(trim(cells[p_cost]) AS DOUBLE) AS PreTaxCost, cells[p_date] AS UsageDate, cells[p_group] AS ResourceGroup,
       cells[p_id] AS ResourceId, cells[p_cur] AS Currency
FROM c
