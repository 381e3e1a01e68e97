WITH dec AS (
  SELECT * EXCLUDE (raw), CASE WHEN ok THEN raw END AS txt FROM (
    SELECT *, coalesce(CASE WHEN json_valid(raw) THEN json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT' END, false) AS ok
    FROM (SELECT *, body AS raw FROM (SELECT * FROM landing_objects WHERE ends_with(path, '.json') AND modified_at < TIMESTAMPTZ '2025-07-31 23:00:00+00' - INTERVAL 1 HOUR)) t0) t1
),
msg AS (
  SELECT *,
         CASE WHEN ok THEN
           CASE WHEN json_type(txt, '$.PreTaxCost') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                  THEN TRY_CAST(json_extract(txt, '$.PreTaxCost') AS DOUBLE)
                WHEN json_type(txt, '$.PreTaxCost') = 'VARCHAR'
                  THEN TRY_CAST(trim(json_extract_string(txt, '$.PreTaxCost')) AS DOUBLE) END END AS m_cost,
         CASE WHEN ok AND json_type(txt, '$.UsageDate') = 'VARCHAR' THEN json_extract_string(txt, '$.UsageDate') END AS m_date,
         CASE WHEN ok AND json_type(txt, '$.ResourceGroup') = 'VARCHAR' THEN json_extract_string(txt, '$.ResourceGroup') END AS m_group,
         CASE WHEN ok AND json_type(txt, '$.ResourceId') = 'VARCHAR' THEN json_extract_string(txt, '$.ResourceId') END AS m_id,
         CASE WHEN ok AND json_type(txt, '$.Currency') = 'VARCHAR' THEN json_extract_string(txt, '$.Currency') END AS m_cur
  FROM dec
)
SELECT path, CAST(modified_at AS TIMESTAMP) AS modified_at, 'unreadable' AS reason FROM msg WHERE NOT ok
UNION ALL
SELECT path, CAST(modified_at AS TIMESTAMP) AS modified_at, 'not_in_bronze' AS reason FROM msg m
WHERE ok AND NOT EXISTS (
  SELECT 1 FROM bronze_store b
  WHERE b.PreTaxCost IS NOT DISTINCT FROM m.m_cost AND b.UsageDate IS NOT DISTINCT FROM m.m_date
    AND b.ResourceGroup IS NOT DISTINCT FROM m.m_group AND b.ResourceId IS NOT DISTINCT FROM m.m_id
    AND b.Currency IS NOT DISTINCT FROM m.m_cur)
