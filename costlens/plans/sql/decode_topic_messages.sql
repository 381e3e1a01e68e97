WITH dec AS (
  SELECT * EXCLUDE (raw), CASE WHEN ok THEN raw END AS txt FROM (
    SELECT *, coalesce(CASE WHEN json_valid(raw) THEN json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT' END, false) AS ok
    FROM (SELECT *, try(decode("value")) AS raw FROM topic_messages) t0) t1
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
SELECT * REPLACE (CAST("timestamp" AS TIMESTAMP) AS "timestamp") FROM (
SELECT "offset", "timestamp", ok AS valid, m_cost AS PreTaxCost, m_date AS UsageDate, m_group AS ResourceGroup,
       m_id AS ResourceId, m_cur AS Currency
FROM msg
) naive
