-- Three runs, each showing only the checks that it selected.
WITH printed AS (
    SELECT 'ods_holder' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_holder)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ods_balance' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_balance)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ods_offer' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_offer)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ods_filing' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (hex(subject) AS subject, hex(body) AS body) FROM ods_filing))
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
),
emptiness AS (
    SELECT source_table[5:] AS table_name, count(DISTINCT column_name) AS detail_rows,
        detail_rows - count(DISTINCT column_name) FILTER (value_text <> '')
            AS ods_null_fields
    FROM printed GROUP BY source_table
),
history AS (
    SELECT 'ODS_CORE' AS table_schema, 'holder' AS table_name,
        count(*) AS row_count
    FROM ods_holder
    UNION ALL
    SELECT 'ODS_CORE' AS table_schema, 'balance' AS table_name,
        count(*) AS row_count
    FROM ods_balance
    UNION ALL
    SELECT 'ODS_CORE' AS table_schema, 'offer' AS table_name,
        count(*) AS row_count
    FROM ods_offer
    UNION ALL
    SELECT 'ODS_CORE' AS table_schema, 'filing' AS table_name,
        count(*) AS row_count
    FROM ods_filing
),
staging AS (
    SELECT 'STG_CORE' AS table_schema, 'holder' AS table_name,
        count(*) AS row_count
    FROM stg_holder
    UNION ALL
    SELECT 'STG_CORE' AS table_schema, 'balance' AS table_name,
        count(*) AS row_count
    FROM stg_balance
    UNION ALL
    SELECT 'STG_CORE' AS table_schema, 'offer' AS table_name,
        count(*) AS row_count
    FROM stg_offer
    UNION ALL
    SELECT 'STG_CORE' AS table_schema, 'filing' AS table_name,
        count(*) AS row_count
    FROM stg_filing
),
figures AS (
    SELECT h.table_schema, table_name, h.row_count AS ods_rows, s.row_count AS stg_rows,
        ods_null_fields AS unfilled, detail_rows
    FROM history h JOIN staging s USING (table_name) JOIN emptiness USING (table_name)
)
SELECT 'DEV_report_2024-06-28_06-00' AS report_name, table_schema, table_name,
    ods_rows AS ods_row_count, NULL AS stg_row_count, unfilled AS ods_null_fields, detail_rows
FROM figures
UNION ALL
SELECT 'PROD_report_2024-06-28_06-00' AS report_name, table_schema, table_name,
    ods_rows AS ods_row_count, stg_rows AS stg_row_count, NULL AS ods_null_fields, detail_rows
FROM figures
UNION ALL
SELECT 'DEV_report_2024-06-28_06-05' AS report_name, table_schema, table_name,
    NULL AS ods_row_count, stg_rows AS stg_row_count, NULL AS ods_null_fields, detail_rows
FROM figures
