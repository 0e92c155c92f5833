-- Checks 4, 10, 13 and 14 of the tables with an 'n' in their name.
WITH printed AS (
    SELECT 'ods_balance' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_balance)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ods_filing' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (hex(subject) AS subject, hex(body) AS body) FROM ods_filing))
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT *, source_table[5:] AS table_name,
        if(column_name IN ('subject', 'body'), unhex(value_text), encode(value_text)) AS bytes
    FROM printed
),
measured AS (
    SELECT table_name, column_name, count(*) AS row_count,
        max(octet_length(bytes)) AS longest,
        count(bytes) - count(try(decode(bytes))) AS malformed
    FROM cells GROUP BY ALL
),
declared AS (
    SELECT table_schema, table_name, column_name, data_type ILIKE '%char%' AS is_text,
        if(is_text, character_maximum_length, NULL) AS declared_limit
    FROM meta_columns WHERE table_schema = 'ODS_CORE'
),
flagged AS (
    SELECT table_schema, table_name, count(*) FILTER (is_text AND malformed > 0) AS ods_not_utf8
    FROM measured JOIN declared USING (table_name, column_name) GROUP BY ALL
),
staging AS (
    SELECT 'STG_CORE' AS table_schema, 'balance' AS table_name,
        count(*) AS row_count,
        max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts,
        (SELECT count(*) FROM (
            SELECT 1 FROM stg_balance GROUP BY account_id, currency
            HAVING count(*) > 1
        )) AS pk_doubles
    FROM stg_balance
    UNION ALL
    SELECT 'STG_CORE' AS table_schema, 'filing' AS table_name,
        count(*) AS row_count,
        max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts,
        NULL::BIGINT AS pk_doubles
    FROM stg_filing
)
SELECT f.table_schema, table_name, pk_doubles AS stg_pk_doubles, row_count AS stg_row_count,
    max_ts AS max_ts_stg, ods_not_utf8
FROM staging JOIN flagged f USING (table_name)
