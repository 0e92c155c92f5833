-- The text columns with malformed UTF-8.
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
cells AS (
    SELECT *, source_table[5:] AS table_name,
        if(column_name IN ('subject', 'body'), unhex(value_text), encode(value_text)) AS bytes
    FROM printed
),
declared AS (
    SELECT table_schema, table_name, column_name, data_type ILIKE '%char%' AS is_text,
        if(is_text, character_maximum_length, NULL) AS declared_limit
    FROM meta_columns WHERE table_schema = 'ODS_CORE'
)
SELECT table_schema, table_name, column_name,
    (count(bytes) > count(try(decode(bytes))))::INT AS not_utf8
FROM cells JOIN declared USING (table_name, column_name)
WHERE is_text GROUP BY table_schema, table_name, column_name, declared_limit
