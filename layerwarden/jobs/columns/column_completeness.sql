-- Nulls, zero-length values and blanks in every column of both layers.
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
    UNION ALL
    SELECT 'stg_holder' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_holder)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_balance' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_balance)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_offer' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_offer)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_filing' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (hex(subject) AS subject, hex(body) AS body) FROM stg_filing))
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT *, source_table[5:] AS table_name,
        if(column_name IN ('subject', 'body'), unhex(value_text), encode(value_text)) AS bytes
    FROM printed
),
stored AS (
    SELECT 'ods_holder' AS source_table, column_name, column_type FROM (DESCRIBE ods_holder)
    UNION ALL
    SELECT 'ods_balance' AS source_table, column_name, column_type FROM (DESCRIBE ods_balance)
    UNION ALL
    SELECT 'ods_offer' AS source_table, column_name, column_type FROM (DESCRIBE ods_offer)
    UNION ALL
    SELECT 'ods_filing' AS source_table, column_name, column_type FROM (DESCRIBE ods_filing)
    UNION ALL
    SELECT 'stg_holder' AS source_table, column_name, column_type FROM (DESCRIBE stg_holder)
    UNION ALL
    SELECT 'stg_balance' AS source_table, column_name, column_type FROM (DESCRIBE stg_balance)
    UNION ALL
    SELECT 'stg_offer' AS source_table, column_name, column_type FROM (DESCRIBE stg_offer)
    UNION ALL
    SELECT 'stg_filing' AS source_table, column_name, column_type FROM (DESCRIBE stg_filing)
)
SELECT source_table, column_name, count(table_name) AS row_count,
    count(table_name) - count(bytes) AS null_count,
    count(*) FILTER (octet_length(bytes) = 0) AS empty_count,
    count(*) FILTER (regexp_full_match(hex(bytes), '(20|09|0D|0A)+')) AS blank_count,
    (row_count - null_count - empty_count - blank_count) / nullif(row_count, 0) AS filled_share
FROM stored LEFT JOIN cells USING (source_table, column_name)
GROUP BY source_table, column_name
