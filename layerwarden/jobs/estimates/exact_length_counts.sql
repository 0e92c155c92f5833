-- The histogram of text lengths that approx_length_quantiles summarises.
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
stored AS (
    SELECT 'ods_holder' AS source_table, column_name, column_type FROM (DESCRIBE ods_holder)
    UNION ALL
    SELECT 'ods_balance' AS source_table, column_name, column_type FROM (DESCRIBE ods_balance)
    UNION ALL
    SELECT 'ods_offer' AS source_table, column_name, column_type FROM (DESCRIBE ods_offer)
    UNION ALL
    SELECT 'ods_filing' AS source_table, column_name, column_type FROM (DESCRIBE ods_filing)
)
SELECT source_table, column_name, octet_length(bytes) AS size, count(*) AS value_count
FROM cells JOIN stored USING (source_table, column_name)
WHERE column_type IN ('VARCHAR', 'BLOB') AND bytes IS NOT NULL
GROUP BY ALL
