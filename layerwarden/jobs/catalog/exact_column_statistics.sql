-- The figures of table_statistics with exact distinct counts.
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
stored AS (
    SELECT 'ods_holder' AS source_table, column_name, column_type FROM (DESCRIBE ods_holder)
    UNION ALL
    SELECT 'ods_balance' AS source_table, column_name, column_type FROM (DESCRIBE ods_balance)
    UNION ALL
    SELECT 'ods_offer' AS source_table, column_name, column_type FROM (DESCRIBE ods_offer)
    UNION ALL
    SELECT 'ods_filing' AS source_table, column_name, column_type FROM (DESCRIBE ods_filing)
),
typed AS (
    SELECT *, regexp_matches(column_type, 'INT|DECIMAL') AS is_number,
        try_cast(value_text AS DECIMAL(38, 2)) AS number
    FROM printed JOIN stored USING (source_table, column_name)
)
SELECT source_table, column_name, count(*) AS row_count,
    count(*) - count(value_text) AS null_count,
    CASE WHEN column_type = 'DATE' THEN min(value_text)
        WHEN is_number THEN arg_min(value_text, number) END AS min_value,
    CASE WHEN column_type = 'DATE' THEN max(value_text)
        WHEN is_number THEN arg_max(value_text, number) END AS max_value,
    count(DISTINCT value_text) AS distinct_estimate
FROM typed GROUP BY source_table, column_name, column_type, is_number
