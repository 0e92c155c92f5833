-- What approx_column_cardinality estimates.
WITH printed AS (
    SELECT 'ods_holder' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_holder)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ods_balance' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_balance)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_holder' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_holder)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_balance' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_balance)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
)
SELECT source_table[5:] AS table_name, column_name,
    count(value_text) FILTER (source_table ^@ 'ods') AS ods_values,
    count(value_text) FILTER (source_table ^@ 'stg') AS stg_values,
    count(DISTINCT value_text) FILTER (source_table ^@ 'ods') AS ods_distinct,
    count(DISTINCT value_text) FILTER (source_table ^@ 'stg') AS stg_distinct,
    count(DISTINCT value_text) AS union_distinct
FROM printed WHERE NOT starts_with(column_name, 'tech_')
GROUP BY ALL
