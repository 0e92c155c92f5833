-- The ten commonest values of every business column.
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
)
SELECT source_table, column_name,
    row_number() OVER (one_column ORDER BY count(*) DESC, value_text NULLS FIRST)::INT
        AS value_rank,
    value_text, count(*) AS value_count, count(*) / sum(count(*)) OVER one_column AS row_share
FROM printed WHERE NOT starts_with(column_name, 'tech_')
GROUP BY source_table, column_name, value_text
WINDOW one_column AS (PARTITION BY source_table, column_name)
QUALIFY value_rank <= 10
