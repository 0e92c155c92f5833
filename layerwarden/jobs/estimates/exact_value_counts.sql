-- The counts from which approx_dominant_values picks the large ones.
WITH printed AS (
    SELECT 'ods_balance' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_balance)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, value_text, count(*) AS value_count,
    (SELECT count(*) FROM ods_balance) AS row_count
FROM printed WHERE NOT starts_with(column_name, 'tech_')
GROUP BY column_name, value_text
