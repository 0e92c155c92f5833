-- The profile of all balance rows up to and including each month.
WITH printed AS (
    SELECT 'ods_balance' AS source_table, *
    FROM (SELECT tech_load_ts AS stamp, COLUMNS(*)::VARCHAR FROM ods_balance)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (stamp))))
),
dated AS (
    SELECT *, date_trunc('month', coalesce(stamp, '1999-01-01'))::DATE AS load_month FROM printed
)
SELECT load_month, column_name, (sum(count(*)) OVER so_far)::BIGINT AS row_count,
    (sum(count(*) FILTER (coalesce(value_text, '') = '')) OVER so_far)::BIGINT AS unfilled_count,
    (unfilled_count = row_count)::INT AS null_cols,
    if(column_name IN ('currency', 'product', 'status', 'memo'),
        max(max(strlen(value_text))) OVER so_far, NULL) AS longest_bytes
FROM dated WHERE NOT starts_with(column_name, 'tech_')
GROUP BY load_month, column_name
WINDOW so_far AS (PARTITION BY column_name ORDER BY load_month)
