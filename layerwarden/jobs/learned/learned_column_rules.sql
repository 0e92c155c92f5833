-- The rules that the earlier balances follow, applied to the staged ones.
WITH earlier AS (
    SELECT * FROM ods_balance WHERE tech_load_ts < (SELECT min(tech_load_ts) FROM stg_balance)
),
printed AS (
    SELECT 'earlier' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM earlier)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_balance' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_balance)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT *,
        try_cast(if(column_name = 'value_date', replace(value_text, '-', ''), value_text)
            AS DECIMAL(38, 2)) AS number
    FROM printed WHERE NOT starts_with(column_name, 'tech_')
),
past AS (
    SELECT * FROM cells WHERE source_table = 'earlier'
),
learned AS (
    SELECT column_name, column_name IN ('currency', 'product', 'status', 'memo') AS is_string,
        count(*) AS size, count(*) - count(value_text) AS nulls,
        count(DISTINCT value_text) AS distinct_values, max(strlen(value_text)) AS longest,
        min(number) AS low, max(number) AS high
    FROM past GROUP BY column_name HAVING count(value_text) > 0
),
checked AS (
    FROM learned LEFT JOIN (FROM cells WHERE source_table = 'stg_balance') USING (column_name)
)
SELECT column_name, 'not_null' AS rule_name, count(source_table) AS checked_rows,
    count(source_table) - count(value_text) AS violating_rows
FROM checked WHERE nulls < 0.01 * size GROUP BY ALL
UNION ALL
SELECT column_name, 'max_bytes', count(value_text), count(*) FILTER (strlen(value_text) > longest)
FROM checked WHERE is_string GROUP BY ALL
UNION ALL
SELECT column_name, 'known_values', count(value_text), count(value_text) FILTER (seen IS NULL)
FROM checked
LEFT JOIN (SELECT DISTINCT column_name, value_text, true AS seen FROM past)
    USING (column_name, value_text)
WHERE is_string AND distinct_values <= 20 GROUP BY ALL
UNION ALL
SELECT column_name, 'in_range', count(value_text), count(*) FILTER (number NOT BETWEEN low AND high)
FROM checked WHERE column_name IN ('amount', 'operation_count', 'value_date') GROUP BY ALL
