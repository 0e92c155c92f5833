-- Each table's columns, text columns and limits.
SELECT table_schema, table_name, count(column_name) AS column_count,
    coalesce(string_agg(column_name, ',' ORDER BY ordinal_position, column_name), '')
        AS all_columns,
    coalesce(string_agg(column_name, ',' ORDER BY ordinal_position, column_name)
        FILTER (data_type ILIKE '%char%'), '') AS text_columns,
    coalesce(string_agg(coalesce(character_maximum_length::VARCHAR, '-'), ','
        ORDER BY ordinal_position, column_name)
        FILTER (data_type ILIKE '%char%'), '') AS text_limits,
    count(*) FILTER (column_name = 'tech_is_deleted') > 0 AS has_delete_flag
FROM (SELECT DISTINCT * FROM meta_tables)
LEFT JOIN meta_columns USING (table_schema, table_name)
GROUP BY ALL
