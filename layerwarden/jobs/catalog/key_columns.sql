-- Each table's primary key and business key.
SELECT table_schema, table_name, count(column_name) AS key_size,
    string_agg(column_name, ',' ORDER BY ordinal_position, column_name) AS primary_key,
    string_agg(column_name, ',' ORDER BY ordinal_position, column_name)
        FILTER (column_name <> 'tech_load_ts') AS business_key
FROM (SELECT DISTINCT * FROM meta_tables)
LEFT JOIN meta_primary_keys USING (table_schema, table_name)
GROUP BY ALL
