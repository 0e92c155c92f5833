-- The columns that are neither key nor technical.
SELECT table_schema, table_name, column_name, data_type,
    row_number() OVER (
        PARTITION BY table_schema, table_name ORDER BY ordinal_position, column_name
    )::INT AS business_position
FROM meta_columns ANTI JOIN meta_primary_keys USING (table_schema, table_name, column_name)
WHERE column_name NOT IN ('tech_load_ts', 'tech_job_id', 'tech_is_deleted')
