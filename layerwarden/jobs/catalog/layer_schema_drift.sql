-- The columns that the two layers declare differently.
WITH pairs AS (
    SELECT DISTINCT h.table_schema, h.table_name, s.table_schema AS stg_schema
    FROM meta_tables h JOIN meta_tables s
        ON s.table_schema = 'STG_' || h.table_schema[5:] AND s.table_name = h.table_name
    WHERE starts_with(h.table_schema, 'ODS_')
),
history AS (
    SELECT p.table_schema, p.table_name, column_name, data_type,
        lower(split_part(data_type, '(', 1)) AS base_type, character_maximum_length AS size
    FROM pairs p JOIN meta_columns c
        ON c.table_schema = p.table_schema AND c.table_name = p.table_name
),
staging AS (
    SELECT p.table_schema, p.table_name, column_name, data_type,
        lower(split_part(data_type, '(', 1)) AS base_type, character_maximum_length AS size
    FROM pairs p JOIN meta_columns c
        ON c.table_schema = p.stg_schema AND c.table_name = p.table_name
)
SELECT table_schema, table_name, column_name,
    CASE WHEN h.data_type IS NULL THEN 'missing_in_history'
        WHEN s.data_type IS NULL THEN 'missing_in_staging'
        WHEN h.base_type <> s.base_type THEN 'type_differs'
        WHEN h.size < s.size THEN 'history_narrower'
        WHEN h.size > s.size THEN 'history_wider' END AS finding,
    h.data_type AS ods_type, s.data_type AS stg_type
FROM history h FULL JOIN staging s USING (table_schema, table_name, column_name)
WHERE finding IS NOT NULL AND column_name <> 'tech_is_deleted'
