-- What is wrong with each pair's declared keys.
WITH pairs AS (
    SELECT DISTINCT h.table_schema, h.table_name, s.table_schema AS stg_schema
    FROM meta_tables h JOIN meta_tables s
        ON s.table_schema = 'STG_' || h.table_schema[5:] AND s.table_name = h.table_name
    WHERE starts_with(h.table_schema, 'ODS_')
),
keys AS (
    SELECT table_schema, table_name, list(column_name ORDER BY column_name) AS names
    FROM meta_primary_keys GROUP BY ALL
),
declared AS (
    SELECT p.table_schema, p.table_name, h.names AS history_key, s.names AS staging_key,
        (SELECT count(*) FROM meta_columns c
         WHERE c.table_name = p.table_name AND c.table_schema IN (p.table_schema, p.stg_schema)
             AND column_name = 'tech_load_ts') AS stamp_columns
    FROM pairs p
    LEFT JOIN keys h ON h.table_schema = p.table_schema AND h.table_name = p.table_name
    LEFT JOIN keys s ON s.table_schema = p.stg_schema AND s.table_name = p.table_name
)
SELECT table_schema, table_name, 'history_keyless' AS finding FROM declared
WHERE history_key IS NULL
UNION ALL
SELECT table_schema, table_name, 'staging_keyless' AS finding FROM declared
WHERE staging_key IS NULL
UNION ALL
SELECT table_schema, table_name, 'history_key_lacks_ts' AS finding FROM declared
WHERE NOT list_contains(history_key, 'tech_load_ts')
UNION ALL
SELECT table_schema, table_name, 'staging_key_has_ts' AS finding FROM declared
WHERE list_contains(staging_key, 'tech_load_ts')
UNION ALL
SELECT table_schema, table_name, 'business_keys_differ' AS finding FROM declared
WHERE [name FOR name IN history_key IF name <> 'tech_load_ts']
    <> [name FOR name IN staging_key IF name <> 'tech_load_ts']
UNION ALL
SELECT table_schema, table_name, 'no_load_ts' AS finding FROM declared
WHERE stamp_columns < 2
