-- The layer tables without a twin.
WITH wanted AS (
    SELECT DISTINCT *,
        if(table_schema[:4] = 'ODS_', 'STG_', 'ODS_') || table_schema[5:] AS expected_schema
    FROM meta_tables WHERE table_schema[:4] IN ('ODS_', 'STG_')
),
folded AS (
    SELECT translate(table_schema, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded_schema,
        translate(table_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded_name
    FROM meta_tables
)
SELECT table_schema, table_name, expected_schema,
    (translate(expected_schema, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
     translate(table_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        IN (SELECT (folded_schema, folded_name) FROM folded) AS near_match
FROM wanted w
WHERE NOT EXISTS (
    FROM meta_tables t WHERE t.table_schema = w.expected_schema AND t.table_name = w.table_name
)
