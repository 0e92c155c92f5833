-- The pairs with 'report' in their name, in audit order.
WITH pairs AS (
    SELECT DISTINCT h.table_schema, h.table_name, s.table_schema AS stg_schema
    FROM meta_tables h JOIN meta_tables s
        ON s.table_schema = 'STG_' || h.table_schema[5:] AND s.table_name = h.table_name
    WHERE starts_with(h.table_schema, 'ODS_')
)
SELECT *, row_number() OVER (ORDER BY table_schema DESC, table_name) AS audit_order
FROM pairs WHERE table_name ILIKE '%report%'
