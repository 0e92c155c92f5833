-- The key, date, emptiness and length checks of the plain file tables.
WITH figures AS (
    SELECT 'lineitem' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (
            SELECT 1 FROM lineitem GROUP BY l_orderkey, l_linenumber
            HAVING count(*) > 1
        )) AS pk_doubles,
        (SELECT count(*) FROM (
            SELECT DISTINCT l_orderkey, l_linenumber FROM lineitem
        )) AS bk_counts,
        max(coalesce(l_shipdate::DATE, DATE '1999-01-01')) AS max_ts
    FROM lineitem
    UNION ALL
    SELECT 'orders' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (
            SELECT 1 FROM orders GROUP BY o_orderkey
            HAVING count(*) > 1
        )) AS pk_doubles,
        (SELECT count(*) FROM (
            SELECT DISTINCT o_orderkey FROM orders
        )) AS bk_counts,
        max(coalesce(o_orderdate::DATE, DATE '1999-01-01')) AS max_ts
    FROM orders
    UNION ALL
    SELECT 'events' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (
            SELECT 1 FROM events GROUP BY user_id, ts
            HAVING count(*) > 1
        )) AS pk_doubles,
        (SELECT count(*) FROM (
            SELECT DISTINCT user_id FROM events
        )) AS bk_counts,
        max(coalesce(ts::DATE, DATE '1999-01-01')) AS max_ts
    FROM events
    UNION ALL
    SELECT 'documents' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (
            SELECT 1 FROM documents GROUP BY doc_id
            HAVING count(*) > 1
        )) AS pk_doubles,
        (SELECT count(*) FROM (
            SELECT DISTINCT doc_id FROM documents
        )) AS bk_counts,
        NULL AS max_ts
    FROM documents
    UNION ALL
    SELECT 'conversations' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (
            SELECT 1 FROM conversations GROUP BY conv_id, turn
            HAVING count(*) > 1
        )) AS pk_doubles,
        (SELECT count(*) FROM (
            SELECT DISTINCT conv_id, turn FROM conversations
        )) AS bk_counts,
        NULL AS max_ts
    FROM conversations
    UNION ALL
    SELECT 'pages' AS table_name, count(*) AS row_count,
        NULL AS pk_doubles,
        NULL AS bk_counts,
        NULL AS max_ts
    FROM pages
),
printed AS (
    SELECT 'lineitem' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'events' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM events)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'documents' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM documents)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'conversations' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM conversations)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pages' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pages)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
),
stored AS (
    SELECT 'lineitem' AS source_table, column_name, column_type FROM (DESCRIBE lineitem)
    UNION ALL
    SELECT 'orders' AS source_table, column_name, column_type FROM (DESCRIBE orders)
    UNION ALL
    SELECT 'events' AS source_table, column_name, column_type FROM (DESCRIBE events)
    UNION ALL
    SELECT 'documents' AS source_table, column_name, column_type FROM (DESCRIBE documents)
    UNION ALL
    SELECT 'conversations' AS source_table, column_name, column_type FROM (DESCRIBE conversations)
    UNION ALL
    SELECT 'pages' AS source_table, column_name, column_type FROM (DESCRIBE pages)
),
columns_checked AS (
    SELECT source_table AS table_name,
        count(DISTINCT column_name) - count(DISTINCT column_name) FILTER (value_text <> '')
            AS null_fields,
        max(strlen(value_text)) FILTER (column_type = 'VARCHAR') AS longest_text_bytes
    FROM printed JOIN stored USING (source_table, column_name) GROUP BY ALL
)
SELECT * FROM figures JOIN columns_checked USING (table_name)
