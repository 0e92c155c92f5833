-- Checks 1, 2, 11 and 12, with the first two tables by name in the first sitting.
WITH printed AS (
    SELECT 'ods_holder' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_holder)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ods_balance' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_balance)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ods_offer' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ods_offer)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ods_filing' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (hex(subject) AS subject, hex(body) AS body) FROM ods_filing))
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
),
emptiness AS (
    SELECT source_table[5:] AS table_name, count(DISTINCT column_name) AS detail_rows,
        detail_rows - count(DISTINCT column_name) FILTER (value_text <> '')
            AS ods_null_fields
    FROM printed GROUP BY source_table
),
history AS (
    SELECT 'ODS_CORE' AS table_schema, 'holder' AS table_name,
        count(*) AS row_count,
        (SELECT count(*) FROM (
            SELECT 1 FROM ods_holder GROUP BY holder_id, tech_load_ts
            HAVING count(*) > 1
        )) AS pk_doubles,
        (SELECT count(*) FROM (
            SELECT DISTINCT holder_id FROM ods_holder
        )) AS bk_counts
    FROM ods_holder
    UNION ALL
    SELECT 'ODS_CORE' AS table_schema, 'balance' AS table_name,
        count(*) AS row_count,
        (SELECT count(*) FROM (
            SELECT 1 FROM ods_balance GROUP BY account_id, currency, tech_load_ts
            HAVING count(*) > 1
        )) AS pk_doubles,
        (SELECT count(*) FROM (
            SELECT DISTINCT account_id, currency FROM ods_balance
        )) AS bk_counts
    FROM ods_balance
    UNION ALL
    SELECT 'ODS_CORE' AS table_schema, 'offer' AS table_name,
        count(*) AS row_count,
        (SELECT count(*) FROM (
            SELECT 1 FROM ods_offer GROUP BY offer_code, tech_load_ts
            HAVING count(*) > 1
        )) AS pk_doubles,
        (SELECT count(*) FROM (
            SELECT DISTINCT offer_code FROM ods_offer
        )) AS bk_counts
    FROM ods_offer
    UNION ALL
    SELECT 'ODS_CORE' AS table_schema, 'filing' AS table_name,
        count(*) AS row_count,
        NULL::BIGINT AS pk_doubles,
        NULL::BIGINT AS bk_counts
    FROM ods_filing
)
SELECT table_schema, table_name, pk_doubles AS ods_pk_doubles, row_count AS ods_row_count,
    bk_counts, ods_null_fields, detail_rows,
    if(row_number() OVER (ORDER BY table_name) <= 2, 1, 2) AS attempt
FROM history LEFT JOIN emptiness USING (table_name)
QUALIFY row_count > 0
