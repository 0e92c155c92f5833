-- The General report without the hash-dependent segmentation and the increment verdict.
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
cells AS (
    SELECT *, source_table[5:] AS table_name,
        if(column_name IN ('subject', 'body'), unhex(value_text), encode(value_text)) AS bytes
    FROM printed
),
measured AS (
    SELECT table_name, column_name, count(*) AS row_count,
        max(octet_length(bytes)) AS longest,
        count(bytes) - count(try(decode(bytes))) AS malformed
    FROM cells GROUP BY ALL
),
declared AS (
    SELECT table_schema, table_name, column_name, data_type ILIKE '%char%' AS is_text,
        if(is_text, character_maximum_length, NULL) AS declared_limit
    FROM meta_columns WHERE table_schema = 'ODS_CORE'
),
flags AS (
    SELECT *,
        (coalesce(longest, 0) = 0)::INT AS null_cols,
        if(is_text, (malformed > 0)::INT, NULL) AS not_utf8,
        if(is_text, coalesce(longest >= declared_limit, false)::INT, NULL) AS max_length,
        if(is_text, longest, NULL) AS longest_bytes,
        'Varchar(' || longest || ') из (' || declared_limit || ')' AS length_label
    FROM measured JOIN declared USING (table_name, column_name)
),
flagged AS (
    SELECT table_schema, table_name, sum(null_cols)::BIGINT AS ods_null_fields,
        sum(max_length)::BIGINT AS ods_max_length, sum(not_utf8)::BIGINT AS ods_not_utf8
    FROM flags GROUP BY ALL
),
history AS (
    SELECT 'ODS_CORE' AS table_schema, 'holder' AS table_name,
        count(*) AS row_count,
        max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts,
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
        max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts,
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
        max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts,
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
        max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts,
        NULL::BIGINT AS pk_doubles,
        NULL::BIGINT AS bk_counts
    FROM ods_filing
),
staging AS (
    SELECT 'STG_CORE' AS table_schema, 'holder' AS table_name,
        count(*) AS row_count,
        max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts,
        (SELECT count(*) FROM (
            SELECT 1 FROM stg_holder GROUP BY holder_id
            HAVING count(*) > 1
        )) AS pk_doubles
    FROM stg_holder
    UNION ALL
    SELECT 'STG_CORE' AS table_schema, 'balance' AS table_name,
        count(*) AS row_count,
        max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts,
        (SELECT count(*) FROM (
            SELECT 1 FROM stg_balance GROUP BY account_id, currency
            HAVING count(*) > 1
        )) AS pk_doubles
    FROM stg_balance
    UNION ALL
    SELECT 'STG_CORE' AS table_schema, 'offer' AS table_name,
        count(*) AS row_count,
        max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts,
        (SELECT count(*) FROM (
            SELECT 1 FROM stg_offer GROUP BY offer_code
            HAVING count(*) > 1
        )) AS pk_doubles
    FROM stg_offer
    UNION ALL
    SELECT 'STG_CORE' AS table_schema, 'filing' AS table_name,
        count(*) AS row_count,
        max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts,
        NULL::BIGINT AS pk_doubles
    FROM stg_filing
)
SELECT h.table_schema, table_name, h.pk_doubles AS ods_pk_doubles, s.pk_doubles AS stg_pk_doubles,
    h.row_count AS ods_row_count, s.row_count AS stg_row_count, bk_counts,
    h.max_ts AS max_ts_ods, s.max_ts AS max_ts_stg, ods_null_fields, ods_max_length, ods_not_utf8
FROM history h JOIN staging s USING (table_name) JOIN flagged USING (table_name)
