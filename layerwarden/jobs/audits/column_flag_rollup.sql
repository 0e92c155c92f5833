-- The flagged columns of each history table.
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
)
SELECT table_schema, table_name, sum(null_cols)::BIGINT AS ods_null_fields,
    sum(max_length)::BIGINT AS ods_max_length, sum(not_utf8)::BIGINT AS ods_not_utf8
FROM flags GROUP BY ALL
