-- The column metrics that differ between the loads before and from 2024-06-01.
WITH printed AS (
    SELECT 'ods_holder' AS source_table, *
    FROM (SELECT tech_load_ts AS stamp, COLUMNS(*)::VARCHAR FROM ods_holder)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (stamp))))
    UNION ALL
    SELECT 'ods_balance' AS source_table, *
    FROM (SELECT tech_load_ts AS stamp, COLUMNS(*)::VARCHAR FROM ods_balance)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (stamp))))
    UNION ALL
    SELECT 'ods_offer' AS source_table, *
    FROM (SELECT tech_load_ts AS stamp, COLUMNS(*)::VARCHAR FROM ods_offer)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (stamp))))
    UNION ALL
    SELECT 'ods_filing' AS source_table, *
    FROM (SELECT tech_load_ts AS stamp, COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (hex(subject) AS subject, hex(body) AS body) FROM ods_filing))
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (stamp))))
),
cells AS (
    SELECT *, source_table[5:] AS table_name,
        if(column_name IN ('subject', 'body'), unhex(value_text), encode(value_text)) AS bytes
    FROM printed
),
stored AS (
    SELECT 'ods_holder' AS source_table, column_name, column_type FROM (DESCRIBE ods_holder)
    UNION ALL
    SELECT 'ods_balance' AS source_table, column_name, column_type FROM (DESCRIBE ods_balance)
    UNION ALL
    SELECT 'ods_offer' AS source_table, column_name, column_type FROM (DESCRIBE ods_offer)
    UNION ALL
    SELECT 'ods_filing' AS source_table, column_name, column_type FROM (DESCRIBE ods_filing)
),
sized AS (
    SELECT source_table, column_name, stamp >= '2024-06-01' AS recent,
        octet_length(bytes) AS size, bytes IS NOT NULL AND try(decode(bytes)) IS NULL AS malformed
    FROM cells
),
measured AS (
    SELECT source_table, column_name, column_type IN ('VARCHAR', 'BLOB') AS is_text,
        coalesce(max(size) FILTER (NOT recent), 0) AS old_longest,
        coalesce(max(size) FILTER (recent), 0) AS new_longest,
        count(*) FILTER (malformed AND NOT recent) AS old_malformed,
        count(*) FILTER (malformed AND recent) AS new_malformed
    FROM stored LEFT JOIN sized USING (source_table, column_name) GROUP BY ALL
)
SELECT * FROM (
    SELECT source_table, column_name, 'null_cols' AS metric,
        (old_longest = 0)::BIGINT AS earlier_value, (new_longest = 0)::BIGINT AS later_value
    FROM measured
    UNION ALL
    SELECT source_table, column_name, 'longest_bytes', old_longest, new_longest
    FROM measured WHERE is_text
    UNION ALL
    SELECT source_table, column_name, 'not_utf8', sign(old_malformed), sign(new_malformed)
    FROM measured WHERE is_text
)
WHERE earlier_value <> later_value
