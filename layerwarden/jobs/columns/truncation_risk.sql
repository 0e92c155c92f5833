-- The staged text that history's limits would cut.
WITH printed AS (
    SELECT 'stg_holder' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_holder)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_balance' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_balance)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_offer' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_offer)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_filing' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (hex(subject) AS subject, hex(body) AS body) FROM stg_filing))
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT *, source_table[5:] AS table_name,
        if(column_name IN ('subject', 'body'), unhex(value_text), encode(value_text)) AS bytes
    FROM printed
),
declared AS (
    SELECT table_schema, table_name, column_name, data_type ILIKE '%char%' AS is_text,
        if(is_text, character_maximum_length, NULL) AS declared_limit
    FROM meta_columns WHERE table_schema = 'ODS_CORE'
)
SELECT table_name, column_name, declared_limit AS history_limit,
    count(*) FILTER (size > declared_limit) AS over_limit_count,
    coalesce(sum(size - declared_limit) FILTER (size > declared_limit), 0)::BIGINT AS bytes_lost,
    count(*) FILTER (hex(bytes)[2 * declared_limit + 1] IN ('8', '9', 'A', 'B')) AS split_count,
    greatest(declared_limit, max(size)) AS needed_limit
FROM declared
LEFT JOIN (SELECT *, octet_length(bytes) AS size FROM cells) USING (table_name, column_name)
WHERE declared_limit IS NOT NULL GROUP BY table_name, column_name, declared_limit
