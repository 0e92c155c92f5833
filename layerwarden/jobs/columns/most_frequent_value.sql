-- Each history column's commonest value.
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
    SELECT *, source_table[5:] AS table_name FROM printed
),
commonest AS (
    SELECT table_name, column_name, value_text AS top_value, count(*) AS top_count,
        (sum(count(*)) OVER one_column)::BIGINT AS total,
        ((top_count * 10000 // total) * 0.01)::DECIMAL(5, 2) AS top_percent
    FROM cells GROUP BY table_name, column_name, value_text
    WINDOW one_column AS (PARTITION BY table_name, column_name)
    QUALIFY row_number() OVER (one_column ORDER BY count(*) DESC, value_text NULLS FIRST) = 1
)
SELECT 'ODS_CORE' AS table_schema, table_name, column_name, top_value, top_count,
    total AS row_count, top_percent,
    format('''{}'' {} из {} ({} % )', coalesce(top_value, 'NULL'), top_count, total,
        top_percent::VARCHAR) AS top_value_label
FROM commonest
