-- The staged rows of each table by class, and whether few enough are bad.
WITH cells AS (
    SELECT 'holder' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_no,
            dense_rank() OVER (ORDER BY holder_id) AS key_no,
            holder_id IS NULL AS null_key, tech_load_ts IS NULL AS unstamped,
            strlen(COLUMNS('^(full_name|tax_code|email|city|region_code|segment|note)$'))
        FROM stg_holder
    ) UNPIVOT INCLUDE NULLS (
        size FOR column_name IN (COLUMNS(* EXCLUDE (row_no, key_no, null_key, unstamped)))
    )
    UNION ALL
    SELECT 'balance' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_no,
            dense_rank() OVER (ORDER BY account_id, currency) AS key_no,
            account_id IS NULL OR currency IS NULL AS null_key, tech_load_ts IS NULL AS unstamped,
            strlen(COLUMNS('^(currency|product|status|memo)$'))
        FROM stg_balance
    ) UNPIVOT INCLUDE NULLS (
        size FOR column_name IN (COLUMNS(* EXCLUDE (row_no, key_no, null_key, unstamped)))
    )
    UNION ALL
    SELECT 'offer' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_no,
            dense_rank() OVER (ORDER BY offer_code) AS key_no,
            offer_code IS NULL AS null_key, tech_load_ts IS NULL AS unstamped,
            strlen(COLUMNS('^(offer_code|title|billing_unit)$'))
        FROM stg_offer
    ) UNPIVOT INCLUDE NULLS (
        size FOR column_name IN (COLUMNS(* EXCLUDE (row_no, key_no, null_key, unstamped)))
    )
    UNION ALL
    SELECT 'filing' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_no, row_no AS key_no,
            false AS null_key, tech_load_ts IS NULL AS unstamped,
            octet_length(subject) AS subject, octet_length(body) AS body,
            strlen(COLUMNS('^(form_code|flex_.*)$'))
        FROM stg_filing
    ) UNPIVOT INCLUDE NULLS (
        size FOR column_name IN (COLUMNS(* EXCLUDE (row_no, key_no, null_key, unstamped)))
    )
),
declared AS (
    SELECT table_schema, table_name, column_name, data_type ILIKE '%char%' AS is_text,
        if(is_text, character_maximum_length, NULL) AS declared_limit
    FROM meta_columns WHERE table_schema = 'ODS_CORE'
),
classified AS (
    SELECT table_name, row_no, key_no,
        CASE WHEN null_key THEN 'null_key' WHEN unstamped THEN 'unstamped'
            WHEN bool_or(size > declared_limit) THEN 'too_long' ELSE 'fit' END AS class
    FROM cells LEFT JOIN declared USING (table_name, column_name)
    GROUP BY table_name, row_no, key_no, null_key, unstamped
)
SELECT table_name, count(row_no) AS row_count,
    count(*) FILTER (class = 'null_key') AS null_key_rows,
    count(*) FILTER (class = 'unstamped') AS unstamped_rows,
    count(*) FILTER (class = 'too_long') AS too_long_rows,
    count(*) FILTER (class = 'fit') - count(DISTINCT key_no) FILTER (class = 'fit')
        AS superseded_rows,
    count(DISTINCT key_no) FILTER (class = 'fit') AS accepted_rows,
    count(*) FILTER (class <> 'fit') <= 0.01 * count(row_no) AS published
FROM (SELECT unnest(['holder', 'balance', 'offer', 'filing']) AS table_name)
LEFT JOIN classified USING (table_name)
GROUP BY table_name
