-- What approx_rolling_key_counts estimates.
WITH days AS (
    SELECT tech_load_ts::DATE AS load_date, count(*) AS row_count FROM ods_balance GROUP BY ALL
),
touched AS (
    SELECT DISTINCT tech_load_ts::DATE AS day, row(account_id, currency) AS key FROM ods_balance
)
SELECT load_date, row_count, count(DISTINCT key) FILTER (day = load_date) AS day_keys,
    count(DISTINCT key) FILTER (day > load_date - 7) AS week_keys,
    count(DISTINCT key) AS total_keys
FROM days JOIN touched ON day <= load_date
GROUP BY ALL
