-- Totals of each balance's latest version at each month's end.
WITH versions AS (
    SELECT * FROM ods_balance
    WHERE account_id IS NOT NULL AND currency IS NOT NULL AND tech_load_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency, tech_load_ts
        ORDER BY holder_id DESC, product DESC, status DESC, amount DESC,
            operation_count DESC, value_date DESC, memo DESC, tech_job_id DESC
    ) = 1
),
months AS (
    SELECT DISTINCT last_day(tech_load_ts) AS month_end FROM versions
),
states AS (
    SELECT * FROM months JOIN versions ON tech_load_ts::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, account_id, currency ORDER BY tech_load_ts DESC
    ) = 1
)
SELECT month_end, currency, count(*) AS key_count,
    count(*) FILTER (last_day(tech_load_ts) = month_end) AS touched_keys,
    sum(amount) AS amount_total
FROM states GROUP BY ALL
