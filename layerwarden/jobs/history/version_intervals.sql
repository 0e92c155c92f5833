-- Each balance version with its validity interval.
WITH versions AS (
    SELECT * FROM ods_balance
    WHERE account_id IS NOT NULL AND currency IS NOT NULL AND tech_load_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency, tech_load_ts
        ORDER BY holder_id DESC, product DESC, status DESC, amount DESC,
            operation_count DESC, value_date DESC, memo DESC, tech_job_id DESC
    ) = 1
)
SELECT account_id, currency, row_number() OVER in_time AS version_no, tech_load_ts AS valid_from,
    lead(tech_load_ts) OVER in_time AS valid_to, status, amount
FROM versions
WINDOW in_time AS (PARTITION BY account_id, currency ORDER BY tech_load_ts)
