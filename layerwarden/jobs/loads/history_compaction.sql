-- The balance rows that differ from the row before them, or have no place in a history.
SELECT * EXCLUDE (content)
FROM (
    SELECT *, row(holder_id, product, status, amount, operation_count, value_date, memo) AS content
    FROM ods_balance
)
QUALIFY account_id IS NULL OR currency IS NULL OR tech_load_ts IS NULL
    OR content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts, holder_id NULLS FIRST, product NULLS FIRST,
            status NULLS FIRST, amount NULLS FIRST, operation_count NULLS FIRST,
            value_date NULLS FIRST, memo NULLS FIRST, tech_job_id NULLS FIRST
    )
