-- The balance rows that are not the greatest of a whole key.
SELECT *,
    CASE WHEN account_id IS NULL OR currency IS NULL OR tech_load_ts IS NULL THEN 'null_key'
        WHEN whole_row IS NOT DISTINCT FROM first(whole_row) OVER rivals THEN 'copy'
        ELSE 'conflict' END AS reason
FROM ods_balance whole_row
WINDOW rivals AS (
    PARTITION BY account_id, currency, tech_load_ts
    ORDER BY holder_id DESC, product DESC, status DESC, amount DESC,
        operation_count DESC, value_date DESC, memo DESC, tech_job_id DESC
)
QUALIFY reason = 'null_key' OR row_number() OVER rivals > 1
