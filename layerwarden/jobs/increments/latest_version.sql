-- The newest row of every balance.
SELECT * FROM ods_balance
QUALIFY row_number() OVER (
    PARTITION BY account_id, currency
    ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
        amount DESC, operation_count DESC, value_date DESC, memo DESC,
        tech_job_id DESC
) = 1
