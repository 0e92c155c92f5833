-- The newest staged balances that differ from history's newest.
WITH batch AS (
    SELECT * FROM stg_balance
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
            amount DESC, operation_count DESC, value_date DESC, memo DESC,
            tech_job_id DESC
    ) = 1
),
stored AS (
    SELECT * FROM ods_balance
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
            amount DESC, operation_count DESC, value_date DESC, memo DESC,
            tech_job_id DESC
    ) = 1
)
SELECT b.* FROM batch b LEFT JOIN stored p
    ON b.account_id = p.account_id AND b.currency = p.currency
WHERE p.account_id IS NULL OR
    (b.holder_id IS DISTINCT FROM p.holder_id OR b.product IS DISTINCT FROM p.product
     OR b.status IS DISTINCT FROM p.status OR b.amount IS DISTINCT FROM p.amount
     OR b.operation_count IS DISTINCT FROM p.operation_count
     OR b.value_date IS DISTINCT FROM p.value_date
     OR b.memo IS DISTINCT FROM p.memo)
