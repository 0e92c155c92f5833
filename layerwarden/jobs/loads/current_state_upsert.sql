-- The current balances after merging the batch into the state before it.
WITH usable AS (
    SELECT * FROM stg_balance
    WHERE account_id IS NOT NULL AND currency IS NOT NULL AND tech_load_ts IS NOT NULL
),
batch AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
            amount DESC, operation_count DESC, value_date DESC, memo DESC,
            tech_job_id DESC
    ) = 1
),
target AS (
    SELECT * FROM ods_balance
    WHERE account_id IS NOT NULL AND currency IS NOT NULL
        AND tech_load_ts < (SELECT min(tech_load_ts) FROM usable)
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
            amount DESC, operation_count DESC, value_date DESC, memo DESC,
            tech_job_id DESC
    ) = 1
),
written AS (
    SELECT b.*, if(p.account_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM batch b LEFT JOIN target p ON b.account_id = p.account_id AND b.currency = p.currency
    WHERE p.account_id IS NULL OR
        (b.holder_id IS DISTINCT FROM p.holder_id OR b.product IS DISTINCT FROM p.product
         OR b.status IS DISTINCT FROM p.status OR b.amount IS DISTINCT FROM p.amount
         OR b.operation_count IS DISTINCT FROM p.operation_count
         OR b.value_date IS DISTINCT FROM p.value_date
         OR b.memo IS DISTINCT FROM p.memo)
)
SELECT * FROM written
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN written USING (account_id, currency)
