-- The staged balances that differ from their prior state.
WITH batch AS (
    SELECT * FROM stg_balance
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
            amount DESC, operation_count DESC, value_date DESC, memo DESC,
            tech_job_id DESC
    ) = 1
),
prior AS (
    SELECT * FROM ods_balance
    WHERE tech_load_ts < (SELECT min(tech_load_ts) FROM stg_balance)
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
            amount DESC, operation_count DESC, value_date DESC, memo DESC,
            tech_job_id DESC
    ) = 1
)
SELECT account_id, currency,
    concat_ws(',',
        if(b.holder_id IS DISTINCT FROM p.holder_id, 'holder_id', NULL),
        if(b.product IS DISTINCT FROM p.product, 'product', NULL),
        if(b.status IS DISTINCT FROM p.status, 'status', NULL),
        if(b.amount IS DISTINCT FROM p.amount, 'amount', NULL),
        if(b.operation_count IS DISTINCT FROM p.operation_count, 'operation_count', NULL),
        if(b.value_date IS DISTINCT FROM p.value_date, 'value_date', NULL),
        if(b.memo IS DISTINCT FROM p.memo, 'memo', NULL)
    ) AS changed_columns,
    p.tech_load_ts AS prior_ts, b.tech_load_ts AS batch_ts,
    p.amount AS prior_amount, b.amount AS batch_amount
FROM batch b JOIN prior p USING (account_id, currency)
WHERE changed_columns <> ''
