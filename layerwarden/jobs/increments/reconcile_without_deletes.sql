-- Expected balance changes against loaded rows.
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
),
counts AS (
    SELECT
        (SELECT count(*) FROM batch b LEFT JOIN prior p
             ON b.account_id = p.account_id AND b.currency = p.currency
         WHERE p.tech_load_ts IS NULL) AS inserts,
        (SELECT count(*) FROM batch b JOIN prior p USING (account_id, currency)
         WHERE (b.holder_id IS DISTINCT FROM p.holder_id OR b.product IS DISTINCT FROM p.product
             OR b.status IS DISTINCT FROM p.status
             OR b.amount IS DISTINCT FROM p.amount
             OR b.operation_count IS DISTINCT FROM p.operation_count
             OR b.value_date IS DISTINCT FROM p.value_date
             OR b.memo IS DISTINCT FROM p.memo)) AS updates,
        0::BIGINT AS deletes,
        (SELECT count(*) FROM ods_balance
         WHERE tech_load_ts >= (SELECT max(tech_load_ts) FROM stg_balance)) AS loaded
)
SELECT *, inserts + updates + deletes = loaded AS is_consistent FROM counts
