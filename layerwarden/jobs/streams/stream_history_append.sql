-- The staged balance versions that differ from their predecessor.
WITH opening AS (
    SELECT * FROM ods_balance
    WHERE account_id IS NOT NULL AND currency IS NOT NULL AND tech_load_ts < '2024-06-28'
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
            amount DESC, operation_count DESC, value_date DESC, memo DESC,
            tech_job_id DESC
    ) = 1
),
staged AS (
    SELECT * FROM stg_balance
    WHERE account_id IS NOT NULL AND currency IS NOT NULL AND tech_load_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency, tech_load_ts
        ORDER BY holder_id DESC, product DESC, status DESC, amount DESC,
            operation_count DESC, value_date DESC, memo DESC, tech_job_id DESC
    ) = 1
),
steps AS (
    SELECT *, row_number() OVER in_time AS place,
        row(holder_id, product, status, amount, operation_count, value_date, memo) AS content,
        lag(content) OVER in_time AS previous
    FROM (SELECT *, false AS is_staged FROM opening UNION ALL SELECT *, true FROM staged)
    WINDOW in_time AS (PARTITION BY account_id, currency ORDER BY is_staged, tech_load_ts)
)
SELECT if(place = 1, 'insert', 'update') AS change_type,
    * EXCLUDE (is_staged, place, content, previous)
FROM steps
WHERE is_staged AND (place = 1 OR content IS DISTINCT FROM previous)
