-- How each balance column changes from one version to the next.
WITH versions AS (
    SELECT * FROM ods_balance
    WHERE account_id IS NOT NULL AND currency IS NOT NULL AND tech_load_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency, tech_load_ts
        ORDER BY holder_id DESC, product DESC, status DESC, amount DESC,
            operation_count DESC, value_date DESC, memo DESC, tech_job_id DESC
    ) = 1
),
cells AS (
    FROM (SELECT account_id, currency, COLUMNS(* EXCLUDE (account_id, currency))::VARCHAR
          FROM versions)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        holder_id, product, status, amount, operation_count, value_date, memo
    ))
),
steps AS (
    SELECT *, row_number() OVER in_time AS version_no, lag(text) OVER in_time AS previous,
        lag(text, 2) OVER in_time AS older, text IS DISTINCT FROM previous AS changed
    FROM cells
    WINDOW in_time AS (
        PARTITION BY account_id, currency, column_name ORDER BY tech_load_ts::TIMESTAMP
    )
)
SELECT column_name, count(*) AS step_count, count(*) FILTER (changed) AS change_count,
    count(*) FILTER (changed AND changes = 1) AS sole_changes,
    count(*) FILTER (changed AND text IS NULL) AS to_null,
    count(*) FILTER (changed AND previous IS NULL) AS from_null,
    count(*) FILTER (changed AND version_no > 2 AND text IS NOT DISTINCT FROM older) AS flip_backs
FROM (
    SELECT *, sum(changed::INT) OVER (PARTITION BY account_id, currency, version_no) AS changes
    FROM steps WHERE version_no > 1
)
GROUP BY column_name
