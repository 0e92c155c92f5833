-- The cells in which loaded balances differ from staged ones.
WITH batch AS (
    SELECT * FROM stg_balance
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
            amount DESC, operation_count DESC, value_date DESC, memo DESC,
            tech_job_id DESC
    ) = 1
),
loaded AS (
    SELECT * FROM ods_balance
    WHERE tech_load_ts >= (SELECT max(tech_load_ts) FROM stg_balance)
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
            amount DESC, operation_count DESC, value_date DESC, memo DESC,
            tech_job_id DESC
    ) = 1
),
staged_cells AS (
    FROM (SELECT account_id, currency, COLUMNS(* EXCLUDE (account_id, currency))::VARCHAR
          FROM batch)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        holder_id, product, status, amount, operation_count, value_date, memo
    ))
),
loaded_cells AS (
    FROM (SELECT account_id, currency, COLUMNS(* EXCLUDE (account_id, currency))::VARCHAR
          FROM loaded)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        holder_id, product, status, amount, operation_count, value_date, memo
    ))
)
SELECT account_id, currency, column_name, s.text AS staged_value, l.text AS loaded_value
FROM staged_cells s JOIN loaded_cells l USING (account_id, currency, column_name)
WHERE s.text IS DISTINCT FROM l.text
