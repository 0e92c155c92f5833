-- Balance rows by their holder's state at the moment of loading.
WITH versions AS (
    SELECT * FROM ods_holder
    WHERE holder_id IS NOT NULL AND tech_load_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY holder_id, tech_load_ts
        ORDER BY parent_id DESC, full_name DESC, tax_code DESC, email DESC, city DESC,
            region_code DESC, segment DESC, credit_limit DESC, opened_on DESC,
            is_resident DESC, note DESC, tech_job_id DESC, tech_is_deleted DESC
    ) = 1
),
matched AS (
    SELECT b.tech_load_ts::DATE AS load_date, b.holder_id, v.tech_load_ts AS found_ts,
        v.tech_is_deleted, b.holder_id IN (SELECT holder_id FROM versions) AS known
    FROM ods_balance b
    ASOF LEFT JOIN versions v ON b.holder_id = v.holder_id AND b.tech_load_ts >= v.tech_load_ts
    WHERE b.tech_load_ts IS NOT NULL
)
SELECT load_date, count(*) FILTER (holder_id IS NULL) AS null_rows,
    count(holder_id) FILTER (NOT known) AS unknown_rows,
    count(*) FILTER (known AND found_ts IS NULL) AS early_rows,
    count(found_ts) FILTER (tech_is_deleted = 1) AS deleted_rows,
    count(found_ts) FILTER (tech_is_deleted IS DISTINCT FROM 1) AS live_rows
FROM matched GROUP BY load_date
