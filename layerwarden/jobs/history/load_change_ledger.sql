-- What each day's holder versions did.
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
steps AS (
    SELECT tech_load_ts, tech_is_deleted IS DISTINCT FROM 1 AS live,
        lag(live) OVER in_time AS was_live,
        row(parent_id, full_name, tax_code, email, city, region_code, segment,
            credit_limit, opened_on, is_resident, note) AS content,
        content IS DISTINCT FROM lag(content) OVER in_time AS changed
    FROM versions
    WINDOW in_time AS (PARTITION BY holder_id ORDER BY tech_load_ts)
)
SELECT tech_load_ts::DATE AS load_date,
    count(*) FILTER (live AND was_live IS NULL) AS inserts,
    count(*) FILTER (live AND NOT was_live) AS revivals,
    count(*) FILTER (live AND was_live AND changed) AS updates,
    count(*) FILTER (live AND was_live AND NOT changed) AS unchanged,
    count(*) FILTER (NOT live AND was_live) AS deletes,
    count(*) FILTER (NOT live AND was_live IS NOT TRUE) AS stray_tombstones
FROM steps GROUP BY ALL
