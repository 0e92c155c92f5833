-- Each product's runs of stamps without a pause of more than 30 minutes.
WITH marked AS (
    SELECT *,
        tech_load_ts - lag(tech_load_ts) OVER (PARTITION BY product ORDER BY tech_load_ts)
            > INTERVAL 30 MINUTE AS opens
    FROM ods_balance WHERE tech_load_ts IS NOT NULL
)
SELECT product, min(tech_load_ts) AS first_ts, max(tech_load_ts) AS last_ts,
    count(*) AS row_count, count(*) - count(tech_job_id) AS jobless_rows
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product ORDER BY tech_load_ts) AS run
    FROM marked
)
GROUP BY product, run
