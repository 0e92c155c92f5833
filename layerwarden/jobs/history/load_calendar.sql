-- Rows, jobs and staleness per history table and day.
WITH stamps AS (
    SELECT 'ods_holder' AS source_table, tech_load_ts, tech_job_id FROM ods_holder
    UNION ALL
    SELECT 'ods_balance' AS source_table, tech_load_ts, tech_job_id FROM ods_balance
    UNION ALL
    SELECT 'ods_offer' AS source_table, tech_load_ts, tech_job_id FROM ods_offer
    UNION ALL
    SELECT 'ods_filing' AS source_table, tech_load_ts, tech_job_id FROM ods_filing
),
loads AS (
    SELECT source_table, tech_load_ts::DATE AS load_date, count(*) AS size,
        count(DISTINCT tech_job_id) AS jobs
    FROM stamps WHERE tech_load_ts IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
        AS load_date
    FROM loads
),
calendar AS (
    SELECT unnest(['ods_holder', 'ods_balance', 'ods_offer', 'ods_filing']) AS source_table,
        load_date
    FROM days
)
SELECT source_table, load_date, coalesce(size, 0) AS row_count, coalesce(jobs, 0) AS job_count,
    (load_date - (
        SELECT max(load_date) FROM loads earlier
        WHERE earlier.source_table = calendar.source_table
            AND earlier.load_date <= calendar.load_date
    ))::INT AS stale_days
FROM calendar LEFT JOIN loads USING (source_table, load_date)
