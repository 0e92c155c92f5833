-- The holder versions that occur more than once.
SELECT holder_id, tech_load_ts, count(*) AS row_count, min(tech_job_id) AS first_job_id,
    max(tech_job_id) AS last_job_id
FROM ods_holder GROUP BY ALL HAVING count(*) > 1
