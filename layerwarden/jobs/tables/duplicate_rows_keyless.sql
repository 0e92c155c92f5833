-- The filings that are equal in every non-technical column.
WITH records AS (
    SELECT * EXCLUDE (tech_load_ts, tech_job_id), count(*) AS row_count,
        count(DISTINCT tech_load_ts) AS load_count, min(tech_load_ts) AS first_ts,
        max(tech_load_ts) AS last_ts
    FROM ods_filing GROUP BY ALL
)
SELECT filing_no, sheet_no, row_count, load_count, first_ts, last_ts
FROM records WHERE row_count > 1
