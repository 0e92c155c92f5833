-- The referenced holders that are unknown or deleted.
WITH holders AS (
    SELECT * FROM ods_holder
    QUALIFY row_number() OVER (
        PARTITION BY holder_id
        ORDER BY tech_load_ts DESC, parent_id DESC, full_name DESC, tax_code DESC,
            email DESC, city DESC, region_code DESC, segment DESC, credit_limit DESC,
            opened_on DESC, is_resident DESC, note DESC, tech_job_id DESC,
            tech_is_deleted DESC
    ) = 1
),
pointers AS (
    SELECT 'ods_balance.holder_id' AS referrer, holder_id, tech_load_ts FROM ods_balance
    UNION ALL SELECT 'ods_filing.holder_id', holder_id, tech_load_ts FROM ods_filing
    UNION ALL SELECT 'ods_holder.parent_id', parent_id, tech_load_ts FROM ods_holder
)
SELECT referrer, r.holder_id, if(h.holder_id IS NULL, 'unknown', 'deleted') AS problem,
    count(*) AS row_count, max(r.tech_load_ts) AS last_ts
FROM pointers r LEFT JOIN holders h ON h.holder_id = r.holder_id
WHERE r.holder_id IS NOT NULL AND (h.holder_id IS NULL OR h.tech_is_deleted = 1)
GROUP BY ALL
