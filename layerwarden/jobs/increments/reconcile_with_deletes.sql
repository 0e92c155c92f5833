-- Expected holder changes against loaded rows.
WITH batch AS (
    SELECT * FROM stg_holder
    QUALIFY row_number() OVER (
        PARTITION BY holder_id
        ORDER BY tech_load_ts DESC, parent_id DESC, full_name DESC, tax_code DESC,
            email DESC, city DESC, region_code DESC, segment DESC, credit_limit DESC,
            opened_on DESC, is_resident DESC, note DESC, tech_job_id DESC
    ) = 1
),
prior AS (
    SELECT * FROM ods_holder
    WHERE tech_load_ts < (SELECT min(tech_load_ts) FROM stg_holder)
    QUALIFY row_number() OVER (
        PARTITION BY holder_id
        ORDER BY tech_load_ts DESC, parent_id DESC, full_name DESC, tax_code DESC,
            email DESC, city DESC, region_code DESC, segment DESC, credit_limit DESC,
            opened_on DESC, is_resident DESC, note DESC, tech_job_id DESC,
            tech_is_deleted DESC
    ) = 1
),
counts AS (
    SELECT
        (SELECT count(*) FROM batch b LEFT JOIN prior p
             ON b.holder_id = p.holder_id
         WHERE p.tech_load_ts IS NULL OR p.tech_is_deleted = 1) AS inserts,
        (SELECT count(*) FROM batch b JOIN prior p USING (holder_id)
         WHERE p.tech_is_deleted = 0 AND
            (b.parent_id IS DISTINCT FROM p.parent_id
             OR b.full_name IS DISTINCT FROM p.full_name
             OR b.tax_code IS DISTINCT FROM p.tax_code
             OR b.email IS DISTINCT FROM p.email OR b.city IS DISTINCT FROM p.city
             OR b.region_code IS DISTINCT FROM p.region_code
             OR b.segment IS DISTINCT FROM p.segment
             OR b.credit_limit IS DISTINCT FROM p.credit_limit
             OR b.opened_on IS DISTINCT FROM p.opened_on
             OR b.is_resident IS DISTINCT FROM p.is_resident
             OR b.note IS DISTINCT FROM p.note)) AS updates,
        (SELECT count(*) FROM prior p ANTI JOIN batch b USING (holder_id)
         WHERE p.tech_is_deleted = 0) AS deletes,
        (SELECT count(*) FROM ods_holder
         WHERE tech_load_ts >= (SELECT max(tech_load_ts) FROM stg_holder)) AS loaded
)
SELECT *, inserts + updates + deletes = loaded AS is_consistent FROM counts
