-- The holders whose newest row is not a tombstone.
WITH newest AS (
    SELECT * FROM ods_holder
    WHERE holder_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY holder_id
        ORDER BY tech_load_ts DESC, parent_id DESC, full_name DESC, tax_code DESC,
            email DESC, city DESC, region_code DESC, segment DESC, credit_limit DESC,
            opened_on DESC, is_resident DESC, note DESC, tech_job_id DESC,
            tech_is_deleted DESC
    ) = 1
)
SELECT * FROM newest WHERE tech_is_deleted IS DISTINCT FROM 1
