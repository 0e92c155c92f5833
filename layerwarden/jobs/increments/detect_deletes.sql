-- The live prior holders that are not staged.
WITH prior AS (
    SELECT * FROM ods_holder
    WHERE tech_load_ts < (SELECT min(tech_load_ts) FROM stg_holder)
    QUALIFY row_number() OVER (
        PARTITION BY holder_id
        ORDER BY tech_load_ts DESC, parent_id DESC, full_name DESC, tax_code DESC,
            email DESC, city DESC, region_code DESC, segment DESC, credit_limit DESC,
            opened_on DESC, is_resident DESC, note DESC, tech_job_id DESC,
            tech_is_deleted DESC
    ) = 1
)
SELECT * EXCLUDE (tech_is_deleted) FROM prior ANTI JOIN stg_holder USING (holder_id)
WHERE tech_is_deleted = 0
