-- The staged holders that are new or revived.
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
)
SELECT b.*, if(p.holder_id IS NULL, 'new', 'revived') AS insert_kind, p.tech_load_ts AS deleted_ts
FROM batch b LEFT JOIN prior p ON b.holder_id = p.holder_id
WHERE p.holder_id IS NULL OR p.tech_is_deleted = 1
