-- The holders whose loaded rows are not what their expected change calls for.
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
expected AS (
    SELECT holder_id,
        CASE WHEN b.staged AND (p.tech_load_ts IS NULL OR p.tech_is_deleted = 1) THEN 'insert'
            WHEN p.tech_is_deleted = 0 AND b.staged IS NULL THEN 'delete'
            WHEN p.tech_is_deleted = 0 AND
                (b.parent_id IS DISTINCT FROM p.parent_id
                 OR b.full_name IS DISTINCT FROM p.full_name
                 OR b.tax_code IS DISTINCT FROM p.tax_code
                 OR b.email IS DISTINCT FROM p.email OR b.city IS DISTINCT FROM p.city
                 OR b.region_code IS DISTINCT FROM p.region_code
                 OR b.segment IS DISTINCT FROM p.segment
                 OR b.credit_limit IS DISTINCT FROM p.credit_limit
                 OR b.opened_on IS DISTINCT FROM p.opened_on
                 OR b.is_resident IS DISTINCT FROM p.is_resident
                 OR b.note IS DISTINCT FROM p.note)
            THEN 'update' END AS change
    FROM (SELECT *, true AS staged FROM batch) b FULL JOIN prior p USING (holder_id)
),
written AS (
    SELECT holder_id, count(*) AS size, min(tech_is_deleted) AS flag FROM ods_holder
    WHERE tech_load_ts >= (SELECT max(tech_load_ts) FROM stg_holder) GROUP BY holder_id
)
SELECT holder_id, coalesce(change, 'none') AS expected_change, coalesce(size, 0) AS loaded,
    CASE WHEN expected_change <> 'none' AND loaded = 0 THEN 'missing'
        WHEN expected_change = 'none' AND loaded > 0 THEN 'unexpected'
        WHEN loaded > 1 THEN 'repeated'
        WHEN loaded = 1 AND flag IS DISTINCT FROM if(change = 'delete', 1, 0) THEN 'wrong_flag'
    END AS finding
FROM expected FULL JOIN written USING (holder_id)
WHERE holder_id IS NOT NULL AND finding IS NOT NULL
