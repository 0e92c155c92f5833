-- The holders that lose rows with the last job, and their newest remaining row.
WITH marked AS (
    SELECT *, (tech_job_id = (SELECT max(tech_job_id) FROM stg_holder)) IS TRUE AS faulty
    FROM ods_holder
),
counts AS (
    SELECT holder_id, count(*) FILTER (faulty) AS removed_rows,
        count(*) FILTER (NOT faulty) AS remaining_rows
    FROM marked GROUP BY holder_id
),
restored AS (
    SELECT * FROM marked
    WHERE NOT faulty
    QUALIFY row_number() OVER (
        PARTITION BY holder_id
        ORDER BY tech_load_ts DESC, parent_id DESC, full_name DESC, tax_code DESC,
            email DESC, city DESC, region_code DESC, segment DESC, credit_limit DESC,
            opened_on DESC, is_resident DESC, note DESC, tech_job_id DESC,
            tech_is_deleted DESC
    ) = 1
)
SELECT c.holder_id, removed_rows, remaining_rows, tech_load_ts AS restored_ts,
    tech_is_deleted AS restored_flag, credit_limit AS restored_credit_limit
FROM counts c LEFT JOIN restored r ON c.holder_id IS NOT DISTINCT FROM r.holder_id
WHERE removed_rows > 0
