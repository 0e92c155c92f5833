-- Chains walked down from their ends. A holder that is never reached hangs on a cycle.
WITH RECURSIVE holders AS (
    SELECT * FROM stg_holder
    WHERE holder_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY holder_id
        ORDER BY tech_load_ts DESC, parent_id DESC, full_name DESC, tax_code DESC,
            email DESC, city DESC, region_code DESC, segment DESC, credit_limit DESC,
            opened_on DESC, is_resident DESC, note DESC, tech_job_id DESC
    ) = 1
),
reached AS (
    SELECT holder_id, if(parent_id IS NULL, 'rooted', 'dangling') AS status,
        holder_id AS top_id, 0::BIGINT AS depth
    FROM holders WHERE parent_id IS NULL OR parent_id NOT IN (SELECT holder_id FROM holders)
    UNION ALL
    SELECT child.holder_id, status, top_id, depth + 1
    FROM reached JOIN holders child ON child.parent_id = reached.holder_id
)
SELECT holder_id, coalesce(status, 'cycle') AS chain_status, top_id, depth
FROM holders LEFT JOIN reached USING (holder_id)
