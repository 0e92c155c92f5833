-- The transitive closure of sharing a tax code or an email.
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
claims AS (
    SELECT holder_id, kind,
        translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS claim
    FROM holders UNPIVOT (text FOR kind IN (tax_code, email))
    WHERE claim <> '' AND (kind, claim) <> ('tax_code', '000000000000')
),
links AS (
    SELECT a.holder_id, b.holder_id AS other_id FROM claims a JOIN claims b USING (kind, claim)
),
connected AS (
    SELECT * FROM links
    UNION
    SELECT c.holder_id, l.other_id FROM connected c JOIN links l ON l.holder_id = c.other_id
)
SELECT holder_id, min(other_id) AS group_id, count(*) AS group_size
FROM connected GROUP BY holder_id HAVING count(*) > 1
