-- Each snapshot compared with the one before it, or the first with the live history.
WITH snapshots AS (
    SELECT * FROM stg_offer
    WHERE offer_code IS NOT NULL AND tech_load_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY offer_code, tech_load_ts
        ORDER BY title DESC, price DESC, billing_unit DESC, valid_until DESC,
            tech_job_id DESC
    ) = 1
),
opening AS (
    SELECT * FROM ods_offer
    WHERE offer_code IS NOT NULL AND tech_load_ts < (SELECT min(tech_load_ts) FROM snapshots)
    QUALIFY row_number() OVER (
        PARTITION BY offer_code
        ORDER BY tech_load_ts DESC, title DESC, price DESC, billing_unit DESC,
            valid_until DESC, tech_job_id DESC, tech_is_deleted DESC
    ) = 1
),
states_before AS (
    SELECT offer_code, title, price, billing_unit, valid_until,
        (SELECT min(tech_load_ts) FROM snapshots) AS tech_load_ts
    FROM opening WHERE tech_is_deleted = 0
    UNION ALL
    SELECT offer_code, title, price, billing_unit, valid_until,
        (SELECT min(tech_load_ts) FROM snapshots later WHERE later.tech_load_ts > s.tech_load_ts)
    FROM snapshots s
)
SELECT if(p.offer_code IS NULL, 'insert', 'update') AS change_type,
    b.* EXCLUDE (tech_job_id), 0 AS tech_is_deleted
FROM snapshots b
LEFT JOIN states_before p ON p.offer_code = b.offer_code AND p.tech_load_ts = b.tech_load_ts
WHERE p.offer_code IS NULL OR
    (b.title IS DISTINCT FROM p.title OR b.price IS DISTINCT FROM p.price
     OR b.billing_unit IS DISTINCT FROM p.billing_unit
     OR b.valid_until IS DISTINCT FROM p.valid_until)
UNION ALL
SELECT 'delete', *, 1 FROM states_before ANTI JOIN snapshots USING (offer_code, tech_load_ts)
WHERE tech_load_ts IS NOT NULL
