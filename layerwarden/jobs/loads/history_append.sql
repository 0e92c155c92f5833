-- The offer history with the new, returning and changed staged offers added.
WITH batch AS (
    SELECT * FROM stg_offer
    QUALIFY row_number() OVER (
        PARTITION BY offer_code
        ORDER BY tech_load_ts DESC, title DESC, price DESC, billing_unit DESC,
            valid_until DESC, tech_job_id DESC
    ) = 1
),
stored AS (
    SELECT * FROM ods_offer
    QUALIFY row_number() OVER (
        PARTITION BY offer_code
        ORDER BY tech_load_ts DESC, title DESC, price DESC, billing_unit DESC,
            valid_until DESC, tech_job_id DESC, tech_is_deleted DESC
    ) = 1
)
SELECT * FROM ods_offer
UNION ALL
SELECT b.*, 0 FROM batch b LEFT JOIN stored p ON b.offer_code = p.offer_code
WHERE p.offer_code IS NULL OR p.tech_is_deleted = 1 OR
    (b.title IS DISTINCT FROM p.title OR b.price IS DISTINCT FROM p.price
     OR b.billing_unit IS DISTINCT FROM p.billing_unit
     OR b.valid_until IS DISTINCT FROM p.valid_until)
