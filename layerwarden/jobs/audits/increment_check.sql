-- Expected changes against loaded rows, for every pair with history. Filings have no key.
WITH holder_batch AS (
    SELECT * FROM stg_holder
    QUALIFY row_number() OVER (
        PARTITION BY holder_id
        ORDER BY tech_load_ts DESC, parent_id DESC, full_name DESC, tax_code DESC,
            email DESC, city DESC, region_code DESC, segment DESC, credit_limit DESC,
            opened_on DESC, is_resident DESC, note DESC, tech_job_id DESC
    ) = 1
),
holder_prior AS (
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
holder_counts AS (
    SELECT
        (SELECT count(*) FROM holder_batch b LEFT JOIN holder_prior p
             ON b.holder_id = p.holder_id
         WHERE p.tech_load_ts IS NULL OR p.tech_is_deleted = 1) AS inserts,
        (SELECT count(*) FROM holder_batch b JOIN holder_prior p USING (holder_id)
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
        (SELECT count(*) FROM holder_prior p ANTI JOIN holder_batch b USING (holder_id)
         WHERE p.tech_is_deleted = 0) AS deletes,
        (SELECT count(*) FROM ods_holder
         WHERE tech_load_ts >= (SELECT max(tech_load_ts) FROM stg_holder)) AS loaded
),
balance_batch AS (
    SELECT * FROM stg_balance
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
            amount DESC, operation_count DESC, value_date DESC, memo DESC,
            tech_job_id DESC
    ) = 1
),
balance_prior AS (
    SELECT * FROM ods_balance
    WHERE tech_load_ts < (SELECT min(tech_load_ts) FROM stg_balance)
    QUALIFY row_number() OVER (
        PARTITION BY account_id, currency
        ORDER BY tech_load_ts DESC, holder_id DESC, product DESC, status DESC,
            amount DESC, operation_count DESC, value_date DESC, memo DESC,
            tech_job_id DESC
    ) = 1
),
balance_counts AS (
    SELECT
        (SELECT count(*) FROM balance_batch b LEFT JOIN balance_prior p
             ON b.account_id = p.account_id AND b.currency = p.currency
         WHERE p.tech_load_ts IS NULL) AS inserts,
        (SELECT count(*) FROM balance_batch b JOIN balance_prior p USING (account_id, currency)
         WHERE (b.holder_id IS DISTINCT FROM p.holder_id OR b.product IS DISTINCT FROM p.product
             OR b.status IS DISTINCT FROM p.status
             OR b.amount IS DISTINCT FROM p.amount
             OR b.operation_count IS DISTINCT FROM p.operation_count
             OR b.value_date IS DISTINCT FROM p.value_date
             OR b.memo IS DISTINCT FROM p.memo)) AS updates,
        0::BIGINT AS deletes,
        (SELECT count(*) FROM ods_balance
         WHERE tech_load_ts >= (SELECT max(tech_load_ts) FROM stg_balance)) AS loaded
),
offer_batch AS (
    SELECT * FROM stg_offer
    QUALIFY row_number() OVER (
        PARTITION BY offer_code
        ORDER BY tech_load_ts DESC, title DESC, price DESC, billing_unit DESC,
            valid_until DESC, tech_job_id DESC
    ) = 1
),
offer_prior AS (
    SELECT * FROM ods_offer
    WHERE tech_load_ts < (SELECT min(tech_load_ts) FROM stg_offer)
    QUALIFY row_number() OVER (
        PARTITION BY offer_code
        ORDER BY tech_load_ts DESC, title DESC, price DESC, billing_unit DESC,
            valid_until DESC, tech_job_id DESC, tech_is_deleted DESC
    ) = 1
),
offer_counts AS (
    SELECT
        (SELECT count(*) FROM offer_batch b LEFT JOIN offer_prior p
             ON b.offer_code = p.offer_code
         WHERE p.tech_load_ts IS NULL OR p.tech_is_deleted = 1) AS inserts,
        (SELECT count(*) FROM offer_batch b JOIN offer_prior p USING (offer_code)
         WHERE p.tech_is_deleted = 0 AND
            (b.title IS DISTINCT FROM p.title OR b.price IS DISTINCT FROM p.price
             OR b.billing_unit IS DISTINCT FROM p.billing_unit
             OR b.valid_until IS DISTINCT FROM p.valid_until)) AS updates,
        (SELECT count(*) FROM offer_prior p ANTI JOIN offer_batch b USING (offer_code)
         WHERE p.tech_is_deleted = 0) AS deletes,
        (SELECT count(*) FROM ods_offer
         WHERE tech_load_ts >= (SELECT max(tech_load_ts) FROM stg_offer)) AS loaded
),
counts AS (
    SELECT 'holder' AS table_name, * FROM holder_counts WHERE EXISTS (FROM stg_holder)
    UNION ALL
    SELECT 'balance' AS table_name, * FROM balance_counts WHERE EXISTS (FROM stg_balance)
    UNION ALL
    SELECT 'offer' AS table_name, * FROM offer_counts WHERE EXISTS (FROM stg_offer)
),
history AS (
    SELECT 'ODS_CORE' AS table_schema, 'holder' AS table_name,
        count(*) AS row_count
    FROM ods_holder
    UNION ALL
    SELECT 'ODS_CORE' AS table_schema, 'balance' AS table_name,
        count(*) AS row_count
    FROM ods_balance
    UNION ALL
    SELECT 'ODS_CORE' AS table_schema, 'offer' AS table_name,
        count(*) AS row_count
    FROM ods_offer
    UNION ALL
    SELECT 'ODS_CORE' AS table_schema, 'filing' AS table_name,
        count(*) AS row_count
    FROM ods_filing
)
SELECT table_schema, table_name, inserts, updates, deletes, loaded,
    inserts + updates + deletes = loaded AS is_consistent
FROM history LEFT JOIN counts USING (table_name)
WHERE row_count > 0
