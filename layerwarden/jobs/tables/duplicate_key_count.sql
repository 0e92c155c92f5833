-- The repeated key values of every table. Filings have no key.
SELECT 'ODS_CORE' AS table_schema, 'holder' AS table_name,
    (SELECT count(*) FROM (
        SELECT 1 FROM ods_holder GROUP BY holder_id, tech_load_ts
        HAVING count(*) > 1
    )) AS pk_doubles
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'balance' AS table_name,
    (SELECT count(*) FROM (
        SELECT 1 FROM ods_balance GROUP BY account_id, currency, tech_load_ts
        HAVING count(*) > 1
    )) AS pk_doubles
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'offer' AS table_name,
    (SELECT count(*) FROM (
        SELECT 1 FROM ods_offer GROUP BY offer_code, tech_load_ts
        HAVING count(*) > 1
    )) AS pk_doubles
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'filing' AS table_name,
    NULL::BIGINT AS pk_doubles
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'holder' AS table_name,
    (SELECT count(*) FROM (
        SELECT 1 FROM stg_holder GROUP BY holder_id
        HAVING count(*) > 1
    )) AS pk_doubles
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'balance' AS table_name,
    (SELECT count(*) FROM (
        SELECT 1 FROM stg_balance GROUP BY account_id, currency
        HAVING count(*) > 1
    )) AS pk_doubles
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'offer' AS table_name,
    (SELECT count(*) FROM (
        SELECT 1 FROM stg_offer GROUP BY offer_code
        HAVING count(*) > 1
    )) AS pk_doubles
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'filing' AS table_name,
    NULL::BIGINT AS pk_doubles
