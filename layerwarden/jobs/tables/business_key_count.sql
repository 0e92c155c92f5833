-- The distinct business keys of every history table. Filings have no key.
SELECT 'ODS_CORE' AS table_schema, 'holder' AS table_name,
    (SELECT count(*) FROM (
        SELECT DISTINCT holder_id FROM ods_holder
    )) AS bk_counts
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'balance' AS table_name,
    (SELECT count(*) FROM (
        SELECT DISTINCT account_id, currency FROM ods_balance
    )) AS bk_counts
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'offer' AS table_name,
    (SELECT count(*) FROM (
        SELECT DISTINCT offer_code FROM ods_offer
    )) AS bk_counts
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'filing' AS table_name,
    NULL::BIGINT AS bk_counts
