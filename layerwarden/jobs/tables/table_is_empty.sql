-- Whether each table lacks rows.
SELECT 'ODS_CORE' AS table_schema, 'holder' AS table_name,
    count(*) = 0 AS is_empty
FROM ods_holder
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'balance' AS table_name,
    count(*) = 0 AS is_empty
FROM ods_balance
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'offer' AS table_name,
    count(*) = 0 AS is_empty
FROM ods_offer
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'filing' AS table_name,
    count(*) = 0 AS is_empty
FROM ods_filing
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'holder' AS table_name,
    count(*) = 0 AS is_empty
FROM stg_holder
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'balance' AS table_name,
    count(*) = 0 AS is_empty
FROM stg_balance
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'offer' AS table_name,
    count(*) = 0 AS is_empty
FROM stg_offer
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'filing' AS table_name,
    count(*) = 0 AS is_empty
FROM stg_filing
