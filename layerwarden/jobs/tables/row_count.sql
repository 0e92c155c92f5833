-- The rows of every table.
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
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'holder' AS table_name,
    count(*) AS row_count
FROM stg_holder
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'balance' AS table_name,
    count(*) AS row_count
FROM stg_balance
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'offer' AS table_name,
    count(*) AS row_count
FROM stg_offer
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'filing' AS table_name,
    count(*) AS row_count
FROM stg_filing
