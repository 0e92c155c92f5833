-- The last load day of every table.
SELECT 'ODS_CORE' AS table_schema, 'holder' AS table_name,
    max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts
FROM ods_holder
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'balance' AS table_name,
    max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts
FROM ods_balance
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'offer' AS table_name,
    max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts
FROM ods_offer
UNION ALL
SELECT 'ODS_CORE' AS table_schema, 'filing' AS table_name,
    max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts
FROM ods_filing
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'holder' AS table_name,
    max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts
FROM stg_holder
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'balance' AS table_name,
    max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts
FROM stg_balance
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'offer' AS table_name,
    max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts
FROM stg_offer
UNION ALL
SELECT 'STG_CORE' AS table_schema, 'filing' AS table_name,
    max(coalesce(tech_load_ts::DATE, DATE '1999-01-01')) AS max_ts
FROM stg_filing
