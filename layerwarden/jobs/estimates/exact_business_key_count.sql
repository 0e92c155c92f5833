-- What approx_business_key_count estimates.
SELECT 'ods_holder' AS source_table, count(*) AS row_count,
    count(DISTINCT row(holder_id)) AS key_estimate
FROM ods_holder
UNION ALL
SELECT 'ods_balance' AS source_table, count(*) AS row_count,
    count(DISTINCT row(account_id, currency)) AS key_estimate
FROM ods_balance
UNION ALL
SELECT 'ods_offer' AS source_table, count(*) AS row_count,
    count(DISTINCT row(offer_code)) AS key_estimate
FROM ods_offer
