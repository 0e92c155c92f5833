-- The repeated balance keys of both layers.
SELECT 'ods' AS layer, account_id, currency, tech_load_ts, count(*) AS row_count,
    count(DISTINCT whole_row) AS variant_count
FROM ods_balance whole_row GROUP BY account_id, currency, tech_load_ts HAVING count(*) > 1
UNION ALL
SELECT 'stg', account_id, currency, NULL, count(*), count(DISTINCT whole_row)
FROM stg_balance whole_row GROUP BY account_id, currency HAVING count(*) > 1
