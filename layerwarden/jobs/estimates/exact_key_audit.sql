-- What sampled_key_audit estimates.
SELECT 'ods_holder' AS source_table, coalesce(sum(size), 0) AS row_count,
    count(*) AS key_estimate, count(*) FILTER (size > 1) AS doubles_estimate
FROM (SELECT count(*) AS size FROM ods_holder GROUP BY holder_id, tech_load_ts)
UNION ALL
SELECT 'ods_balance' AS source_table, coalesce(sum(size), 0) AS row_count,
    count(*) AS key_estimate, count(*) FILTER (size > 1) AS doubles_estimate
FROM (SELECT count(*) AS size FROM ods_balance GROUP BY account_id, currency, tech_load_ts)
