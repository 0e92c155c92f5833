-- Balance rows per layer and load day.
SELECT layer, coalesce(tech_load_ts::DATE, DATE '1999-01-01') AS load_date, count(*) AS row_count,
    count(*) FILTER (account_id IS NULL OR currency IS NULL) AS null_key_rows,
    min(tech_load_ts) AS first_ts, max(tech_load_ts) AS last_ts
FROM (SELECT 'ods' AS layer, * FROM ods_balance UNION ALL SELECT 'stg', * FROM stg_balance)
GROUP BY ALL
