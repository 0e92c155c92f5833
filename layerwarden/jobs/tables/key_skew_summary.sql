-- Bucket sizes under each candidate segmentation key.
WITH texts AS (
    SELECT 'account_id,currency' AS candidate,
        coalesce(account_id::VARCHAR, '') || '|' || coalesce(currency::VARCHAR, '') AS text
    FROM ods_balance
    UNION ALL
    SELECT 'account_id,value_date' AS candidate,
        coalesce(account_id::VARCHAR, '') || '|' || coalesce(value_date::VARCHAR, '') AS text
    FROM ods_balance
    UNION ALL
    SELECT 'holder_id' AS candidate,
        coalesce(holder_id::VARCHAR, '') AS text
    FROM ods_balance
    UNION ALL
    SELECT 'currency' AS candidate,
        coalesce(currency::VARCHAR, '') AS text
    FROM ods_balance
    UNION ALL
    SELECT 'value_date' AS candidate,
        coalesce(value_date::VARCHAR, '') AS text
    FROM ods_balance
),
per_key AS (
    SELECT candidate, ('0x' || md5(text)[:8])::BIGINT % 8 AS bucket, count(*) AS key_rows
    FROM texts GROUP BY candidate, text
),
buckets AS (
    SELECT candidate, count(*) AS keys, max(key_rows) AS heaviest, sum(key_rows) AS size,
        size * 100 // sum(size) OVER (PARTITION BY candidate) AS share
    FROM per_key GROUP BY candidate, bucket
)
SELECT candidate, sum(keys)::BIGINT AS key_count, max(heaviest) AS heaviest_key_rows,
    count(*) AS occupied_buckets, max(size)::BIGINT AS fullest_bucket_rows,
    array_to_string(list_sort(list(DISTINCT share)), '%,') || '%' AS segmentation
FROM buckets GROUP BY candidate
