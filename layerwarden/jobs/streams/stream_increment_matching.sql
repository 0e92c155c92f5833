-- The history rows within three hours of each staged balance's latest stamp.
WITH staged AS (
    SELECT account_id, currency, max(tech_load_ts) AS staged_ts FROM stg_balance
    WHERE account_id IS NOT NULL AND currency IS NOT NULL AND tech_load_ts IS NOT NULL
    GROUP BY ALL
)
SELECT s.account_id, s.currency, staged_ts, count(h.tech_load_ts) AS loaded,
    min(h.tech_load_ts) AS loaded_ts,
    (epoch_us(loaded_ts) - epoch_us(staged_ts)) // 1000000 AS delay_seconds
FROM staged s LEFT JOIN ods_balance h
    ON h.account_id = s.account_id AND h.currency = s.currency
    AND h.tech_load_ts BETWEEN staged_ts AND staged_ts + INTERVAL 3 HOUR
GROUP BY s.account_id, s.currency, staged_ts
