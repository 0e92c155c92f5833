-- Each day's balance metrics as robust z-scores. quantile_disc gives the lower median.
WITH days AS (
    SELECT tech_load_ts::DATE AS load_date,
        count(*) FILTER (status IS NULL) / count(*) AS status_null_share,
        count(*) FILTER (amount IS NULL) / count(*) AS amount_null_share,
        (count(*) - count(DISTINCT row(account_id, currency, tech_load_ts))) / count(*)
            AS surplus_share,
        quantile_disc(abs(amount), 0.5)::DOUBLE AS median_amount
    FROM ods_balance WHERE tech_load_ts IS NOT NULL GROUP BY ALL
),
centered AS (
    SELECT *, quantile_disc(metric_value, 0.5) OVER (PARTITION BY metric) AS center
    FROM days UNPIVOT (metric_value FOR metric IN (COLUMNS(* EXCLUDE (load_date))))
)
SELECT *, (metric_value - center) / (1.4826 * spread) AS score, abs(score) > 5 AS is_anomaly
FROM (
    SELECT *,
        greatest(quantile_disc(abs(metric_value - center), 0.5) OVER (PARTITION BY metric), 0.005)
            AS spread
    FROM centered
)
