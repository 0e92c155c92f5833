-- The days from business date to load, by month and product.
WITH ranked AS (
    SELECT date_trunc('month', tech_load_ts)::DATE AS load_month, product,
        (tech_load_ts::DATE - value_date)::INT AS days,
        row_number() OVER (PARTITION BY load_month, product ORDER BY days) AS place,
        count(*) OVER (PARTITION BY load_month, product) AS size
    FROM ods_balance WHERE tech_load_ts IS NOT NULL AND value_date IS NOT NULL
)
SELECT load_month, product, count(*) AS row_count, count(*) FILTER (days < 0) AS future_rows,
    count(*) FILTER (days > 3) AS late_rows,
    min(days) FILTER (place >= 0.5 * size) AS median_lag,
    min(days) FILTER (place >= 0.99 * size) AS p99_lag, max(days) AS max_lag
FROM ranked GROUP BY ALL
