-- The distance between the staged balances and the history before them.
WITH earlier AS (
    SELECT * FROM ods_balance WHERE tech_load_ts < (SELECT min(tech_load_ts) FROM stg_balance)
),
counts AS (
    SELECT column_name, text, count(*) FILTER (NOT staged) AS old, count(*) FILTER (staged) AS new
    FROM (SELECT false AS staged, COLUMNS(*)::VARCHAR FROM earlier
          UNION ALL SELECT true, COLUMNS(*)::VARCHAR FROM stg_balance)
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (currency, product, status, amount, operation_count)
    )
    GROUP BY ALL
),
gaps AS (
    SELECT column_name, nullif(sum(old) OVER whole, 0) AS old_total,
        nullif(sum(new) OVER whole, 0) AS new_total,
        abs(old / old_total - new / new_total) AS gap,
        abs(sum(old) OVER up_to / old_total - sum(new) OVER up_to / new_total) AS cumulative_gap
    FROM counts WHERE text IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name),
        up_to AS (PARTITION BY column_name ORDER BY try_cast(text AS DECIMAL(38, 2)))
)
SELECT column_name,
    sum(if(text IS NULL, old, 0)) / nullif(sum(old), 0) AS history_null_share,
    sum(if(text IS NULL, new, 0)) / nullif(sum(new), 0) AS batch_null_share,
    (SELECT if(g.column_name IN ('amount', 'operation_count'), max(cumulative_gap), sum(gap) / 2)
     FROM gaps g WHERE g.column_name = counts.column_name GROUP BY g.column_name) AS distance,
    count(text) FILTER (old = 0) AS unseen_values
FROM counts GROUP BY column_name
