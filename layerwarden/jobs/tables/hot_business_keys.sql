-- The 100 balances with the most rows.
SELECT row_number() OVER (
        ORDER BY count(*) DESC, account_id NULLS FIRST, currency NULLS FIRST
    )::INT AS heat_rank,
    account_id, currency, count(*) AS row_count, count(DISTINCT tech_load_ts) AS stamp_count,
    count(DISTINCT tech_load_ts::DATE) AS load_days,
    count(*) / (SELECT count(*) FROM ods_balance) AS row_share
FROM ods_balance GROUP BY account_id, currency
QUALIFY heat_rank <= 100
