-- The offer codes that share a folded spelling.
WITH codes AS (
    SELECT offer_code, count(*) FILTER (NOT staged) AS ods_rows,
        count(*) FILTER (staged) AS stg_rows
    FROM (SELECT offer_code, false AS staged FROM ods_offer
          UNION ALL SELECT offer_code, true FROM stg_offer)
    WHERE offer_code IS NOT NULL GROUP BY offer_code
)
SELECT offer_code,
    translate(trim(offer_code, ' '),
        'abcdefghijklmnopqrstuvwxyzАВЕКМНОРСТХ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZABEKMHOPCTX')
        AS folded_code,
    count(*) OVER (PARTITION BY folded_code) AS spelling_count, ods_rows, stg_rows
FROM codes
QUALIFY spelling_count > 1
