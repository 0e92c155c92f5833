-- The shapes of holders' text values.
WITH shaped AS (
    SELECT column_name, text,
        text.regexp_replace('[0-9]+', '9', 'g').regexp_replace('[A-Z]+', 'A', 'g')
            .regexp_replace('[a-z]+', 'a', 'g').regexp_replace('[^\x00-\x7F]+', 'U', 'g') AS shape
    FROM ods_holder
    UNPIVOT (text FOR column_name IN (full_name, tax_code, email, city, region_code))
)
SELECT column_name, shape, count(*) AS value_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS value_share, min(text) AS example
FROM shaped GROUP BY column_name, shape
