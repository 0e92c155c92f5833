-- How nearly each of six holder columns determines each other one.
WITH chosen AS (
    SELECT COLUMNS(['holder_id', 'tax_code', 'city', 'region_code', 'segment', 'is_resident'])
        ::VARCHAR
    FROM stg_holder
),
names AS (
    SELECT column_name FROM (SELECT count(COLUMNS(*)) FROM chosen)
    UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
),
rules AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent
    FROM names a JOIN names b ON a.column_name <> b.column_name
),
cells AS (
    FROM (SELECT row_number() OVER (ORDER BY chosen) AS row_no, * FROM chosen)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
),
combinations AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.text, count(*) AS size
    FROM cells a JOIN cells b USING (row_no)
    GROUP BY a.column_name, b.column_name, a.text, b.text
),
per_value AS (
    SELECT determinant, dependent, sum(size) AS size, max(size) AS majority, count(*) AS variants
    FROM combinations GROUP BY determinant, dependent, text
)
SELECT determinant, dependent, coalesce(sum(size), 0)::BIGINT AS row_count,
    count(size) AS group_count, count(*) FILTER (variants > 1) AS broken_groups,
    coalesce(sum(size - majority), 0)::BIGINT AS violating_rows,
    1 - violating_rows / nullif(row_count, 0) AS strength
FROM rules LEFT JOIN per_value USING (determinant, dependent)
GROUP BY determinant, dependent
