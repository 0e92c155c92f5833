-- The types that the values of the filings' spare fields fit.
WITH counts AS (
    SELECT column_name, count(*) FILTER (text <> '') AS filled_count,
        count(*) FILTER (text SIMILAR TO '-?[0-9]+') AS integer_count,
        count(*) FILTER (text SIMILAR TO '-?[0-9]+(\.[0-9]+)?') AS decimal_count,
        count(try_cast(text AS DATE))
            FILTER (text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND text > '0001') AS date_count,
        count(*) FILTER (lower(text) IN ('true', 'false')) AS boolean_count
    FROM ods_filing UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('^flex_')))
    GROUP BY column_name
)
SELECT *,
    CASE WHEN filled_count = 0 THEN 'empty'
        WHEN integer_count >= 0.95 * filled_count THEN 'integer'
        WHEN decimal_count >= 0.95 * filled_count THEN 'decimal'
        WHEN date_count >= 0.95 * filled_count THEN 'date'
        WHEN boolean_count >= 0.95 * filled_count THEN 'boolean'
        ELSE 'text' END AS suggested_type,
    filled_count - CASE suggested_type WHEN 'integer' THEN integer_count
        WHEN 'decimal' THEN decimal_count WHEN 'date' THEN date_count
        WHEN 'boolean' THEN boolean_count ELSE filled_count END AS misfit_count
FROM counts
