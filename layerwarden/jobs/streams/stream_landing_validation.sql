-- Each landed file's lines by class, and its verdict.
WITH classified AS (
    SELECT file_name, string_split(try(decode(raw_line)), '|') AS field,
        CASE WHEN line_no = 1 THEN NULL
            WHEN field IS NULL THEN 'encoding'
            WHEN len(field) <> 9 THEN 'field_count'
            WHEN field[1] = '' OR field[2] = '' THEN 'missing_key'
            ELSE 'good' END AS class
    FROM landed_balance
)
SELECT file_name, count(class) AS data_lines,
    count(*) FILTER (class = 'encoding') AS bad_encoding,
    count(*) FILTER (class = 'field_count') AS bad_field_count,
    count(*) FILTER (class = 'missing_key') AS missing_key,
    count(*) FILTER (class = 'good') AS good_lines,
    data_lines > 0 AND good_lines >= 0.95 * data_lines AS accepted
FROM classified GROUP BY file_name
