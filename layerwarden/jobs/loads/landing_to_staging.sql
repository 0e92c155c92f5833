-- Every data line with its typed fields or the reason for its rejection.
WITH decoded AS (
    SELECT *, regexp_replace(try(decode(raw_line)), '\r\z', '') AS text
    FROM landed_balance WHERE line_no <> 1
),
fields AS (
    SELECT *, [nullif(part, '') FOR part IN string_split(text, '|')] AS field FROM decoded
),
judged AS (
    SELECT *,
        CASE WHEN text IS NULL THEN 'encoding'
            WHEN len(field) <> 9 THEN 'field_count'
            WHEN field[1] NOT SIMILAR TO '-?[0-9]{1,18}'
                OR field[3] NOT SIMILAR TO '-?[0-9]{1,18}'
                OR field[7] NOT SIMILAR TO '-?[0-9]{1,18}'
                OR field[6] NOT SIMILAR TO '-?[0-9]{1,16}(\.[0-9]{1,2})?'
                OR field[8] NOT SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' OR field[8] < '0001'
                OR (field[8] IS NOT NULL AND try_cast(field[8] AS DATE) IS NULL) THEN 'type'
            WHEN field[1] IS NULL OR field[2] IS NULL THEN 'missing_key'
            WHEN strlen(field[2]) > 3 OR strlen(field[4]) > 16 OR strlen(field[5]) > 10
                OR strlen(field[9]) > 120 THEN 'too_long'
        END AS reject_reason
    FROM fields
)
SELECT file_name, line_no, reject_reason,
    kept[1]::BIGINT AS account_id,
    kept[2] AS currency,
    kept[3]::BIGINT AS holder_id,
    kept[4] AS product,
    kept[5] AS status,
    kept[6]::DECIMAL(18, 2) AS amount,
    kept[7]::BIGINT AS operation_count,
    kept[8]::DATE AS value_date,
    kept[9] AS memo,
    received_ts AS tech_load_ts
FROM (SELECT *, if(reject_reason IS NULL, field, NULL) AS kept FROM judged)
