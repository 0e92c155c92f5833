-- Malformed filing texts, cut into characters and single bad bytes by their hex digits, and put
-- together again with U+FFFD.
WITH malformed AS (
    SELECT filing_no, sheet_no, column_name, bytes,
        regexp_extract_all(hex(bytes), '[CD].[89AB].|E.(?:[89AB].){2}|F.(?:[89AB].){3}|..')
            AS pieces
    FROM ods_filing UNPIVOT (bytes FOR column_name IN (subject, body))
    WHERE try(decode(bytes)) IS NULL
)
SELECT filing_no, sheet_no, column_name, octet_length(bytes) AS raw_bytes,
    regexp_replace(
        array_to_string([coalesce(try(decode(unhex(piece))), chr(65533)) FOR piece IN pieces], ''),
        '\x{FFFD}+', chr(65533), 'g'
    ) AS repaired
FROM malformed
