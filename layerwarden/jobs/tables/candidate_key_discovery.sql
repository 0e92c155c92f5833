-- The minimal nearly unique column sets, by counting all of them. A set is a bit mask.
WITH combinations AS (
    SELECT 127 - grouping(
        filing_no, sheet_no, holder_id, form_code, filed_on, subject, tech_load_ts
    ) AS members
    FROM ods_filing
    GROUP BY CUBE (filing_no, sheet_no, holder_id, form_code, filed_on, subject, tech_load_ts)
),
qualifying AS (
    SELECT members, count(*) AS distinct_count FROM combinations WHERE members > 0
    GROUP BY members HAVING count(*) * 100 >= (SELECT count(*) FROM ods_filing) * 95
)
SELECT concat_ws(',',
        if(members & 64 > 0, 'filing_no', NULL),
        if(members & 32 > 0, 'sheet_no', NULL),
        if(members & 16 > 0, 'holder_id', NULL),
        if(members & 8 > 0, 'form_code', NULL),
        if(members & 4 > 0, 'filed_on', NULL),
        if(members & 2 > 0, 'subject', NULL),
        if(members & 1 > 0, 'tech_load_ts', NULL)
    ) AS key_columns,
    bit_count(members)::INT AS key_size, distinct_count,
    (SELECT count(*) FROM ods_filing) AS row_count
FROM qualifying q
WHERE NOT EXISTS (
    FROM qualifying part WHERE part.members <> q.members AND part.members & q.members = part.members
)
