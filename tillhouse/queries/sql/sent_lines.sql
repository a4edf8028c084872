-- The lines of the senders' files that are not blank, split into fields, each beside its file's header.
WITH stored AS (
    SELECT feed, file_name, line_id,
           CASE WHEN line_id = min(line_id) OVER (PARTITION BY feed, file_name)
                THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line
    FROM feed_lines
), lines AS (
    SELECT feed, file_name, line_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS piece
    FROM (SELECT *, string_split(line, chr(13)) AS pieces FROM stored)
), written AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"\\]|\\["\\]?)*"?[^,]*|[^,]*)', 1) AS spellings
    FROM lines
    WHERE NOT regexp_full_match(line, '[[:space:]]*')
), split AS (
    SELECT *,
           [regexp_replace(regexp_extract(spelling, '^"((?:[^"\\]|\\["\\]?)*)', 1), '\\(["\\])', '\1', 'g')
            || regexp_replace(spelling, '^"(?:[^"\\]|\\["\\]?)*"?', '') FOR spelling IN spellings] AS fields,
           spellings[-1] LIKE '"%' AND regexp_replace(spellings[-1], '^"(?:[^"\\]|\\["\\]?)*', '') = '' AS unclosed
    FROM written
)
SELECT feed, file_name, unclosed,
       try_cast(regexp_extract(file_name, '^' || regexp_escape(feed) || '_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE)
           AS file_date,
       [nullif(field, '') FOR field IN fields] AS fields,
       first(fields) OVER in_file AS header,
       row_number() OVER in_file = 1 AS is_header
FROM split
WINDOW in_file AS (PARTITION BY feed, file_name ORDER BY line_id, piece)
