-- Acronym-shaped journal names: no white space, 2..10 characters, letters and digits
-- once dots are removed.
WITH names AS (SELECT DISTINCT journal AS value FROM journal_articles WHERE journal IS NOT NULL),
trimmed AS (SELECT value, regexp_replace(value, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS t FROM names)
SELECT value,
       coalesce(NOT regexp_matches(t, '[\t\n\x0b\f\r\x85\p{Z}]')
                AND length(t) BETWEEN 2 AND 10
                AND regexp_full_match(replace(t, '.', ''), '[\p{L}\p{N}]+'), false) AS is_acronym
FROM trimmed
