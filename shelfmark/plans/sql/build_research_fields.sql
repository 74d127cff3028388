-- Research-field dimension: trimmed codes, collapsed descriptions, first row per code,
-- parent code of six-digit codes.
WITH numbered AS (
    SELECT row_number() OVER () AS rn, code, description FROM research_fields
), cleaned AS (
    SELECT rn, regexp_replace(code, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS code, trim(regexp_replace(description, '[\t\n\x0b\f\r\x85\p{Z}]+', ' ', 'g')) AS description
    FROM numbered
)
SELECT code,
       arg_min(description, rn) AS description,
       CASE WHEN regexp_full_match(code, '[0-9]{6}') THEN substr(code, 1, 4) END AS parent_code
FROM cleaned
WHERE code <> '' AND description <> ''
GROUP BY code
