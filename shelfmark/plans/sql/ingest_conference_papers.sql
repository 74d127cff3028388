-- Valid, cleaned conference papers records in table order.
WITH numbered AS (
    SELECT row_number() OVER () AS record_no, * FROM conference_papers
), cleaned AS (
    SELECT record_no,
           regexp_replace(id, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS source_id,
           author,
           trim(regexp_replace(booktitle, '[\t\n\x0b\f\r\x85\p{Z}]+', ' ', 'g')) AS booktitle,
           trim(regexp_replace(title, '[\t\n\x0b\f\r\x85\p{Z}]+', ' ', 'g')) AS title,
           regexp_replace(year, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS year_text,
           regexp_replace(pages, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS pages,
           regexp_replace(url, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS url
    FROM numbered
)
SELECT record_no, source_id, author, booktitle,
       substr(title, 1, 500) AS title,
       CASE WHEN regexp_full_match(year_text, '[+-]?[0-9]{1,9}')
                 AND TRY_CAST(year_text AS INTEGER) BETWEEN 1900 AND 2100
            THEN CAST(year_text AS INTEGER) END AS year,
       substr(pages, 1, 100) AS pages,
       substr(url, 1, 500) AS url
FROM cleaned
WHERE booktitle IS NOT NULL AND booktitle <> '' AND title IS NOT NULL AND title <> ''
