-- The star as plain SQL: table order from row position, names identified by
-- lower case with accents stripped, booktitles canonicalised step by step.
-- The queries in sql_over_star continue it.
WITH j_stage AS (
    SELECT row_number() OVER () AS record_no, regexp_replace(id, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS source_id, author,
           trim(regexp_replace(journal, '[\t\n\x0b\f\r\x85\p{Z}]+', ' ', 'g')) AS journal, trim(regexp_replace(title, '[\t\n\x0b\f\r\x85\p{Z}]+', ' ', 'g')) AS title,
           regexp_replace(year, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS year_text, regexp_replace(pages, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS pages, regexp_replace(url, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS url
    FROM journal_articles
), c_stage AS (
    SELECT row_number() OVER () AS record_no, regexp_replace(id, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS source_id, author,
           trim(regexp_replace(booktitle, '[\t\n\x0b\f\r\x85\p{Z}]+', ' ', 'g')) AS booktitle, trim(regexp_replace(title, '[\t\n\x0b\f\r\x85\p{Z}]+', ' ', 'g')) AS title,
           regexp_replace(year, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS year_text, regexp_replace(pages, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS pages, regexp_replace(url, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS url
    FROM conference_papers
), j_valid AS (
    SELECT record_no, source_id, journal, substr(title, 1, 500) AS title, CASE WHEN regexp_full_match(year_text, '[+-]?[0-9]{1,9}') AND TRY_CAST(year_text AS INTEGER) BETWEEN 1900 AND 2100 THEN CAST(year_text AS INTEGER) END AS year,
           substr(pages, 1, 100) AS pages, substr(url, 1, 500) AS url
    FROM j_stage WHERE coalesce(journal, '') <> '' AND coalesce(title, '') <> ''
), c_valid AS (
    SELECT record_no, source_id, booktitle, substr(title, 1, 500) AS title, CASE WHEN regexp_full_match(year_text, '[+-]?[0-9]{1,9}') AND TRY_CAST(year_text AS INTEGER) BETWEEN 1900 AND 2100 THEN CAST(year_text AS INTEGER) END AS year,
           substr(pages, 1, 100) AS pages, substr(url, 1, 500) AS url
    FROM c_stage WHERE coalesce(booktitle, '') <> '' AND coalesce(title, '') <> ''
), c_titles AS (
    SELECT booktitle, min(record_no) AS seen, regexp_replace(booktitle, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS t0 FROM c_valid GROUP BY booktitle
), c_step1 AS (
    SELECT booktitle, seen, CASE WHEN strpos(t0, '@') > 0 THEN regexp_replace(substr(t0, strpos(t0, '@') + 1), '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') ELSE t0 END AS t1 FROM c_titles
), c_step2 AS (
    SELECT booktitle, seen, regexp_replace(t1, '[\t\n\x0b\f\r\x85\p{Z}]*\([^)]*\)[\t\n\x0b\f\r\x85\p{Z}]*', ' ', 'g') AS t2 FROM c_step1
), c_step3 AS (
    SELECT booktitle, seen,
           regexp_replace(t2, '(?i)[\t\n\x0b\f\r\x85\p{Z}]*,[\t\n\x0b\f\r\x85\p{Z}]*(?:vol|vol\.|volume|part|no|no\.|issue)[\t\n\x0b\f\r\x85\p{Z}]+[a-z0-9\-]+[\t\n\x0b\f\r\x85\p{Z}]*$', '') AS t3
    FROM c_step2
), c_alias AS (
    SELECT booktitle, seen, canonical, strip_accents(lower(canonical)) AS k
    FROM (SELECT booktitle, seen, trim(regexp_replace((t3)
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:workshops?|Ph\.?D\.?[\t\n\x0b\f\r\x85\p{Z}]+workshops?|Ph\.?[\t\n\x0b\f\r\x85\p{Z}]+D\.?[\t\n\x0b\f\r\x85\p{Z}]+workshops?)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:poster[\t\n\x0b\f\r\x85\p{Z}]+sessions?)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:demonstrations?)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:industrial[\t\n\x0b\f\r\x85\p{Z}]+track|industry[\t\n\x0b\f\r\x85\p{Z}]+track)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:tutorials?)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:companion)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:adjunct)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:best[\t\n\x0b\f\r\x85\p{Z}]+of[\t\n\x0b\f\r\x85\p{Z}]+.*)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:extended[\t\n\x0b\f\r\x85\p{Z}]+abstracts?)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:spring|summer|fall|autumn|winter)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:Asia|Europe|Americas|Pacific|Atlantic)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:short|long|short[\t\n\x0b\f\r\x85\p{Z}]+papers?|long[\t\n\x0b\f\r\x85\p{Z}]+papers?|research[\t\n\x0b\f\r\x85\p{Z}]+papers?)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:symposium[\t\n\x0b\f\r\x85\p{Z}]+poster[\t\n\x0b\f\r\x85\p{Z}]+session)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:satellite[\t\n\x0b\f\r\x85\p{Z}]+events?)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:doctoral[\t\n\x0b\f\r\x85\p{Z}]+consortium|doctoral[\t\n\x0b\f\r\x85\p{Z}]+symposium)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:supplement|supplemental[\t\n\x0b\f\r\x85\p{Z}]+proceedings?)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:\p{Nd}{4})[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:in[\t\n\x0b\f\r\x85\p{Z}]+conjunction[\t\n\x0b\f\r\x85\p{Z}]+with.*)[\t\n\x0b\f\r\x85\p{Z}]*$', '')
        .regexp_replace('(?i)[\t\n\x0b\f\r\x85\p{Z}]+(?:co-located[\t\n\x0b\f\r\x85\p{Z}]+with.*)[\t\n\x0b\f\r\x85\p{Z}]*$', ''), '[\t\n\x0b\f\r\x85\p{Z}]+', ' ', 'g')) AS canonical FROM c_step3)
    WHERE canonical <> ''
), conferences AS (
    SELECT k, conference_title, row_number() OVER (ORDER BY first) AS conference_id
    FROM (SELECT k, arg_min(canonical, seen) AS conference_title, min(seen) AS first FROM c_alias GROUP BY k)
), c_facts AS (
    SELECT row_number() OVER (ORDER BY v.record_no) AS article_id, v.record_no, v.source_id, v.title, v.year,
           v.pages, v.url, conferences.conference_id
    FROM c_valid v JOIN c_alias a USING (booktitle) JOIN conferences USING (k)
), j_names AS (
    SELECT journal, min(record_no) AS first, strip_accents(lower(journal)) AS k
    FROM j_stage WHERE coalesce(journal, '') <> '' GROUP BY journal
), journals AS (
    SELECT k, row_number() OVER (ORDER BY min(first)) AS journal_id, arg_min(journal, first) AS journal
    FROM j_names GROUP BY k
), j_facts AS (
    SELECT row_number() OVER (ORDER BY v.record_no) AS article_id, v.record_no, v.source_id, v.title, v.year,
           v.pages, v.url, journals.journal_id
    FROM j_valid v JOIN journals ON strip_accents(lower(v.journal)) = journals.k
), occurrences AS (
    SELECT src, record_no, source_id, pos, substr(trim(regexp_replace(name, '[\t\n\x0b\f\r\x85\p{Z}]+', ' ', 'g')), 1, 255) AS name
    FROM (
        SELECT 0 AS src, record_no, source_id, unnest(range(1, len(string_split(author, '|')) + 1)) AS pos,
               unnest(string_split(author, '|')) AS name
        FROM c_stage WHERE author IS NOT NULL
        UNION ALL
        SELECT 1, record_no, source_id, unnest(range(1, len(string_split(author, '|')) + 1)),
               unnest(string_split(author, '|'))
        FROM j_stage WHERE author IS NOT NULL
    )
    WHERE trim(regexp_replace(name, '[\t\n\x0b\f\r\x85\p{Z}]+', ' ', 'g')) <> ''
), authors AS (
    SELECT k, author_name, row_number() OVER (ORDER BY author_name) AS author_id
    FROM (
        SELECT strip_accents(lower(name)) AS k, arg_min(name, {'s': src, 'r': record_no, 'p': pos}) AS author_name
        FROM occurrences GROUP BY 1
    )
), named AS (
    SELECT DISTINCT o.src, o.source_id, a.author_id
    FROM occurrences o JOIN authors a ON strip_accents(lower(o.name)) = a.k
    WHERE o.source_id IS NOT NULL
), j_bridge AS (
    SELECT DISTINCT f.article_id, n.author_id FROM j_facts f JOIN named n ON n.src = 1 AND n.source_id = f.source_id
), c_bridge AS (
    SELECT DISTINCT f.article_id, n.author_id FROM c_facts f JOIN named n ON n.src = 0 AND n.source_id = f.source_id
), articles AS (
    SELECT 'journal' AS venue_type, article_id, journal_id AS venue_id, year FROM j_facts
    UNION ALL
    SELECT 'conference', article_id, conference_id, year FROM c_facts
), authorships AS (
    SELECT 'journal' AS venue_type, article_id, author_id FROM j_bridge
    UNION ALL
    SELECT 'conference', article_id, author_id FROM c_bridge
), dated AS (
    SELECT s.author_id, a.year, a.venue_type, a.article_id
    FROM authorships s JOIN articles a USING (venue_type, article_id)
), rejections AS (
    SELECT 'journal_articles' AS source_file, record_no,
           CASE WHEN coalesce(journal, '') = '' THEN 'missing_journal' ELSE 'missing_title' END AS reason
    FROM j_stage WHERE coalesce(journal, '') = '' OR coalesce(title, '') = ''
    UNION ALL
    SELECT 'conference_papers', record_no,
           CASE WHEN coalesce(booktitle, '') = '' THEN 'missing_booktitle' ELSE 'missing_title' END
    FROM c_stage WHERE coalesce(booktitle, '') = '' OR coalesce(title, '') = ''
    UNION ALL
    SELECT 'conference_papers', record_no, 'empty_canonical_booktitle'
    FROM c_valid WHERE booktitle NOT IN (SELECT booktitle FROM c_alias)
)
