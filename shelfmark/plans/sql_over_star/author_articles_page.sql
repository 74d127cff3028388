-- First page of author 1's articles of both types, with venue.
, venues AS (
    SELECT 'journal' AS venue_type, journal_id AS venue_id, substr(journal, 1, 500) AS venue_title FROM journals
    UNION ALL
    SELECT 'conference', conference_id, substr(conference_title, 1, 500) FROM conferences
), all_facts AS (
    SELECT 'journal' AS venue_type, article_id, journal_id AS venue_id, title, year, pages, url FROM j_facts
    UNION ALL
    SELECT 'conference', article_id, conference_id, title, year, pages, url FROM c_facts
)
SELECT CAST(row_number() OVER (ORDER BY f.year DESC NULLS LAST, f.article_id, f.venue_type) AS INTEGER) AS position,
       f.article_id, f.title, f.year, f.venue_type, f.venue_id, v.venue_title, count(*) OVER () AS total_items
FROM all_facts f JOIN venues v USING (venue_type, venue_id)
WHERE (f.venue_type, f.article_id) IN (SELECT venue_type, article_id FROM authorships WHERE author_id = 1)
QUALIFY position <= 50
