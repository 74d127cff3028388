-- Per year: articles, venues, distinct authors and authorships of both types.
SELECT y.year,
       CAST(y.journal_articles AS BIGINT) AS journal_articles,
       CAST(y.conference_articles AS BIGINT) AS conference_articles,
       CAST(y.journal_articles + y.conference_articles AS BIGINT) AS total_articles,
       y.distinct_journals, y.distinct_conferences,
       coalesce(au.distinct_authors, 0) AS distinct_authors,
       coalesce(au.total_authors, 0) AS total_authors
FROM (
    SELECT year,
           count(*) FILTER (WHERE venue_type = 'journal') AS journal_articles,
           count(*) FILTER (WHERE venue_type = 'conference') AS conference_articles,
           count(DISTINCT venue_id) FILTER (WHERE venue_type = 'journal') AS distinct_journals,
           count(DISTINCT venue_id) FILTER (WHERE venue_type = 'conference') AS distinct_conferences
    FROM articles WHERE year IS NOT NULL GROUP BY year
) y
LEFT JOIN (
    SELECT year, count(DISTINCT author_id) AS distinct_authors, count(*) AS total_authors
    FROM dated WHERE year IS NOT NULL GROUP BY year
) au USING (year)
