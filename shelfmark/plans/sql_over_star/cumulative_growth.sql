-- Running article totals over the trimmed year series.
, ys AS (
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
), ys_trim AS (
    SELECT * EXCLUDE (prev, rn) FROM (
        SELECT *, lead(total_articles) OVER (ORDER BY year DESC) AS prev,
               row_number() OVER (ORDER BY year DESC) AS rn
        FROM ys)
    WHERE NOT (rn = 1 AND coalesce(prev, 0) > 0 AND total_articles < prev * 0.5)
), latest AS (
    SELECT coalesce((SELECT max(year) FROM ys_trim),
        CASE WHEN (SELECT min(year) FROM j_facts) IS NULL OR (SELECT min(year) FROM c_facts) IS NULL THEN NULL
             ELSE greatest((SELECT max(year) FROM j_facts), (SELECT max(year) FROM c_facts)) END) AS year
)
SELECT year,
       CAST(sum(journal_articles) OVER (ORDER BY year) AS BIGINT) AS cumulative_journal,
       CAST(sum(conference_articles) OVER (ORDER BY year) AS BIGINT) AS cumulative_conference,
       CAST(sum(total_articles) OVER (ORDER BY year) AS BIGINT) AS cumulative_total
FROM ys_trim
