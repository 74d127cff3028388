-- Conference 1's yearly statistics, incomplete last year dropped.
SELECT year, articles_count, distinct_authors, total_authors, average_authors_per_article FROM (
    SELECT *, lead(articles_count) OVER (ORDER BY year DESC) AS prev, row_number() OVER (ORDER BY year DESC) AS rn
    FROM (SELECT a.conference_id, a.year, a.articles_count,
       coalesce(b.distinct_authors, 0) AS distinct_authors,
       coalesce(b.total_authors, 0) AS total_authors,
       CASE WHEN a.articles_count > 0 THEN ((200*(coalesce(b.total_authors, 0)) + (a.articles_count)) // (2*(a.articles_count))) / 100.0 END AS average_authors_per_article
FROM (SELECT conference_id, year, count(*) AS articles_count FROM c_facts WHERE year IS NOT NULL GROUP BY ALL) a
LEFT JOIN (
    SELECT f.conference_id, f.year, count(DISTINCT br.author_id) AS distinct_authors, count(*) AS total_authors
    FROM c_bridge br JOIN c_facts f USING (article_id) WHERE f.year IS NOT NULL GROUP BY ALL
) b USING (conference_id, year)) WHERE conference_id = 1)
WHERE NOT (rn = 1 AND coalesce(prev, 0) > 0 AND articles_count < prev * 0.5)
