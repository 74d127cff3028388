-- Journal yearly statistics summed into decades.
SELECT journal_id, CAST(year - (year % 10 + 10) % 10 AS INTEGER) AS bucket,
       CAST(sum(articles_count) AS BIGINT) AS articles_count,
       CAST(sum(distinct_authors) AS BIGINT) AS distinct_authors,
       CAST(sum(total_authors) AS BIGINT) AS total_authors
FROM (SELECT a.journal_id, a.year, a.articles_count,
       coalesce(b.distinct_authors, 0) AS distinct_authors,
       coalesce(b.total_authors, 0) AS total_authors,
       CASE WHEN a.articles_count > 0 THEN ((200*(coalesce(b.total_authors, 0)) + (a.articles_count)) // (2*(a.articles_count))) / 100.0 END AS average_authors_per_article
FROM (SELECT journal_id, year, count(*) AS articles_count FROM j_facts WHERE year IS NOT NULL GROUP BY ALL) a
LEFT JOIN (
    SELECT f.journal_id, f.year, count(DISTINCT br.author_id) AS distinct_authors, count(*) AS total_authors
    FROM j_bridge br JOIN j_facts f USING (article_id) WHERE f.year IS NOT NULL GROUP BY ALL
) b USING (journal_id, year))
GROUP BY ALL
