-- The profile of author 1.
SELECT a.author_id, a.author_name,
       coalesce(p.n, 0) AS total_articles,
       p.lo AS earliest_year, p.hi AS latest_year,
       CASE WHEN p.hi - p.lo + 1 > 0 THEN ((200*(coalesce(p.n, 0)) + (p.hi - p.lo + 1)) // (2*(p.hi - p.lo + 1))) / 100.0 END AS average_articles_per_year
FROM (SELECT * FROM authors WHERE author_id = 1) a
LEFT JOIN (SELECT author_id, count(*) AS n, min(year) AS lo, max(year) AS hi FROM dated GROUP BY author_id) p
USING (author_id)
