-- Author 1's articles per year, incomplete last year dropped.
SELECT year, articles_count FROM (
    SELECT year, n AS articles_count, lead(n) OVER (ORDER BY year DESC) AS prev, row_number() OVER (ORDER BY year DESC) AS rn
    FROM (SELECT year, count(*) AS n FROM dated WHERE author_id = 1 AND year IS NOT NULL GROUP BY year))
WHERE NOT (rn = 1 AND coalesce(prev, 0) > 0 AND articles_count < prev * 0.5)
