-- Per author and year: articles over both types.
SELECT author_id, year, count(*) AS articles_count FROM dated WHERE year IS NOT NULL GROUP BY author_id, year
