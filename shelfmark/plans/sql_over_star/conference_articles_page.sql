-- First page of conference 1's papers, newest first.
SELECT CAST(row_number() OVER (ORDER BY year DESC NULLS LAST, article_id) AS INTEGER) AS position,
       article_id, title, year, pages, url, count(*) OVER () AS total_items
FROM c_facts WHERE conference_id = 1
QUALIFY position <= 50
