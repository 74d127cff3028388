-- First page of journal 1's articles, newest first.
SELECT CAST(row_number() OVER (ORDER BY year DESC NULLS LAST, article_id) AS INTEGER) AS position,
       article_id, title, year, pages, url, count(*) OVER () AS total_items
FROM j_facts WHERE journal_id = 1
QUALIFY position <= 50
