-- Journal-article facts: valid rows numbered in table order, linked by folded name.
SELECT article_id, source_id, title, year, pages, url, journal_id FROM j_facts
