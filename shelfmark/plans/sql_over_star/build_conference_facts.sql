-- Conference-paper facts linked to their canonical conference.
SELECT article_id, source_id, title, year, pages, url, conference_id FROM c_facts
