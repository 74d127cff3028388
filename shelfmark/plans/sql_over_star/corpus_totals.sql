-- One row of corpus totals; year bounds NULL when either fact table has no dated row.
SELECT
    (SELECT count(*) FROM j_facts) AS total_journal_articles,
    (SELECT count(*) FROM c_facts) AS total_conference_articles,
    (SELECT count(*) FROM j_facts) + (SELECT count(*) FROM c_facts) AS total_articles,
    (SELECT count(*) FROM authors) AS total_authors,
    (SELECT count(*) FROM journals) AS total_journals,
    (SELECT count(*) FROM conferences) AS total_conferences,
    CASE WHEN (SELECT min(year) FROM j_facts) IS NULL OR (SELECT min(year) FROM c_facts) IS NULL THEN NULL
         ELSE least((SELECT min(year) FROM j_facts), (SELECT min(year) FROM c_facts)) END AS earliest_year,
    CASE WHEN (SELECT min(year) FROM j_facts) IS NULL OR (SELECT min(year) FROM c_facts) IS NULL THEN NULL
         ELSE greatest((SELECT max(year) FROM j_facts), (SELECT max(year) FROM c_facts)) END AS latest_year
