-- Row counts of the nine warehouse tables.
SELECT 'lookup_field_of_research_categories' AS table_name, count(DISTINCT code) AS row_count
FROM (SELECT regexp_replace(code, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS code, trim(regexp_replace(description, '[\t\n\x0b\f\r\x85\p{Z}]+', ' ', 'g')) AS d FROM research_fields) WHERE code <> '' AND d <> ''
UNION ALL SELECT 'lookup_authors', count(*) FROM authors
UNION ALL SELECT 'lookup_journals', count(*) FROM journals
UNION ALL SELECT 'lookup_conferences', count(*) FROM conferences
UNION ALL SELECT 'fact_journal_articles', count(*) FROM j_facts
UNION ALL SELECT 'fact_conference_articles', count(*) FROM c_facts
UNION ALL SELECT 'bridge_journal_article_authors', count(*) FROM j_bridge
UNION ALL SELECT 'bridge_conference_article_authors', count(*) FROM c_bridge
UNION ALL SELECT 'rejection_logs', count(*) FROM rejections
