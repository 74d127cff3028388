-- Typed journal ranking rows, one per exact title (the first in table order).
WITH numbered AS (
    SELECT row_number() OVER () AS rn, * FROM journal_rankings
)
SELECT sourceid, title, publisher, country, best_quartile, best_subject_area,
       CASE WHEN regexp_full_match(regexp_replace(sjr_index, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(sjr_index, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS sjr_index,
       CASE WHEN regexp_full_match(regexp_replace(citescore, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(citescore, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS citation_score,
       CASE WHEN regexp_full_match(regexp_replace(h_index, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(h_index, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS INTEGER) END AS h_index,
       CASE WHEN regexp_full_match(regexp_replace(total_docs, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(total_docs, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS BIGINT) END AS total_documents,
       CASE WHEN regexp_full_match(regexp_replace(total_docs_3y, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(total_docs_3y, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS BIGINT) END AS total_documents_3y,
       CASE WHEN regexp_full_match(regexp_replace(total_refs, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(total_refs, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS BIGINT) END AS total_references,
       CASE WHEN regexp_full_match(regexp_replace(total_cites_3y, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(total_cites_3y, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS BIGINT) END AS total_citations_3y,
       CASE WHEN regexp_full_match(regexp_replace(citable_docs_3y, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(citable_docs_3y, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS BIGINT) END AS citable_documents_3y,
       CASE WHEN regexp_full_match(regexp_replace(cites_per_doc_2y, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(cites_per_doc_2y, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS citations_per_document_2y,
       CASE WHEN regexp_full_match(regexp_replace(refs_per_doc, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(refs_per_doc, '^[\t\n\x0b\f\r\x85\p{Z}]+|[\t\n\x0b\f\r\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS references_per_document
FROM numbered
QUALIFY row_number() OVER (PARTITION BY title ORDER BY rn) = 1
