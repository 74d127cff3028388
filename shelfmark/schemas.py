"""Typed schemas of the nine warehouse tables (the storage contract)."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "lookup_field_of_research_categories": _schema(("code", S), ("description", S), ("parent_code", S)),
    "lookup_authors": _schema(("author_id", L), ("author_name", S)),
    "lookup_journals": _schema(
        ("journal_id", L), ("title", S), ("publisher", S), ("country", S), ("best_quartile", S),
        ("best_subject_area", S), ("sjr_index", D), ("citation_score", D), ("h_index", I),
        ("total_documents", L), ("total_documents_3y", L), ("total_references", L),
        ("total_citations_3y", L), ("citable_documents_3y", L), ("citations_per_document_2y", D),
        ("references_per_document", D),
    ),
    "lookup_conferences": _schema(
        ("conference_id", L), ("title", S), ("acronym", S), ("rank_value", S), ("primary_for", S)
    ),
    "fact_journal_articles": _schema(
        ("article_id", L), ("source_id", S), ("title", S), ("year", I), ("pages", S), ("url", S), ("journal_id", L)
    ),
    "fact_conference_articles": _schema(
        ("article_id", L), ("source_id", S), ("title", S), ("year", I), ("pages", S), ("url", S), ("conference_id", L)
    ),
    "bridge_journal_article_authors": _schema(("article_id", L), ("author_id", L)),
    "bridge_conference_article_authors": _schema(("article_id", L), ("author_id", L)),
    "rejection_logs": _schema(
        ("source_file", S), ("record_no", L), ("source_id", S), ("reason", S), ("raw_row", S)
    ),
}

#: Columns the load adds to the rejection table.
LOADED_REJECTION_SCHEMA = StructType(
    [StructField("rejection_id", L)] + list(WAREHOUSE_SCHEMAS["rejection_logs"].fields)
    + [StructField("ingested_at", TimestampType())]
)


#: Tables stored clustered on these keys (range-partitioned and sorted), so
#: lookups of one author or one venue skip row groups by their min/max
#: statistics.  The last key splits a prolific author's or a large venue's
#: rows over several files.
TABLE_CLUSTERING = {
    "fact_journal_articles": ("journal_id", "year", "article_id"),
    "fact_conference_articles": ("conference_id", "year", "article_id"),
    "bridge_journal_article_authors": ("author_id", "article_id"),
    "bridge_conference_article_authors": ("author_id", "article_id"),
}

#: How the clustered tables are written: with a Bloom filter of the article
#: ids in each row group, so that the lookup of one article skips the others.
CLUSTERED_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#article_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
