"""Data-quality audit and post-load key enforcement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import ratio
from shelfmark.operators.aggregates import corpus_totals

NINE_TABLES = [
    "lookup_field_of_research_categories",
    "lookup_authors",
    "lookup_journals",
    "lookup_conferences",
    "fact_journal_articles",
    "fact_conference_articles",
    "bridge_journal_article_authors",
    "bridge_conference_article_authors",
    "rejection_logs",
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables, names: list[str] | None = None) -> DataFrame:
    """(table_name, row_count) for each warehouse table."""
    names = names or NINE_TABLES
    return _union(
        [
            tables.table(n).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in names
        ]
    )


def match_rates(tables) -> DataFrame:
    """Share of journals with a quartile and conferences with a rank."""

    def rate(entity: str, table: str, column: str) -> DataFrame:
        agg = tables.table(table).agg(
            F.count(F.lit(1)).alias("total_lookup_rows"),
            F.count(F.col(column)).alias("matched_rows"),
        )
        return agg.select(
            F.lit(entity).alias("entity"),
            F.col("total_lookup_rows").cast("long"),
            F.col("matched_rows").cast("long"),
            ratio(F.col("matched_rows") * 100, F.col("total_lookup_rows"), 1).alias("match_pct"),
        )

    return rate("journals", "lookup_journals", "best_quartile").unionByName(
        rate("conferences", "lookup_conferences", "rank_value")
    )


def rejection_breakdown(tables) -> DataFrame:
    """Rejected rows per reason, largest first (position 1-based)."""
    counts = tables.table("rejection_logs").groupBy("reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
    # At most one row per rejection reason: the window runs over a handful of rows.
    order = Window.orderBy(F.col("rejected_rows").desc(), F.col("reason").asc())
    return counts.select(
        F.row_number().over(order).cast("int").alias("position"),
        "reason",
        F.col("rejected_rows").cast("long"),
    )


def integrity_checks(tables) -> DataFrame:
    """Ten (check_name, violations) rows, zeros included."""
    authors = tables.table("lookup_authors").select("author_id")
    checks = []
    for vt in ("journal", "conference"):
        facts = tables.facts(vt)
        venues = tables.venues(vt)
        bridge = tables.bridge(vt)

        def count(df: DataFrame, name: str) -> DataFrame:
            return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                F.lit(name).alias("check_name"), "violations"
            )

        checks.append(count(facts.join(venues.select("venue_id"), "venue_id", "left_anti"), f"{vt}_facts_without_venue"))
        checks.append(count(bridge.join(facts.select("article_id"), "article_id", "left_anti"), f"{vt}_bridge_without_article"))
        checks.append(count(bridge.join(authors, "author_id", "left_anti"), f"{vt}_bridge_without_author"))
        checks.append(count(facts.filter(F.col("title").isNull()), f"{vt}_articles_null_title"))
        checks.append(count(venues.filter(F.col("title").isNull()), f"{vt}_venues_null_title"))
    return _union(checks)


def dimension_cardinalities(tables) -> DataFrame:
    """Distinct subject areas, publishers, field codes and ranks.

    Each count is its own distinct-then-count aggregate (non-NULL values), so
    no plan multiplies dimension rows with ``Expand``.
    """
    measured = [
        ("subject_areas", "lookup_journals", "best_subject_area"),
        ("publishers", "lookup_journals", "publisher"),
        ("for_codes", "lookup_conferences", "primary_for"),
        ("ranks", "lookup_conferences", "rank_value"),
    ]
    rows = None
    for name, table, column in measured:
        one = (
            tables.table(table).select(column).distinct()
            .agg(F.count(column).cast("long").alias("distinct_values"))
            .select(F.lit(name).alias("dimension"), "distinct_values")
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


# ---------------------------------------------------------------------------
# Unique names after load

#: Dimensions whose names must be unique, with their id and name columns.
UNIQUE_NAMES = [
    ("authors", "lookup_authors", "author_id", "author_name"),
    ("journals", "lookup_journals", "journal_id", "title"),
    ("conferences", "lookup_conferences", "conference_id", "title"),
]

#: Case- and accent-blind comparison at primary strength of the root
#: Unicode collation ('ß' = 'ss', 'ø' = 'o').
NAME_COLLATION = "UNICODE_CI_AI"


def duplicate_names(dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(dropped_id, kept_id) for rows whose name equals an earlier one."""
    keyed = dim.select(id_col, F.collate(F.col(name_col), NAME_COLLATION).alias("_key"))
    kept = keyed.groupBy("_key").agg(F.min(id_col).alias("kept_id"))
    return (
        keyed.join(kept, "_key")
        .filter(F.col(id_col) != F.col("kept_id"))
        .select(F.col(id_col).cast("long").alias("dropped_id"), F.col("kept_id").cast("long"))
    )


def enforce_unique_keys(tables) -> DataFrame:
    """(dimension, dropped_id, kept_id) for each dimension row to drop."""
    return _union(
        [
            duplicate_names(tables.table(table), id_col, name_col).select(
                F.lit(dim).alias("dimension"), "dropped_id", "kept_id"
            )
            for dim, table, id_col, name_col in UNIQUE_NAMES
        ]
    )


#: What the report calls the rows that a refresh takes out of each table.
CLEANUP_ITEMS = {
    "lookup_authors": "dropped_authors",
    "lookup_journals": "dropped_journals",
    "lookup_conferences": "dropped_conferences",
    "bridge_journal_article_authors": "removed_journal_authorships",
    "bridge_conference_article_authors": "removed_conference_authorships",
}


def audit_report(tables, removed: DataFrame) -> DataFrame:
    """Everything this module measures on refreshed tables, as section, item, value and percent.

    ``removed`` (table_name, removed_rows) says how many rows the refresh took
    out.  Sections are row_counts, cleanup, match_rates, rejections, integrity,
    corpus_span and cardinalities; only match_rates has a percentage.
    """
    named = F.create_map(*[F.lit(x) for pair in CLEANUP_ITEMS.items() for x in pair])
    totals = corpus_totals(tables)
    totals = totals.unpivot([], [F.col(c).cast("long").alias(c) for c in totals.columns], "item", "value")
    parts = [
        ("row_counts", table_row_counts(tables), "table_name", "row_count"),
        ("cleanup", removed.filter(F.col("table_name").isin(list(CLEANUP_ITEMS))).withColumn("item", named[F.col("table_name")]), "item", "removed_rows"),
        ("match_rates", match_rates(tables), "entity", "matched_rows"),
        ("rejections", rejection_breakdown(tables), "reason", "rejected_rows"),
        ("integrity", integrity_checks(tables), "check_name", "violations"),
        ("corpus_span", totals, "item", "value"),
        ("cardinalities", dimension_cardinalities(tables), "dimension", "distinct_values"),
    ]
    return _union(
        [
            rows.select(
                F.lit(section).alias("section"), F.col(item).alias("item"), F.col(value).cast("long").alias("value"),
                (F.col("match_pct") if section == "match_rates" else F.lit(None)).cast("double").alias("percent"),
            )
            for section, rows, item, value in parts
        ]
    )
