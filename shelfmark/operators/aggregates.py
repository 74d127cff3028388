"""Aggregate views of the warehouse.

Shuffle plan: article counts come from facts, author counts from
authorships; the two are aggregated separately and joined on the (small)
group key, so no plan multiplies rows for several distinct counts.  Where a
dimension attribute groups the result (subject area, field code), facts are
first reduced to (venue, year) counts and only those venue-year rows are
joined to the dimension.  Each single ``countDistinct`` is planned by Spark as
a two-level aggregate hashed on (group, value), which spreads a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import fold_key, ratio
from shelfmark.operators.matching import JOURNAL_RANKING_TEXT, METRIC_COLUMNS
from shelfmark.operators.paging import fold_column
from shelfmark.operators.totals import append_totals

VENUE_TYPES = ("journal", "conference")

JOURNAL_DIM_COLUMNS = ["journal_id", "title", *JOURNAL_RANKING_TEXT, *METRIC_COLUMNS]
CONFERENCE_DIM_COLUMNS = ["conference_id", "title", "acronym", "rank_value", "primary_for"]
PROFILE_MEASURES = [
    "total_articles", "earliest_year", "latest_year", "distinct_authors_total",
    "average_articles_per_year", "average_authors_per_article_overall",
]


def _check_type(venue_type: str) -> None:
    if venue_type not in VENUE_TYPES:
        raise ValueError("venue_type must be 'journal' or 'conference'")


def _id_col(venue_type: str) -> str:
    return f"{venue_type}_id"


def in_year_range(year: F.Column, start_year: int | None, end_year: int | None) -> F.Column:
    """Inclusive range test; either bound excludes NULL years."""
    cond = F.lit(True)
    if start_year is not None:
        cond = cond & (year >= start_year)
    if end_year is not None:
        cond = cond & (year <= end_year)
    return cond


def venue_measures(facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per venue_id: total_articles, earliest_year, latest_year,
    authorships, distinct_authors_total (venues with facts only)."""
    per_venue = facts.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
    )
    per_author = (
        bridge.join(facts.select("article_id", "venue_id"), "article_id")
        .groupBy("venue_id")
        .agg(
            F.count(F.lit(1)).alias("authorships"),
            F.countDistinct("author_id").alias("distinct_authors_total"),
        )
    )
    return per_venue.join(per_author, "venue_id", "left")


def _profile_columns() -> list[F.Column]:
    span = F.col("latest_year") - F.col("earliest_year") + 1
    total = F.coalesce(F.col("total_articles"), F.lit(0)).cast("long")
    return [
        total.alias("total_articles"),
        F.col("earliest_year").cast("int").alias("earliest_year"),
        F.col("latest_year").cast("int").alias("latest_year"),
        F.coalesce(F.col("distinct_authors_total"), F.lit(0)).cast("long").alias("distinct_authors_total"),
        ratio(total, span).alias("average_articles_per_year"),
        ratio(F.coalesce(F.col("authorships"), F.lit(0)), total).alias("average_authors_per_article_overall"),
    ]


def venue_profiles(
    tables,
    venue_type: str,
    start_year: int | None = None,
    end_year: int | None = None,
) -> DataFrame:
    """Every venue of one type with its measures (journal or conference
    profiles).  A year range restricts the facts before the outer join, so a
    venue without facts in range keeps its row with zero counts."""
    _check_type(venue_type)
    facts = tables.facts(venue_type)
    if start_year is not None or end_year is not None:
        facts = facts.filter(in_year_range(F.col("year"), start_year, end_year))
    measures = venue_measures(facts, tables.bridge(venue_type))
    vid = _id_col(venue_type)
    if venue_type == "journal":
        dim = tables.table("lookup_journals").select(*JOURNAL_DIM_COLUMNS)
        base = dim
    else:
        dim = tables.table("lookup_conferences").select(*CONFERENCE_DIM_COLUMNS)
        fields = tables.table("lookup_field_of_research_categories").select(
            F.col("code").alias("primary_for"), F.col("description").alias("primary_for_description")
        )
        base = dim.join(fields, "primary_for", "left").select(*CONFERENCE_DIM_COLUMNS, "primary_for_description")
    joined = base.join(measures.withColumnRenamed("venue_id", vid), vid, "left")
    return joined.select(*base.columns, *_profile_columns())


def journal_profiles(tables, start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Every journal: its 16 dimension columns and six measures."""
    return venue_profiles(tables, "journal", start_year, end_year)


def conference_profiles(tables, start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Every conference: five columns, field description and six measures."""
    return venue_profiles(tables, "conference", start_year, end_year)


def venue_yearly_statistics(tables, venue_type: str) -> DataFrame:
    """Per (venue, non-NULL year): articles_count, distinct_authors,
    total_authors and average_authors_per_article."""
    _check_type(venue_type)
    facts = tables.facts(venue_type).filter(F.col("year").isNotNull())
    articles = facts.groupBy("venue_id", "year").agg(F.count(F.lit(1)).alias("articles_count"))
    authors = (
        tables.bridge(venue_type)
        .join(facts.select("article_id", "venue_id", "year"), "article_id")
        .groupBy("venue_id", "year")
        .agg(
            F.countDistinct("author_id").alias("distinct_authors"),
            F.count(F.lit(1)).alias("total_authors"),
        )
    )
    joined = articles.join(authors, ["venue_id", "year"], "left")
    total_authors = F.coalesce(F.col("total_authors"), F.lit(0)).cast("long")
    return joined.select(
        F.col("venue_id").cast("long").alias(_id_col(venue_type)),
        F.col("year").cast("int").alias("year"),
        F.col("articles_count").cast("long"),
        F.coalesce(F.col("distinct_authors"), F.lit(0)).cast("long").alias("distinct_authors"),
        total_authors.alias("total_authors"),
        ratio(total_authors, F.col("articles_count")).alias("average_authors_per_article"),
    )


def journal_yearly_statistics(tables) -> DataFrame:
    return venue_yearly_statistics(tables, "journal")


def conference_yearly_statistics(tables) -> DataFrame:
    return venue_yearly_statistics(tables, "conference")


def dated_authorships(tables) -> DataFrame:
    """Authorships of both types with the article's year (NULL kept)."""
    # Each type by itself: joined by one number, the articles take a fraction of the memory.
    journals, conferences = (
        tables.bridge(kind).select(F.lit(kind).alias("venue_type"), "article_id", "author_id").join(tables.facts(kind).select("article_id", "year"), "article_id")
        for kind in VENUE_TYPES
    )
    return journals.unionByName(conferences)


def yearly_articles(tables) -> DataFrame:
    """The columns of ``year_summary`` that don't take authors."""
    dated = tables.articles().filter(F.col("year").isNotNull())
    per_type = dated.groupBy("year", "venue_type", "venue_id").agg(F.count(F.lit(1)).alias("n"))
    articles = per_type.groupBy("year").agg(
        F.sum(F.when(F.col("venue_type") == "journal", F.col("n")).otherwise(0)).alias("journal_articles"),
        F.sum(F.when(F.col("venue_type") == "conference", F.col("n")).otherwise(0)).alias("conference_articles"),
        F.count_if(F.col("venue_type") == "journal").alias("distinct_journals"),
        F.count_if(F.col("venue_type") == "conference").alias("distinct_conferences"),
    )
    return articles.select(
        F.col("year").cast("int"),
        F.col("journal_articles").cast("long"),
        F.col("conference_articles").cast("long"),
        (F.col("journal_articles") + F.col("conference_articles")).cast("long").alias("total_articles"),
        F.col("distinct_journals").cast("long"),
        F.col("distinct_conferences").cast("long"),
    )


def year_summary(tables) -> DataFrame:
    """Per non-NULL year: journal_articles, conference_articles,
    total_articles, distinct_journals, distinct_conferences,
    distinct_authors, total_authors."""
    articles = yearly_articles(tables)
    authors = (
        dated_authorships(tables)
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.countDistinct("author_id").alias("distinct_authors"),
            F.count(F.lit(1)).alias("total_authors"),
        )
    )
    return articles.join(authors, "year", "left").select(
        *articles.columns,
        F.coalesce(F.col("distinct_authors"), F.lit(0)).cast("long").alias("distinct_authors"),
        F.coalesce(F.col("total_authors"), F.lit(0)).cast("long").alias("total_authors"),
    )


def author_profiles(tables) -> DataFrame:
    """Every author: total_articles over both types, earliest_year,
    latest_year and average_articles_per_year."""
    per_author = dated_authorships(tables).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
    )
    joined = tables.table("lookup_authors").join(per_author, "author_id", "left")
    total = F.coalesce(F.col("total_articles"), F.lit(0)).cast("long")
    span = F.col("latest_year") - F.col("earliest_year") + 1
    return joined.select(
        F.col("author_id").cast("long"),
        "author_name",
        total.alias("total_articles"),
        F.col("earliest_year").cast("int"),
        F.col("latest_year").cast("int"),
        ratio(total, span).alias("average_articles_per_year"),
    )


#: Columns of an author profile.
AUTHOR_PROFILE_COLUMNS = [
    "author_id", "author_name", "total_articles", "earliest_year", "latest_year", "average_articles_per_year",
]


def author_profiles_for_search(tables) -> DataFrame:
    """``author_profiles`` plus the fold key of the name.

    Stored as the author snapshot, so that name search and name sort compare
    a stored column instead of folding every author's name per request.
    """
    return author_profiles(tables).withColumn(fold_column("author_name"), fold_key(F.col("author_name")))


def author_yearly_statistics(tables) -> DataFrame:
    """Per (author, non-NULL year): articles_count over both types."""
    return (
        dated_authorships(tables)
        .filter(F.col("year").isNotNull())
        .groupBy("author_id", "year")
        .agg(F.count(F.lit(1)).alias("articles_count"))
        .select(F.col("author_id").cast("long"), F.col("year").cast("int"), F.col("articles_count").cast("long"))
    )


def publisher_quartile_counts(tables) -> DataFrame:
    """Journals per (publisher, best_quartile); NULL quartile is a group."""
    return (
        tables.table("lookup_journals")
        .filter(F.col("publisher").isNotNull())
        .groupBy("publisher", "best_quartile")
        .agg(F.count(F.lit(1)).alias("journal_count"))
    )


def _venue_year_counts(tables, venue_type: str) -> DataFrame:
    return (
        tables.facts(venue_type)
        .filter(F.col("year").isNotNull())
        .groupBy("venue_id", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def subject_area_yearly_summary(tables) -> DataFrame:
    """Per (subject area, year): distinct_journals and articles_count."""
    areas = tables.table("lookup_journals").filter(F.col("best_subject_area").isNotNull()).select(
        F.col("journal_id").alias("venue_id"), "best_subject_area"
    )
    return (
        _venue_year_counts(tables, "journal")
        .join(areas, "venue_id")
        .groupBy("best_subject_area", "year")
        .agg(F.count(F.lit(1)).alias("distinct_journals"), F.sum("n").alias("articles_count"))
        .select(
            "best_subject_area", F.col("year").cast("int"),
            F.col("distinct_journals").cast("long"), F.col("articles_count").cast("long"),
        )
    )


def research_field_yearly_summary(tables) -> DataFrame:
    """Per (field code, year): description, distinct_conferences and
    articles_count.  No roll-up to parent codes."""
    codes = tables.table("lookup_conferences").filter(F.col("primary_for").isNotNull()).select(
        F.col("conference_id").alias("venue_id"), "primary_for"
    )
    fields = tables.table("lookup_field_of_research_categories").select(
        F.col("code").alias("primary_for"), "description"
    )
    summary = (
        _venue_year_counts(tables, "conference")
        .join(codes, "venue_id")
        .groupBy("primary_for", "year")
        .agg(F.count(F.lit(1)).alias("distinct_conferences"), F.sum("n").alias("articles_count"))
    )
    return summary.join(fields, "primary_for", "left").select(
        "primary_for", F.col("year").cast("int"), "description",
        F.col("distinct_conferences").cast("long"), F.col("articles_count").cast("long"),
    )


def corpus_span(tables) -> DataFrame:
    """One row: the articles of both types, and earliest_year and latest_year.

    Year bounds are NULL when either fact table has no dated row.
    """
    j = tables.table("fact_journal_articles").agg(
        F.count(F.lit(1)).alias("total_journal_articles"),
        F.min("year").alias("_jmin"), F.max("year").alias("_jmax"),
    )
    c = tables.table("fact_conference_articles").agg(
        F.count(F.lit(1)).alias("total_conference_articles"),
        F.min("year").alias("_cmin"), F.max("year").alias("_cmax"),
    )
    both = F.col("_jmin").isNotNull() & F.col("_cmin").isNotNull()
    return append_totals(j, c).select(
        F.col("total_journal_articles").cast("long"),
        F.col("total_conference_articles").cast("long"),
        F.when(both, F.least("_jmin", "_cmin")).cast("int").alias("earliest_year"),
        F.when(both, F.greatest("_jmax", "_cmax")).cast("int").alias("latest_year"),
    )


def corpus_totals(tables) -> DataFrame:
    """One row of corpus totals, with the year bounds of ``corpus_span``."""
    a = tables.table("lookup_authors").agg(F.count(F.lit(1)).alias("total_authors"))
    vj = tables.table("lookup_journals").agg(F.count(F.lit(1)).alias("total_journals"))
    vc = tables.table("lookup_conferences").agg(F.count(F.lit(1)).alias("total_conferences"))
    return append_totals(corpus_span(tables), a, vj, vc).select(
        "total_journal_articles",
        "total_conference_articles",
        (F.col("total_journal_articles") + F.col("total_conference_articles")).alias("total_articles"),
        F.col("total_authors").cast("long"),
        F.col("total_journals").cast("long"),
        F.col("total_conferences").cast("long"),
        "earliest_year",
        "latest_year",
    )


def venue_scatter_base(tables, venue_type: str) -> DataFrame:
    """Venues of one type with both averages non-NULL: venue_id,
    venue_title, rank_or_quartile, the two averages, total_articles."""
    _check_type(venue_type)
    profiles = venue_profiles(tables, venue_type)
    rank = "best_quartile" if venue_type == "journal" else "rank_value"
    return profiles.filter(
        F.col("average_articles_per_year").isNotNull() & F.col("average_authors_per_article_overall").isNotNull()
    ).select(
        F.col(_id_col(venue_type)).alias("venue_id"),
        F.col("title").alias("venue_title"),
        F.col(rank).alias("rank_or_quartile"),
        "average_articles_per_year",
        "average_authors_per_article_overall",
        "total_articles",
    )
