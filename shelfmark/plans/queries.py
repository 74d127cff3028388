"""Parameterised queries over a warehouse (lists, profiles, timelines).

Every function takes a table set (``shelfmark.plans.warehouse.Warehouse``)
and parameters, checks the parameters on the driver (``ValueError`` on a
breach) and returns a lazy DataFrame.  An unknown id gives an empty result.
Filters are written before joins and aggregates so Catalyst pushes them to
the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from shelfmark.operators import aggregates as agg
from shelfmark.operators.paging import Paging, asc, choose_order, desc, fold_column, page_rows, top_rows
from shelfmark.operators.selective import join_selected, semi_join_selected
from shelfmark.operators.timeseries import bucket_years, trim_partial_last_year

QUARTILES = ("Q1", "Q2", "Q3", "Q4")
YEAR_LOW, YEAR_HIGH = 1900, 2100
MAX_POINTS = 10_000


# ---------------------------------------------------------------------------
# Parameter checks


def check_id(value: int | None, name: str) -> None:
    if value is not None and (not isinstance(value, int) or value < 1):
        raise ValueError(f"{name} must be an integer >= 1")


def check_year(value: int | None, name: str) -> None:
    if value is not None and (not isinstance(value, int) or not YEAR_LOW <= value <= YEAR_HIGH):
        raise ValueError(f"{name} must be in {YEAR_LOW}..{YEAR_HIGH}")


def check_text(value: str | None, name: str) -> None:
    if value is not None and (not isinstance(value, str) or value == ""):
        raise ValueError(f"{name} must be non-empty text")


def check_quartile(value: str | None) -> None:
    if value is not None and value not in QUARTILES:
        raise ValueError("best_quartile must be one of Q1..Q4")


def check_points(value: int) -> None:
    if not isinstance(value, int) or not 1 <= value <= MAX_POINTS:
        raise ValueError(f"maximum_points must be in 1..{MAX_POINTS}")


def check_range(start_year: int | None, end_year: int | None) -> None:
    check_year(start_year, "start_year")
    check_year(end_year, "end_year")


def _text_asc(column: str):
    return asc(column, text=True)


# ---------------------------------------------------------------------------
# Journals


JOURNAL_LIST_COLUMNS = ["journal_id", "title", "publisher", "best_quartile", "best_subject_area", "sjr_index"]


def _venue_profile(tables, venue_type: str, venue_id: int, start_year, end_year) -> DataFrame:
    check_id(venue_id, f"{venue_type}_id")
    check_range(start_year, end_year)
    id_col = f"{venue_type}_id"
    facts = tables.facts(venue_type).filter(F.col("venue_id") == venue_id)
    if start_year is not None or end_year is not None:
        facts = facts.filter(agg.in_year_range(F.col("year"), start_year, end_year))
    view = _OneVenue(tables, venue_type, venue_id, facts)
    return agg.venue_profiles(view, venue_type).filter(F.col(id_col) == venue_id)


class _OneVenue:
    """A table set narrowed to one venue, so profiles aggregate only its
    facts and authorships."""

    def __init__(self, tables, venue_type, venue_id, facts):
        self._tables = tables
        self._type = venue_type
        self._id = venue_id
        self._facts = facts

    def table(self, name):
        t = self._tables.table(name)
        if name == f"lookup_{self._type}s":
            return t.filter(F.col(f"{self._type}_id") == self._id)
        return t

    def facts(self, venue_type):
        return self._facts

    def bridge(self, venue_type):
        return semi_join_selected(self._tables.bridge(venue_type), self._facts.select("article_id"), "article_id")


def journal_profile(tables, journal_id: int, start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """One journal's profile, optionally restricted to a year range."""
    cols = JOURNAL_LIST_COLUMNS + agg.PROFILE_MEASURES
    return _venue_profile(tables, "journal", journal_id, start_year, end_year).select(*cols)


def conference_profile(tables, conference_id: int, start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """One conference's profile, optionally restricted to a year range."""
    cols = agg.CONFERENCE_DIM_COLUMNS + ["primary_for_description"] + agg.PROFILE_MEASURES
    return _venue_profile(tables, "conference", conference_id, start_year, end_year).select(*cols)


YEARLY_COLUMNS = ["year", "articles_count", "distinct_authors", "total_authors", "average_authors_per_article"]


def _venue_timeline(tables, venue_type, venue_id, start_year, end_year, include_partial_last_year) -> DataFrame:
    check_id(venue_id, f"{venue_type}_id")
    check_range(start_year, end_year)
    id_col = f"{venue_type}_id"
    narrowed = _OneVenue(tables, venue_type, venue_id, tables.facts(venue_type).filter(F.col("venue_id") == venue_id))
    rows = agg.venue_yearly_statistics(narrowed, venue_type).filter(F.col(id_col) == venue_id)
    rows = rows.filter(agg.in_year_range(F.col("year"), start_year, end_year)).select(*YEARLY_COLUMNS)
    if not include_partial_last_year:
        rows = trim_partial_last_year(rows, "articles_count")
    return rows.orderBy("year")


def journal_timeline(tables, journal_id, start_year=None, end_year=None, include_partial_last_year=False) -> DataFrame:
    """One journal's yearly statistics in range, incomplete last year dropped."""
    return _venue_timeline(tables, "journal", journal_id, start_year, end_year, include_partial_last_year)


def conference_timeline(tables, conference_id, start_year=None, end_year=None, include_partial_last_year=False) -> DataFrame:
    """One conference's yearly statistics in range, incomplete last year dropped."""
    return _venue_timeline(tables, "conference", conference_id, start_year, end_year, include_partial_last_year)


def _venue_articles_page(tables, venue_type, venue_id, start_year, end_year, paging) -> DataFrame:
    check_id(venue_id, f"{venue_type}_id")
    check_range(start_year, end_year)
    df = (
        tables.facts(venue_type)
        .filter((F.col("venue_id") == venue_id) & agg.in_year_range(F.col("year"), start_year, end_year))
        .select("article_id", "title", "year", "pages", "url")
    )
    sortable = {"title": True, "year": False, "pages": True}
    order = choose_order(paging, sortable, [desc("year")], [asc("article_id")])
    return page_rows(df, order, paging)


def journal_articles_page(tables, journal_id, start_year=None, end_year=None, paging: Paging = Paging()) -> DataFrame:
    """Page through one journal's articles in a year range."""
    return _venue_articles_page(tables, "journal", journal_id, start_year, end_year, paging)


def conference_articles_page(tables, conference_id, start_year=None, end_year=None, paging: Paging = Paging()) -> DataFrame:
    """Page through one conference's papers in a year range."""
    return _venue_articles_page(tables, "conference", conference_id, start_year, end_year, paging)


def _article_detail(tables, venue_type, venue_id, article_id) -> DataFrame:
    check_id(venue_id, f"{venue_type}_id")
    check_id(article_id, "article_id")
    fact = tables.facts(venue_type).filter((F.col("article_id") == article_id) & (F.col("venue_id") == venue_id))
    venue = tables.venues(venue_type).select("venue_id", F.col("title").alias("venue_title"))
    listed = tables.bridge(venue_type).filter(F.col("article_id") == article_id).select("article_id", "author_id")
    authors = (
        join_selected(tables.table("lookup_authors"), listed, "author_id")
        .groupBy("article_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("author_name", "author_id"))).alias("_sorted")
        )
        .select(
            "article_id",
            F.transform("_sorted", lambda s: F.struct(s["author_id"].alias("author_id"), s["author_name"].alias("author_name"))).alias("authors"),
        )
    )
    empty = F.array().cast("array<struct<author_id:bigint,author_name:string>>")
    return (
        fact.join(venue, "venue_id", "left")
        .join(authors, "article_id", "left")
        .select(
            F.col("article_id").cast("long"), "title", "year", "pages", "url",
            F.lit(venue_type).alias("venue_type"),
            F.col("venue_id").cast("long"), "venue_title",
            F.coalesce(F.col("authors"), empty).alias("authors"),
        )
    )


def journal_article_detail(tables, journal_id: int, article_id: int) -> DataFrame:
    """One journal article with its venue and authors sorted by name."""
    return _article_detail(tables, "journal", journal_id, article_id)


def conference_article_detail(tables, conference_id: int, article_id: int) -> DataFrame:
    """One conference paper with its venue and authors sorted by name."""
    return _article_detail(tables, "conference", conference_id, article_id)


# ---------------------------------------------------------------------------
# Conferences


CONFERENCE_LIST_COLUMNS = ["conference_id", "title", "acronym", "rank_value", "primary_for", "primary_for_description"]


def _conferences_with_field(tables) -> DataFrame:
    fields = tables.table("lookup_field_of_research_categories").select(
        F.col("code").alias("primary_for"), F.col("description").alias("primary_for_description")
    )
    return tables.table("lookup_conferences").join(fields, "primary_for", "left").select(*CONFERENCE_LIST_COLUMNS)


# ---------------------------------------------------------------------------
# Authors


def author_profiles_source(tables) -> DataFrame:
    """The author profiles: the stored snapshot when the table set has one
    (it also carries the name's fold key), else computed."""
    snapshot = getattr(tables, "snapshot", None)
    if snapshot is not None:
        stored = snapshot("author_profiles")
        if stored is not None:
            return stored
    return agg.author_profiles(tables)


class _OneAuthor:
    """A table set narrowed to one author's authorships."""

    def __init__(self, tables, author_id):
        self._tables = tables
        self._id = author_id

    def table(self, name):
        t = self._tables.table(name)
        if name == "lookup_authors":
            return t.filter(F.col("author_id") == self._id)
        return t

    def bridge(self, venue_type):
        return self._tables.bridge(venue_type).filter(F.col("author_id") == self._id)

    def facts(self, venue_type):
        return semi_join_selected(self._tables.facts(venue_type), self.bridge(venue_type).select("article_id"), "article_id")


def author_profile(tables, author_id: int) -> DataFrame:
    """One author's profile over both venue types."""
    check_id(author_id, "author_id")
    snapshot = getattr(tables, "snapshot", None)
    stored = snapshot("author_profiles") if snapshot is not None else None
    if stored is not None:
        return stored.filter(F.col("author_id") == author_id).select(*agg.AUTHOR_PROFILE_COLUMNS)
    return agg.author_profiles(_OneAuthor(tables, author_id))


def author_timeline(tables, author_id: int, include_partial_last_year: bool = False) -> DataFrame:
    """One author's articles per year, incomplete last year dropped."""
    check_id(author_id, "author_id")
    rows = agg.author_yearly_statistics(_OneAuthor(tables, author_id)).select("year", "articles_count")
    if not include_partial_last_year:
        rows = trim_partial_last_year(rows, "articles_count")
    return rows.orderBy("year")


UNMATCHED_TITLES = {"journal": "Unmatched journal", "conference": "Unmatched conference"}


# ---------------------------------------------------------------------------
# Years


def year_summary_source(tables, authors: bool = True) -> DataFrame:
    """The stored year summary, else a computed one, if wished without the columns that take authors."""
    snapshot = getattr(tables, "snapshot", None)
    if snapshot is not None:
        stored = snapshot("year_summary")
        if stored is not None:
            return stored
    return agg.year_summary(tables) if authors else agg.yearly_articles(tables)


def year_series(tables, start_year=None, end_year=None, include_partial_last_year=False, authors: bool = True) -> DataFrame:
    """The year summary over a range, incomplete last year dropped.

    Without ``authors``, the columns that count them may be missing.
    """
    check_range(start_year, end_year)
    rows = year_summary_source(tables, authors).filter(agg.in_year_range(F.col("year"), start_year, end_year))
    if not include_partial_last_year:
        rows = trim_partial_last_year(rows, "total_articles")
    return rows.orderBy("year")


def year_profile(tables, year: int) -> DataFrame:
    """One year's summary row, never trimmed."""
    if year is None:
        raise ValueError("year is required")
    check_year(year, "year")
    return year_summary_source(tables).filter(F.col("year") == year)


def year_journals(tables, year: int, paging: Paging = Paging()) -> DataFrame:
    """Journals active in a year with their article counts."""
    check_year(year, "year")
    counts = (
        tables.facts("journal").filter(F.col("year") == year)
        .groupBy(F.col("venue_id").alias("journal_id"))
        .agg(F.count(F.lit(1)).alias("articles_in_year"))
    )
    df = tables.table("lookup_journals").select(*JOURNAL_LIST_COLUMNS).join(counts, "journal_id")
    sortable = {"title": True, "publisher": True, "best_quartile": True, "sjr_index": False, "articles_in_year": False}
    default = [desc("articles_in_year"), _text_asc("title")]
    order = choose_order(paging, sortable, default, [asc("journal_id")])
    return page_rows(df.select(*JOURNAL_LIST_COLUMNS, F.col("articles_in_year").cast("long")), order, paging)


def year_conferences(tables, year: int, paging: Paging = Paging()) -> DataFrame:
    """Conferences active in a year with their article counts."""
    check_year(year, "year")
    counts = (
        tables.facts("conference").filter(F.col("year") == year)
        .groupBy(F.col("venue_id").alias("conference_id"))
        .agg(F.count(F.lit(1)).alias("articles_in_year"))
    )
    df = _conferences_with_field(tables).join(counts, "conference_id")
    sortable = {"title": True, "acronym": True, "rank_value": True, "articles_in_year": False}
    default = [desc("articles_in_year"), _text_asc("title")]
    order = choose_order(paging, sortable, default, [asc("conference_id")])
    return page_rows(df.select(*CONFERENCE_LIST_COLUMNS, F.col("articles_in_year").cast("long")), order, paging)


# ---------------------------------------------------------------------------
# Chart data served by the query layer


def publisher_quartile_distribution(tables) -> DataFrame:
    """Publisher-quartile counts numbered by publisher, then quartile (NULL
    first).  One row per (publisher, quartile): the numbering window spans
    the count table, which is bounded by publishers x 6 quartile values."""
    from pyspark.sql import Window

    counts = agg.publisher_quartile_counts(tables)
    order = Window.orderBy(F.col("publisher").asc(), F.col("best_quartile").asc_nulls_first())
    return counts.select(
        F.row_number().over(order).cast("int").alias("position"),
        "publisher", "best_quartile", F.col("journal_count").cast("long"),
    )


def _series_source(tables, name: str) -> DataFrame:
    snapshot = getattr(tables, "snapshot", None)
    if snapshot is not None:
        stored = snapshot(name)
        if stored is not None:
            return stored
    return getattr(agg, name)(tables)


def subject_area_series(
    tables,
    subject_areas: list[str] | None = None,
    start_year=None,
    end_year=None,
    granularity: str = "year",
    include_partial_last_year: bool = False,
) -> DataFrame:
    """Subject-area series: filter, trim each area's last year, bucket."""
    check_range(start_year, end_year)
    rows = _series_source(tables, "subject_area_yearly_summary")
    if subject_areas:
        rows = rows.filter(F.col("best_subject_area").isin(list(subject_areas)))
    rows = rows.filter(agg.in_year_range(F.col("year"), start_year, end_year))
    if not include_partial_last_year:
        rows = trim_partial_last_year(rows, "articles_count", ["best_subject_area"])
    return bucket_years(rows, ["best_subject_area"], granularity, ["distinct_journals", "articles_count"])


def research_field_series(
    tables,
    primary_fors: list[str] | None = None,
    start_year=None,
    end_year=None,
    granularity: str = "year",
    include_partial_last_year: bool = False,
) -> DataFrame:
    """Field-of-research series: filter, trim each code's last year, bucket."""
    check_range(start_year, end_year)
    rows = _series_source(tables, "research_field_yearly_summary")
    if primary_fors:
        rows = rows.filter(F.col("primary_for").isin(list(primary_fors)))
    rows = rows.filter(agg.in_year_range(F.col("year"), start_year, end_year))
    if not include_partial_last_year:
        rows = trim_partial_last_year(rows, "articles_count", ["primary_for"])
    return bucket_years(
        rows, ["primary_for"], granularity, ["distinct_conferences", "articles_count"], carry=["description"]
    )


def _check_venue_ids(venue_ids) -> list[int]:
    ids = list(venue_ids or [])
    for v in ids:
        check_id(v, "venue_id")
    return ids


def venue_comparison(tables, venue_type: str, venue_ids, start_year=None, end_year=None, granularity: str = "year") -> DataFrame:
    """Yearly counts of chosen venues, always trimmed, optionally bucketed."""
    agg._check_type(venue_type)
    check_range(start_year, end_year)
    ids = _check_venue_ids(venue_ids)
    id_col = f"{venue_type}_id"
    facts = tables.facts(venue_type).filter(F.col("venue_id").isin(ids) if ids else F.lit(False))
    narrowed = _ChosenVenues(tables, venue_type, facts)
    rows = (
        agg.venue_yearly_statistics(narrowed, venue_type)
        .filter(agg.in_year_range(F.col("year"), start_year, end_year))
        .select(F.col(id_col).alias("venue_id"), "year", "articles_count", "distinct_authors", "total_authors")
    )
    rows = trim_partial_last_year(rows, "articles_count", ["venue_id"])
    titles = tables.venues(venue_type).select("venue_id", F.col("title").alias("venue_title"))
    bucketed = bucket_years(
        rows.join(titles, "venue_id"), ["venue_id"], granularity,
        ["articles_count", "distinct_authors", "total_authors"], carry=["venue_title"],
    )
    return bucketed.select(
        F.col("venue_id").cast("long"), "venue_title", F.col("year").cast("int"),
        "articles_count", "distinct_authors", "total_authors",
    )


class _ChosenVenues:
    def __init__(self, tables, venue_type, facts):
        self._tables = tables
        self._facts = facts

    def table(self, name):
        return self._tables.table(name)

    def facts(self, venue_type):
        return self._facts

    def bridge(self, venue_type):
        return semi_join_selected(self._tables.bridge(venue_type), self._facts.select("article_id"), "article_id")


class _Dim:
    def __init__(self, tables, name, df):
        self._tables = tables
        self._name = name
        self._df = df

    def table(self, name):
        return self._df if name == self._name else self._tables.table(name)

    def facts(self, venue_type):
        return self._tables.facts(venue_type)

    def bridge(self, venue_type):
        return self._tables.bridge(venue_type)


def scatter_base_source(tables, venue_type: str) -> DataFrame:
    snapshot = getattr(tables, "snapshot", None)
    if snapshot is not None:
        stored = snapshot(f"{venue_type}_scatter_base")
        if stored is not None:
            return stored
    return agg.venue_scatter_base(tables, venue_type)


def authors_vs_articles(
    tables, venue_type: str, maximum_points: int = 5000, minimum_articles: int = 0, rank_or_quartile: str | None = None
) -> DataFrame:
    """Top venues by total articles for an authors-versus-articles scatter."""
    agg._check_type(venue_type)
    check_points(maximum_points)
    if not isinstance(minimum_articles, int) or minimum_articles < 0:
        raise ValueError("minimum_articles must be >= 0")
    check_text(rank_or_quartile, "rank_or_quartile")
    rows = scatter_base_source(tables, venue_type).filter(F.col("total_articles") >= minimum_articles)
    if rank_or_quartile is not None:
        rows = rows.filter(F.col("rank_or_quartile") == rank_or_quartile)
    return rows.orderBy(F.col("total_articles").desc(), F.col("venue_id").asc()).limit(maximum_points)


JOURNAL_METRIC_COLUMNS = ["journal_id", "title", "publisher", "best_quartile", "best_subject_area", *agg.METRIC_COLUMNS]


#: Display order of conference ranks; any other rank sorts first.
RANK_ORDER = ["A*", "A", "B", "C", "Multiconference"]


def filter_options(tables) -> DataFrame:
    """The four filter lists: facet, position, value, label, count."""
    from pyspark.sql import Window

    areas = (
        _series_source(tables, "subject_area_yearly_summary")
        .groupBy(F.col("best_subject_area").alias("value"))
        .agg(F.sum("articles_count").cast("long").alias("count"))
        .filter(F.col("count") > 0)
    )
    areas = areas.select(
        F.lit("subject_area").alias("facet"),
        F.row_number().over(Window.orderBy(F.col("value").asc())).cast("int").alias("position"),
        "value", F.lit(None).cast("string").alias("label"), "count",
    )
    pubs = (
        tables.table("lookup_journals").filter(F.col("publisher").isNotNull())
        .groupBy(F.col("publisher").alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
    )
    pubs = pubs.select(
        F.lit("publisher").alias("facet"),
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("value").asc())).cast("int").alias("position"),
        "value", F.lit(None).cast("string").alias("label"), "count",
    )
    fields = (
        _series_source(tables, "research_field_yearly_summary")
        .groupBy(F.col("primary_for").alias("value"))
        .agg(F.sum("articles_count").cast("long").alias("count"), F.max("description").alias("label"))
        .filter(F.col("count") > 0)
    )
    fields = fields.select(
        F.lit("field").alias("facet"),
        F.row_number().over(Window.orderBy(F.col("value").asc())).cast("int").alias("position"),
        "value", "label", "count",
    )
    order = F.array(*[F.lit(r) for r in RANK_ORDER])
    ranks = tables.table("lookup_conferences").filter(F.col("rank_value").isNotNull()).select(
        F.col("rank_value").alias("value")
    ).distinct()
    ranks = ranks.select(
        F.lit("rank").alias("facet"),
        F.row_number().over(Window.orderBy(F.array_position(order, F.col("value")).asc(), F.col("value").asc())).cast("int").alias("position"),
        "value", F.lit(None).cast("string").alias("label"), F.lit(None).cast("long").alias("count"),
    )
    return areas.unionByName(pubs).unionByName(fields).unionByName(ranks)
