"""Chart datasets: the data behind each chart, as DataFrames.

Inputs are yearly series (one row per year or per series and year) and
dimension-sized counts, so the windows here run over at most a few hundred
rows each.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators import aggregates as agg
from shelfmark.operators.paging import Paging
from shelfmark.operators.timeseries import heatmap_grid, top_series
from shelfmark.operators.totals import append_totals
from shelfmark.plans import queries as q


def latest_complete_year(tables) -> DataFrame:
    """One row: the last year of the trimmed year series, else the corpus'
    latest year (may be NULL)."""
    last = q.year_series(tables, authors=False).agg(F.max("year").alias("_series"))
    corpus = agg.corpus_span(tables).select(F.col("latest_year").alias("_corpus"))
    return append_totals(last, corpus).select(F.coalesce("_series", "_corpus").cast("int").alias("year"))


def latest_complete_year_value(tables) -> int | None:
    """``latest_complete_year`` as a driver-side parameter (one value)."""
    row = latest_complete_year(tables).first()
    return None if row is None else row["year"]


def subject_area_top_series(tables, n: int = 10, metric: str = "articles_count") -> DataFrame:
    """Every point of the n subject-area series with the largest totals."""
    if metric not in ("articles_count", "distinct_journals"):
        raise ValueError("metric must be 'articles_count' or 'distinct_journals'")
    return top_series(q.subject_area_series(tables), "best_subject_area", metric, n).select(
        "best_subject_area", "year", "distinct_journals", "articles_count", "series_rank"
    )


def _publisher_totals(tables) -> DataFrame:
    counts = agg.publisher_quartile_counts(tables)
    return counts.groupBy("publisher").agg(
        *[F.sum(F.when(F.col("best_quartile") == qv, F.col("journal_count")).otherwise(0)).cast("long").alias(qv.lower())
          for qv in ("Q1", "Q2", "Q3", "Q4")],
        F.sum("journal_count").cast("long").alias("total"),
    )


def publisher_quartile_pivot(tables, n: int = 10) -> DataFrame:
    """Top n publishers by journal count with one column per quartile."""
    if n < 1:
        raise ValueError("n must be >= 1")
    order = [F.col("total").desc(), F.col("publisher").asc()]
    top = _publisher_totals(tables).orderBy(*order).limit(n)
    # At most n rows from here on.
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    shown = numbered.agg(F.sum("total").cast("long").alias("shown_total"))
    return append_totals(numbered, shown).select(
        "publisher", "position", "q1", "q2", "q3", "q4", "total", "shown_total"
    )


def top_publishers(tables, n: int = 15) -> DataFrame:
    """Publishers ranked by number of journals (first n)."""
    if n < 1:
        raise ValueError("n must be >= 1")
    order = [F.col("journal_count").desc(), F.col("publisher").asc()]
    totals = agg.publisher_quartile_counts(tables).groupBy("publisher").agg(
        F.sum("journal_count").cast("long").alias("journal_count")
    )
    top = totals.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "publisher", "journal_count"
    )


def research_field_heatmap(tables) -> DataFrame:
    """Dense field-code by year grid of the default field series."""
    return heatmap_grid(q.research_field_series(tables), "primary_for", "articles_count").select(
        "primary_for", "year", "value", "max_value"
    )


def publication_composition(tables) -> DataFrame:
    """Stacked bands per year: journals below conferences."""
    series = q.year_series(tables)
    journal = series.select(
        "year", F.lit("journal").alias("band"), F.col("journal_articles").alias("value"),
        F.lit(0).cast("long").alias("lower"), F.col("journal_articles").alias("upper"),
        F.col("total_articles").alias("year_total"),
    )
    conference = series.select(
        "year", F.lit("conference").alias("band"), F.col("conference_articles").alias("value"),
        F.col("journal_articles").alias("lower"),
        (F.col("journal_articles") + F.col("conference_articles")).alias("upper"),
        F.col("total_articles").alias("year_total"),
    )
    return journal.unionByName(conference).select(
        F.col("year").cast("int"), "band", *[F.col(c).cast("long") for c in ("value", "lower", "upper", "year_total")]
    )


def cumulative_growth(tables) -> DataFrame:
    """Running journal, conference and total article counts."""
    # One row per year: the running window spans at most 201 rows.
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return q.year_series(tables).select(
        F.col("year").cast("int"),
        F.sum("journal_articles").over(running).cast("long").alias("cumulative_journal"),
        F.sum("conference_articles").over(running).cast("long").alias("cumulative_conference"),
        F.sum("total_articles").over(running).cast("long").alias("cumulative_total"),
    )


SCATTER_METRICS = tuple(agg.METRIC_COLUMNS)
SCATTER_GROUPS = ("best_quartile", "best_subject_area", "publisher", "country")
NO_GROUP = "—"


def scatter_points(
    tables,
    x: str = "sjr_index",
    y: str = "h_index",
    color_by: str = "best_quartile",
    x_scale: str = "linear",
    y_scale: str = "linear",
) -> DataFrame:
    """Plottable points of two journal metrics with axis ranges.

    Points with NULL or non-finite x or y are dropped; a NULL group becomes
    an em dash; ranges are taken before log axes drop points <= 0.
    """
    for m in (x, y):
        if m not in SCATTER_METRICS:
            raise ValueError(f"unknown metric {m!r}")
    for s in (x_scale, y_scale):
        if s not in ("linear", "log"):
            raise ValueError("scale must be 'linear' or 'log'")
    if color_by not in ("best_quartile", "best_subject_area", "publisher"):
        raise ValueError("color_by must be best_quartile, best_subject_area or publisher")
    base = tables.table("lookup_journals").select(*q.JOURNAL_METRIC_COLUMNS)
    xv = F.col(x).cast("double")
    yv = F.col(y).cast("double")
    points = base.filter(_finite(xv) & _finite(yv)).select(
        F.col("journal_id").cast("long"), xv.alias("x"), yv.alias("y"),
        F.coalesce(F.col(color_by), F.lit(NO_GROUP)).alias("group"),
    )
    ranges = points.agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.min("y").alias("y_min"), F.max("y").alias("y_max")
    )
    out = append_totals(points, ranges)
    if x_scale == "log":
        out = out.filter(F.col("x") > 0)
    if y_scale == "log":
        out = out.filter(F.col("y") > 0)
    return out


def authors_articles_scatter(tables, x_scale: str = "linear", y_scale: str = "linear") -> DataFrame:
    """Authors per article against articles per year of every venue, with point size and axis ranges.

    Ranges are those of the venue type, taken before log axes drop points <= 0.
    """
    for scale in (x_scale, y_scale):
        if scale not in ("linear", "log"):
            raise ValueError("scale must be 'linear' or 'log'")
    out = None
    for kind in agg.VENUE_TYPES:
        points = agg.venue_scatter_base(tables, kind).select(
            F.lit(kind).alias("venue_type"), "venue_id", F.col("venue_title").alias("label"),
            F.col("average_articles_per_year").alias("x"), F.col("average_authors_per_article_overall").alias("y"),
            F.col("total_articles").alias("size"), F.coalesce("rank_or_quartile", F.lit(NO_GROUP)).alias("group"),
        )
        ranges = points.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in ("x", "y", "size") for f in (F.min, F.max)])
        ranged = append_totals(points, ranges)
        out = ranged if out is None else out.unionByName(ranged)
    for axis, scale in (("x", x_scale), ("y", y_scale)):
        if scale == "log":
            out = out.filter(F.col(axis) > 0)
    return out


LEADERBOARD_COLUMNS = ["year", "total_articles", "journal_articles", "conference_articles", "distinct_authors"]


def _finite(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf))


def year_leaderboard(tables, order_by: str = "year", order_dir: str = "desc") -> DataFrame:
    """The year series sorted on a column, with the year count and total."""
    allowed = ["year", "total_articles", "journal_articles", "conference_articles", "distinct_authors",
               "distinct_journals", "distinct_conferences"]
    if order_by not in allowed:
        raise ValueError("order_by must be a year-series column other than total_authors")
    if order_dir not in ("asc", "desc"):
        raise ValueError("order_dir must be 'asc' or 'desc'")
    key = F.col(order_by).desc() if order_dir == "desc" else F.col(order_by).asc()
    series = q.year_series(tables)
    # One row per year (at most 201 rows).
    position = F.row_number().over(Window.orderBy(key, F.col("year").desc())).cast("int")
    totals = series.agg(F.count(F.lit(1)).cast("long").alias("years"), F.sum("total_articles").cast("long").alias("articles_total"))
    return append_totals(series.select(position.alias("position"), *LEADERBOARD_COLUMNS), totals)


def dashboard_latest_articles(tables) -> DataFrame:
    """The first ten articles of the latest complete year."""
    year = latest_complete_year_value(tables)
    if year is None:
        return q.year_articles(tables, 2100, paging=Paging(1, 10)).limit(0)
    return q.year_articles(tables, year, paging=Paging(1, 10))


def field_trend_top_series(tables, n: int = 10) -> DataFrame:
    """Decade field-of-research trend up to the latest complete year: the n
    codes with the most articles, labelled by description or code."""
    end = latest_complete_year_value(tables)
    series = q.research_field_series(tables, end_year=end, granularity="decade")
    top = top_series(series, "primary_for", "articles_count", n)
    return top.select(
        "primary_for", "year", F.coalesce("description", "primary_for").alias("label"),
        "distinct_conferences", "articles_count",
    )


def subject_area_heatmap(tables) -> DataFrame:
    """Subject-area by year grid up to the latest complete year."""
    end = latest_complete_year_value(tables)
    series = q.subject_area_series(tables, end_year=end)
    return heatmap_grid(series, "best_subject_area", "articles_count").select(
        "best_subject_area", "year", "value", "max_value"
    )
