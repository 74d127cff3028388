"""Yearly series: partial-year trimming, year buckets, top series, grids.

A series is the rows of one group ordered by year.  Windows here are
partitioned by the series key, so each window holds one series (at most one
row per calendar year, 1900..2100); a window without a partition key is
used only on inputs that are themselves one row per year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.totals import append_totals

GRANULARITY_WIDTH = {"year": 1, "five_year": 5, "decade": 10}


def _series_window(group: list[str], year: str) -> Window:
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    return w.orderBy(F.col(year).desc())


def last_year_check(
    df: DataFrame, count: str, group: list[str] | None = None, threshold: float = 0.5, year: str = "year"
) -> DataFrame:
    """``df`` with ``_is_last``, ``_previous`` and ``_drop`` columns.

    The last row of a series is dropped when the series has two or more
    rows, previous > 0 and last < previous * threshold (NULL counts as 0);
    previous is the previous row, not necessarily the previous year.
    """
    group = group or []
    w = _series_window(group, year)
    cnt = F.coalesce(F.col(count), F.lit(0))
    flagged = (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("_previous", F.lead(cnt, 1).over(w))
    )
    drop = (
        (F.col("_rn") == 1)
        & F.col("_previous").isNotNull()
        & (F.col("_previous") > 0)
        & (cnt < F.col("_previous") * F.lit(float(threshold)))
    )
    return flagged.withColumn("_drop", F.coalesce(drop, F.lit(False)))


def trim_partial_last_year(
    df: DataFrame, count: str, group: list[str] | None = None, threshold: float = 0.5, year: str = "year"
) -> DataFrame:
    """Drop each series' last row when it looks incompletely collected."""
    checked = last_year_check(df, count, group, threshold, year)
    return checked.filter(~F.col("_drop")).drop("_rn", "_previous", "_drop")


def partial_last_years(
    df: DataFrame, count: str, group: list[str], threshold: float = 0.5, year: str = "year"
) -> DataFrame:
    """One row per series whose last row would be dropped: the group
    columns, dropped_year, last_count, previous_count."""
    checked = last_year_check(df, count, group, threshold, year)
    return checked.filter(F.col("_drop")).select(
        *group,
        F.col(year).cast("int").alias("dropped_year"),
        F.coalesce(F.col(count), F.lit(0)).cast("long").alias("last_count"),
        F.col("_previous").cast("long").alias("previous_count"),
    )


def bucket_start(year: Column, granularity: str) -> Column:
    """First year of the bucket: year - (year mod width), floored."""
    if granularity not in GRANULARITY_WIDTH:
        raise ValueError("granularity must be 'year', 'five_year' or 'decade'")
    width = GRANULARITY_WIDTH[granularity]
    return (year - F.pmod(year, F.lit(width))).cast("int")


def bucket_years(
    df: DataFrame,
    group: list[str],
    granularity: str,
    sums: list[str],
    carry: list[str] | None = None,
    year: str = "year",
    bucket: str = "year",
) -> DataFrame:
    """Roll series up to buckets by summing ``sums``.

    Distinct counts are summed too (so distinct authors become author-years).
    ``carry`` columns are constant per group and kept.  ``'year'`` is the
    identity.
    """
    carry = carry or []
    start = bucket_start(F.col(year), granularity)
    if granularity == "year":
        return df.select(*group, start.alias(bucket), *carry, *[F.col(s).cast("long") for s in sums])
    return (
        df.groupBy(*group, start.alias(bucket))
        .agg(*[F.max(c).alias(c) for c in carry], *[F.sum(s).cast("long").alias(s) for s in sums])
        .select(*group, bucket, *carry, *sums)
    )


def top_series(df: DataFrame, group: str, metric: str, n: int = 10, rank_col: str = "series_rank") -> DataFrame:
    """Every point of the ``n`` series with the largest sum of ``metric``
    (ties by series name ascending), with the series' rank."""
    if n < 1:
        raise ValueError("n must be >= 1")
    totals = df.groupBy(group).agg(F.sum(metric).alias("_total"))
    # One row per series; the top-n is a sorted limit, then numbered in order.
    top = totals.orderBy(F.col("_total").desc(), F.col(group).asc()).limit(n)
    ranked = top.withColumn(
        rank_col, F.row_number().over(Window.orderBy(F.col("_total").desc(), F.col(group).asc())).cast("int")
    ).drop("_total")
    return df.join(ranked, group)


def heatmap_grid(df: DataFrame, row: str, value: str, year: str = "year") -> DataFrame:
    """Dense grid of every observed series by every observed year.

    ``value`` is the cell's count, 0 where the pair is absent; ``max_value``
    is the largest cell.  The observed years are one array, read as a scalar
    subquery and spread over every series.
    """
    years = df.agg(F.collect_set(year).alias("_years"))
    series = append_totals(df.select(row).distinct(), years).select(row, F.explode("_years").alias(year))
    cells = series.join(df.select(row, year, F.col(value).alias("_v")), [row, year], "left")
    grid = cells.select(row, F.col(year).cast("int"), F.coalesce("_v", F.lit(0)).cast("long").alias("value"))
    peak = grid.agg(F.max("value").alias("max_value"))
    return append_totals(grid, peak)
