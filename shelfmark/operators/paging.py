"""Sorting and paging of result lists.

A page is a top-k with offset (``TakeOrderedAndProject``): each task keeps its
best ``offset + size`` rows and only those reach the final merge, so a page
never sorts the whole list on one node.  The total is a separate global
count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import fold_key
from shelfmark.operators.totals import append_totals

MAX_PAGE_SIZE = 200
DEFAULT_PAGE_SIZE = 50


@dataclass(frozen=True)
class Paging:
    """Page request: 1-based page, size 1..200, optional sort column and
    direction ('asc' or 'desc')."""

    page: int = 1
    page_size: int = DEFAULT_PAGE_SIZE
    order_by: str | None = None
    order_dir: str = "asc"

    def __post_init__(self):
        if not isinstance(self.page, int) or self.page < 1:
            raise ValueError("page must be >= 1")
        if not isinstance(self.page_size, int) or not 1 <= self.page_size <= MAX_PAGE_SIZE:
            raise ValueError(f"page_size must be in 1..{MAX_PAGE_SIZE}")
        if self.order_dir not in ("asc", "desc"):
            raise ValueError("order_dir must be 'asc' or 'desc'")


@dataclass(frozen=True)
class SortKey:
    """One sort column.  Text columns sort on their fold key (code-point
    order); NULLs come first ascending and last descending."""

    column: str
    text: bool = False
    descending: bool = False


def asc(column: str, text: bool = False) -> SortKey:
    return SortKey(column, text, False)


def desc(column: str, text: bool = False) -> SortKey:
    return SortKey(column, text, True)


def directed(expr: Column, descending: bool) -> Column:
    """NULLs first ascending, last descending."""
    return expr.desc_nulls_last() if descending else expr.asc_nulls_first()


def choose_order(
    paging: Paging,
    sortable: dict[str, bool],
    default: list[SortKey],
    ties: list[SortKey],
) -> list[SortKey]:
    """The sort of a page request.

    ``sortable`` maps allowed column names to whether they are text.  An
    absent or unknown column gives ``default`` (direction ignored); the
    ``ties`` columns always follow so the order is total.
    """
    if paging.order_by in sortable:
        return [SortKey(paging.order_by, sortable[paging.order_by], paging.order_dir == "desc"), *ties]
    return [*default, *ties]


def fold_column(column: str) -> str:
    """Name of a precomputed fold-key column of ``column``.

    A frame may carry it already (computed where it is cheaper, such as on a
    dimension before a join); sorts then use it instead of folding again.
    """
    return f"_fold_{column}"


def _shown(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith("_fold_")]


def with_sort_keys(df: DataFrame, order: list[SortKey]) -> tuple[DataFrame, list[Column]]:
    """``df`` with one fold-key column per text sort column, and the sort
    expressions over them.

    The fold keys are plain columns below the sort, so the sort compares
    stored values and Catalyst plans ``orderBy().limit()`` as a top-k.
    """
    folded = [c for c in dict.fromkeys(k.column for k in order if k.text) if fold_column(c) not in df.columns]
    keyed = df.select("*", *[fold_key(F.col(c)).alias(fold_column(c)) for c in folded])
    exprs = [directed(F.col(fold_column(k.column) if k.text else k.column), k.descending) for k in order]
    return keyed, exprs


def top_rows(df: DataFrame, order: list[SortKey], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (a top-k, no global sort)."""
    columns = _shown(df)
    keyed, exprs = with_sort_keys(df, order)
    return keyed.orderBy(*exprs).limit(n).select(*columns)


def page_rows(df: DataFrame, order: list[SortKey], paging: Paging) -> DataFrame:
    """Rows of one page with ``position`` (1-based in the page) first and
    ``total_items`` (all rows of ``df``) last."""
    start = (paging.page - 1) * paging.page_size
    columns = _shown(df)
    keyed, exprs = with_sort_keys(df, order)
    page = keyed.orderBy(*exprs).offset(start).limit(paging.page_size)
    # The window spans one page (at most MAX_PAGE_SIZE rows).
    numbered = page.withColumn("position", F.row_number().over(Window.orderBy(*exprs)).cast("int"))
    total = df.agg(F.count(F.lit(1)).cast("long").alias("total_items"))
    return append_totals(numbered, total).select("position", *columns, "total_items")
