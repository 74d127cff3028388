"""Joins of a large table with a side selected at run time.

Per-entity queries (one author, one venue, one article) select a few rows of
one table and join them to another table that grows with the corpus.
Catalyst cannot know the selected side is small (a filtered scan is
estimated at its file size), so left alone it shuffles the large table.

These helpers count the selected side first.  Up to ``BROADCAST_ROW_LIMIT``
rows it is broadcast, and the large table is only scanned (column-pruned)
and probed in place, with no shuffle.  Above the limit, for example a venue
or author holding a large share of all rows, the join is left to the planner:
a shuffle join, whose skewed partitions AQE splits.  The selected sides here
carry one or two key columns, so the limit bounds the broadcast at a few
tens of megabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest selected side (rows) that is broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def _maybe_broadcast(selected: DataFrame, limit: int) -> DataFrame:
    if selected.limit(limit + 1).count() <= limit:
        return F.broadcast(selected)
    return selected


def semi_join_selected(large: DataFrame, selected: DataFrame, on, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``large`` with a match in ``selected`` on ``on``."""
    return large.join(_maybe_broadcast(selected, limit), on, "left_semi")


def join_selected(
    large: DataFrame, selected: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """``large`` joined to ``selected`` (``how`` is 'inner' or 'right')."""
    if how not in ("inner", "right"):
        raise ValueError("how must be 'inner' or 'right'")
    return large.join(_maybe_broadcast(selected, limit), on, how)
