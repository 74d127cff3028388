"""Attaching one-row totals to a result.

Pages carry their total item count, charts their axis ranges, audits a
handful of counters.  Each such total is a global aggregate (exactly one
row), attached as an uncorrelated scalar subquery: Spark runs the aggregate
once, on its own, and reads the value into the outer plan as a constant.
Nothing is joined, so no plan pairs rows of two inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_totals(df: DataFrame, *totals: DataFrame) -> DataFrame:
    """``df`` with the columns of each one-row aggregate in ``totals`` added.

    Each aggregate becomes one scalar subquery returning a struct, so its
    columns are computed together.
    """
    columns = []
    for one_row in totals:
        packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
        columns.extend(packed.getField(c).alias(c) for c in one_row.columns)
    return df.select("*", *columns)
