"""What the columns of raw tables hold, before anything is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import is_blank

_COLUMN = ["table_name", "column_name"]


def profile_columns(named_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table, even an empty one.

    Returns table_name, column_name, row_count, null_count, blank_count,
    distinct_values, shortest, longest, top_value and top_count.  Values are
    compared as text, exactly as they are.  Blank values are empty or white
    space; the most frequent value is the first in code-point order of equals.

    Rows are reduced to counts of different values first, in each task and then
    by value, so a value that fills half a column costs one row per task.
    """
    values, spark = [], None
    for name, table in named_tables.items():
        spark = table.sparkSession
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])
        values.append(table.select(F.lit(name).alias("table_name"), F.inline(cells)))
    counts = reduce(DataFrame.unionByName, values).groupBy(*_COLUMN, "value").agg(F.count(F.lit(1)).alias("n"))
    given, rows = F.col("value").isNotNull(), F.col("n")
    profile = counts.groupBy(*_COLUMN).agg(
        F.sum(rows).alias("row_count"),
        F.sum(F.when(~given, rows)).alias("null_count"),
        F.sum(F.when(given & is_blank(F.col("value")), rows)).alias("blank_count"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("shortest"),
        F.max(F.length("value")).alias("longest"),
        F.min(F.when(given, F.struct((-rows).alias("less"), "value"))).alias("top"),
    )
    columns = spark.createDataFrame([(n, c) for n, t in named_tables.items() for c in t.columns], "table_name string, column_name string")
    counted = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return columns.join(profile, _COLUMN, "left").select(
        *_COLUMN, *map(counted, ["row_count", "null_count", "blank_count", "distinct_values"]),
        "shortest", "longest", F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_count"),
    )
