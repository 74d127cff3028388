"""Delimited-text interchange of warehouse tables (export and load).

Each table is one folder of comma-separated text with a header row,
double-quote quoting only where needed, LF line ends and ``\\N`` for NULL,
so an empty string and a NULL stay apart through a round trip.  A text that
reads ``\\N`` itself, with any number of backslashes, gets one more backslash,
which the reader takes off.  The load reads columns by position into the
typed schema and replaces each table whole, so a rerun after a stop never
appends.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.keys import number_rows
from shelfmark.schemas import WAREHOUSE_SCHEMAS

NULL_TOKEN = "\\N"

_TEXT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _map_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    text = {name for name, kind in df.dtypes if kind == "string"}
    return df.select(*[change(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns])


def write_text_table(df: DataFrame, path: str) -> None:
    """Write one table as delimited text (replacing the folder)."""
    df = _map_text(df, lambda c: F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))
    df.write.mode("overwrite").options(**_TEXT_OPTIONS).csv(path)


def read_text_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one exported table with its warehouse schema (by position)."""
    df = (
        spark.read.schema(WAREHOUSE_SCHEMAS[name])
        .options(**{**_TEXT_OPTIONS, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"})
        .csv(path)
    )
    return _map_text(df, lambda c: F.when(c.rlike(r"\A\\{2,}N\z"), F.substr(c, F.lit(2))).otherwise(c))


def _counts(frames: dict[str, DataFrame]) -> DataFrame:
    rows = None
    for name, df in frames.items():
        one = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def export_tables(tables, out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Export the warehouse tables under ``out_dir``, one folder each.

    Returns (table_name, row_count) of the rows written, counted from the
    written files.
    """
    names = names or list(WAREHOUSE_SCHEMAS)
    spark = None
    written = {}
    for name in names:
        df = tables.table(name).select(*WAREHOUSE_SCHEMAS[name].fieldNames())
        spark = df.sparkSession
        path = os.path.join(out_dir, name)
        write_text_table(df, path)
        written[name] = read_text_table(spark, path, name)
    return _counts(written)


def load_warehouse(spark: SparkSession, export_dir: str, target, names: list[str] | None = None) -> DataFrame:
    """Replace each typed table of ``target`` (a ``Warehouse``) by its
    exported folder; rejection rows get rejection_id 1..n (by source file and
    position) and one shared ingested_at.  Returns (table_name, row_count)."""
    names = names or list(WAREHOUSE_SCHEMAS)
    loaded = {}
    for name in names:
        df = read_text_table(spark, os.path.join(export_dir, name), name)
        if name == "rejection_logs":
            df = number_rows(df, ["source_file", "record_no"], "rejection_id").select(
                "rejection_id", *WAREHOUSE_SCHEMAS[name].fieldNames(), F.current_timestamp().alias("ingested_at")
            )
        loaded[name] = target.write(df, name)
    return _counts(loaded)
