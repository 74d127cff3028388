"""Delimited text whose quoted fields may hold separators, quotes and line breaks.

A text is read line by line, so that large files are split over tasks.  A line
begins a record if the quotes before it are even in number; else it goes on
with a field of the line before.  The quotes and records of each file block are
counted once, and the table of blocks (one row per 128 MB or so) then says how
each block begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_dir

QUOTE = '"'
#: What the parser takes nothing between two separators for; no text holds this non-character.
NOTHING = "\uFFFF"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files below ``path``: file, block, at (rising within a block), line, quotes."""
    checkpoint_dir(spark)
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    # Places in a task are only good for the run that gave them, so they are kept.
    return lines.withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit(QUOTE)))).checkpoint(eager=True)


def _records(lines: DataFrame) -> DataFrame:
    """(file, record, text) of every record; the header is record 1 of each file that isn't empty."""
    within = Window.partitionBy("file", "block").orderBy("at")
    inside = F.coalesce(F.sum("quotes").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    filled = F.rtrim(F.regexp_replace("line", "\r$", "")) != ""
    # A record begins here if an even, or if an odd number of quotes stands before the block.
    marked = lines.withColumn("inside", inside).withColumn("even", (filled & (F.col("inside") == 0)).cast("int")).withColumn("odd", (filled & (F.col("inside") == 1)).cast("int"))
    blocks = marked.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.sum("even").alias("even"), F.sum("odd").alias("odd"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    entered = blocks.withColumn("entered", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    begun = F.when(F.col("entered") == 0, F.col("even")).otherwise(F.col("odd"))
    starts = entered.select("file", "block", "entered", F.coalesce(F.sum(begun).over(before), F.lit(0)).alias("earlier"))
    placed = marked.join(F.broadcast(starts), ["file", "block"])  # one row per block of a file
    begins = F.when(F.col("entered") == 0, F.col("even")).otherwise(F.col("odd"))
    placed = placed.withColumn("begins", begins).withColumn("record", F.col("earlier") + F.sum("begins").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    open_end = (F.col("entered") + F.col("inside") + F.col("quotes")) % 2 == 1
    whole = placed.filter((F.col("begins") == 1) & ~open_end).select("file", "record", F.col("line").alias("text"))
    # Only records over several lines have to be put together; blank lines between records belong to none.
    within_record = (F.col("entered") + F.col("inside")) % 2 == 1
    pieces = placed.filter(((F.col("begins") == 1) & open_end) | within_record)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "at", "line"))), lambda x: x["line"]), "\n")
    return whole.union(pieces.groupBy("file", "record").agg(text.alias("text")))


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ";") -> DataFrame:
    """The records of the text files at ``path`` as strings, with ``record_no``, the position in the whole table.

    Each file begins with a header line; fields follow the order of
    ``columns``.  Separators, line breaks, backslashes and doubled quotes
    survive inside quotes.  Nothing between separators is NULL, and ``""`` is
    empty text.  Surplus fields are ignored, missing ones are NULL.  Files count
    in the order of their paths.  Quotes must be balanced: a field that holds
    one is quoted, with the quote doubled.  A missing path raises an error.
    """
    records = _records(_lines(spark, path))
    sizes = records.groupBy("file").agg((F.max("record") - 1).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = sizes.select("file", F.coalesce(earlier, F.lit(0)).alias("shift"))
    schema = ", ".join(f"`{c}` string" for c in columns)
    options = {"sep": sep, "quote": QUOTE, "escape": QUOTE, "multiLine": "true", "mode": "PERMISSIVE", "nullValue": NOTHING, "emptyValue": ""}
    parsed = F.from_csv(F.regexp_replace("text", "\r$", ""), schema, options)
    rows = records.filter("record > 1").join(F.broadcast(files), "file")
    return rows.select(parsed.alias("_row"), (F.col("record") - 1 + F.col("shift")).cast("long").alias("record_no")).select("_row.*", "record_no")
