"""Dense surrogate keys and file order.

``number_rows`` assigns 1..n in a given order without a single-partition
window: rows are range-partitioned on the order, each partition numbers its
rows locally, the partition sizes (one row per partition) give offsets, and
a broadcast join of that partition-sized table adds them.  The locally
numbered frame is checkpointed to the shared checkpoint folder first, so the
offsets and the rows they are applied to come from the same materialised
data even if executors are lost.

``number_by_position`` does the same for rows that know their place in a
table.  Their places split them into blocks of bounded size, so that neither a
sort of the whole table nor a stored copy of it is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_dir

_LOCAL_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order: list,
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order`` (a unique sort key).

    ``order`` is a list of column names or Columns; it must totally order
    the rows for the numbering to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without a given number, Spark makes as many partitions as the rows need.
    ranges = df.repartitionByRange(*sort_cols) if partitions is None else df.repartitionByRange(partitions, *sort_cols)
    local = (
        ranges
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
        .checkpoint(eager=True)
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def number_by_position(df: DataFrame, position: str, id_col: str, block_rows: int = 1 << 16) -> DataFrame:
    """Add ``id_col`` = 1..n following ``position``, a number that no two rows share.

    The rows of each block of ``block_rows`` places are counted and numbered,
    and go on from the blocks before.  Gaps between places are fine.  The count
    reads no column of ``df`` but those that decide which rows it has.
    """
    placed = df.withColumn("_block", F.floor(F.col(position) / block_rows))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_block").agg(F.count(F.lit(1)).alias("_rows")).select("_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = placed.withColumn("_inside", F.row_number().over(Window.partitionBy("_block").orderBy(position)))
    return inside.join(before, "_block").withColumn(id_col, F.col("_before") + F.col("_inside")).drop("_block", "_inside", "_before")


def with_file_order(df: DataFrame, column: str = "record_no") -> DataFrame:
    """Add the 1-based position of each row in its file-backed table.

    The position is the row's index inside its file plus the rows of all
    files that sort before it by path: exact table order, independent of how
    the scan is split into tasks.  The per-file counts table has one row per
    input file and is broadcast.
    """
    located = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    starts = per_file.select(
        "_file",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    return (
        located.join(F.broadcast(starts), "_file")
        .withColumn(column, (F.col("_start") + F.col("_row") + F.lit(1)).cast("long"))
        .drop("_file", "_row", "_start")
    )


def cluster_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` range-partitioned on ``keys`` and sorted inside each partition.

    Written to Parquet, every file and row group then covers a narrow key
    range, so an equality filter on the first key skips the rest through the
    min/max statistics.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
