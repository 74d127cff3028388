"""Helpers the corpus operators share: written intermediate tables and word rules."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import work_dir

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\v\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A side of at most this many narrow rows may be broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 500_000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps then read files that every executor sees, so a lost executor
    repeats one step at most.
    """
    path = work_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run and that nothing reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def semi_join(big: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``big`` whose ``key`` is (or, with ``left_anti``, isn't) in the one column of ``ids``.

    A null key equals a null key.  ``ids`` must be cheap to count: it is
    broadcast only when its count is within ``BROADCAST_ROWS``.
    """
    small = ids.select(F.col(ids.columns[0]).alias("_wanted_key"))
    if small.count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return big.join(small, big[key].eqNullSafe(small["_wanted_key"]), how)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    plain_ascii = F.length(text) == F.octet_length(text)
    return F.when(plain_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The lower-cased words of ``text`` in order; empty for null or blank text."""
    trimmed = F.btrim(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(GAP_CHARS))
    return F.filter(F.split(trimmed, GAP), lambda w: w != "")
