"""Exact deduplication against a persistent index of text digests.

The index is a bucketed table: one row per text ever kept, bucketed and sorted
by digest.  New documents are reduced to digests, one row per digest survives,
and a sort-merge anti-join finds the digests that the index lacks; those are
appended.  The index is never reshuffled: only the new digests move.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.tables import lower_ascii, written
from shelfmark.session import work_dir

#: Buckets of a new index.  Size it so that one bucket's digests fit a task.
INDEX_BUCKETS = 64


def open_index(spark: SparkSession, path: str, buckets: int = INDEX_BUCKETS) -> str:
    """Name of the index table stored at ``path``; created empty if the folder has none.

    The bucket layout is part of the file names, so a later session that opens
    the same path with the same ``buckets`` finds the index as it was left.
    """
    name = f"text_digests_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text) whether its text is new, and grow ``index``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts in ``docs`` the largest doc_id stays, unless the
    index already holds the text: then the indexed document stays and every
    row of ``docs`` with that text is dropped.  Other columns are ignored.

    Returns doc_id, keep_id (the document that stays), group_size (rows of
    ``docs`` with the text), kept and text_sha256, one row per row of ``docs``.
    Rows that repeat a doc_id and its text share one decision.  An empty table
    gives no rows and leaves the index as it is.
    """
    spark = docs.sparkSession
    text = lower_ascii(F.coalesce(F.col("text"), F.lit("")))
    digests = written(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))

    known = spark.table(index)
    fresh = groups.select("digest", "keep_id").join(known.hint("merge"), "digest", "left_anti")
    fresh.write.insertInto(index)

    keepers = spark.table(index).withColumnRenamed("keep_id", "stays")
    decided = written(groups.drop("keep_id").join(keepers, "digest"), "digest-groups")
    # Both sides are plain reads, so adaptive execution can split a digest that many rows share.
    return digests.join(decided, "digest").select(
        "doc_id",
        F.col("stays").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("stays")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``deduplicate`` of a whole table against a new, empty index."""
    return deduplicate(docs, open_index(spark, work_dir(spark, f"digest-index-{uuid.uuid4().hex}")))
