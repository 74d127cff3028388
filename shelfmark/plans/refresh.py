"""Snapshots and the scheduled full refresh.

Every step replaces its outputs whole (``mode('overwrite')``) and writes to
locations that no step reads from while writing, so a run that stops part
way and is started again ends with the same tables as one clean run.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import aggregates as agg
from shelfmark.operators import quality
from shelfmark.operators.keys import cluster_by
from shelfmark.operators.totals import append_totals
from shelfmark.plans.warehouse import WAREHOUSE_TABLES, TableSet, Warehouse, build_warehouse
from shelfmark.sources.exchange import export_tables, load_warehouse
from shelfmark.sources.raw import RawSources

log = logging.getLogger(__name__)

#: The stored aggregates and how to compute each from a table set.
SNAPSHOTS = {
    "year_summary": agg.year_summary,
    "author_profiles": agg.author_profiles_for_search,
    "subject_area_yearly_summary": agg.subject_area_yearly_summary,
    "research_field_yearly_summary": agg.research_field_yearly_summary,
    "journal_scatter_base": lambda t: agg.venue_scatter_base(t, "journal"),
    "conference_scatter_base": lambda t: agg.venue_scatter_base(t, "conference"),
}

DIMENSIONS = [table for _dimension, table, _id, _name in quality.UNIQUE_NAMES]
BRIDGES = ["bridge_journal_article_authors", "bridge_conference_article_authors"]

#: Snapshots read by key for one entity, stored clustered on that key.
SNAPSHOT_KEYS = {"author_profiles": "author_id"}


def materialize_snapshots(wh: Warehouse) -> DataFrame:
    """Rebuild the six snapshots of ``wh`` from its current tables.

    Each is stored with the state of the tables that it comes from, and
    ``Warehouse.snapshot`` ignores it once a table has been written again.
    Returns (snapshot_name, row_count) counted from the written files.
    """
    counts, state = None, wh.state()
    for name, compute in SNAPSHOTS.items():
        plain = _Unsnapshotted(wh)
        path = wh.snapshot_path(name)
        result = compute(plain)
        if name in SNAPSHOT_KEYS:
            result = cluster_by(result, SNAPSHOT_KEYS[name])
        result.withColumn("tables", F.lit(state)).write.mode("overwrite").partitionBy("tables").parquet(path)
        row = wh.last_snapshot(name, result.schema).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("snapshot_name"), "row_count"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def snapshot_freshness(wh: Warehouse) -> DataFrame:
    """Whether each stored snapshot still equals its aggregate over the
    current tables.

    Per snapshot: snapshot_name, status ('fresh', 'stale' or 'absent'),
    stored_rows, current_rows, stale_rows (stored rows the aggregate no longer
    gives) and missing_rows (rows of the aggregate not stored).  Rows compare
    as multisets with ``exceptAll``, a shuffle on all columns, so no side is
    collected.  Doubles are compared rounded to nine places.
    """
    spark = wh.spark
    parts = []
    for name, compute in SNAPSHOTS.items():
        current = _comparable(compute(_Unsnapshotted(wh)))
        stored = wh.last_snapshot(name, current.schema)
        counts = current.agg(F.count(F.lit(1)).cast("long").alias("current_rows"))
        if stored is None:
            part = counts.select(
                F.lit(name).alias("snapshot_name"),
                F.lit("absent").alias("status"),
                F.lit(None).cast("long").alias("stored_rows"),
                "current_rows",
                F.lit(None).cast("long").alias("stale_rows"),
                F.lit(None).cast("long").alias("missing_rows"),
            )
        else:
            stored = _comparable(stored)
            stale = stored.exceptAll(current).agg(F.count(F.lit(1)).cast("long").alias("stale_rows"))
            missing = current.exceptAll(stored).agg(F.count(F.lit(1)).cast("long").alias("missing_rows"))
            kept = stored.agg(F.count(F.lit(1)).cast("long").alias("stored_rows"))
            one = append_totals(kept, counts, stale, missing)
            part = one.select(
                F.lit(name).alias("snapshot_name"),
                F.when((F.col("stale_rows") == 0) & (F.col("missing_rows") == 0), F.lit("fresh"))
                .otherwise(F.lit("stale"))
                .alias("status"),
                "stored_rows", "current_rows", "stale_rows", "missing_rows",
            )
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.col("snapshot_name"), "status", "stored_rows", "current_rows", "stale_rows", "missing_rows")


def _comparable(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.round(F.col(f.name), 9).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name) for f in df.schema.fields]
    )


class _Unsnapshotted:
    """A table set that always computes (used while snapshots are rebuilt)."""

    def __init__(self, wh: Warehouse):
        self._wh = wh

    def __getattr__(self, name):
        if name == "snapshot":
            raise AttributeError(name)
        return getattr(self._wh, name)


def enforce_unique_names(tables: TableSet, target: Warehouse) -> DataFrame:
    """Write the three dimensions into ``target`` without rows whose name repeats an earlier one.

    Returns (dimension, dropped_id, kept_id) per dropped row, stored there as
    ``dropped_names``; ``removed_rows`` counts them.
    """
    dropped = target.write(quality.enforce_unique_keys(tables), "dropped_names")
    for dimension, table, id_col, _name in quality.UNIQUE_NAMES:
        gone = dropped.filter(F.col("dimension") == dimension).select(F.col("dropped_id").alias(id_col))
        target.write(tables.table(table).join(gone, id_col, "left_anti"), table)
    return dropped


def purge_orphan_authorships(tables: TableSet, target: Warehouse) -> DataFrame:
    """Write both bridges into ``target`` without authors that its author dimension lacks.

    Returns the remaining pairs: venue_type, article_id, author_id.
    """
    authors = target.table("lookup_authors").select("author_id")
    for table in BRIDGES:
        kept = tables.table(table).join(authors, "author_id", "left_semi").select("article_id", "author_id")
        target.write(kept, table)
    return target.authorships()


def removed_rows(before: TableSet, after: TableSet, names: list[str]) -> DataFrame:
    """(table_name, removed_rows): how many rows fewer ``after`` holds than ``before``."""
    kept = quality.table_row_counts(after, names).withColumnRenamed("row_count", "kept")
    counts = quality.table_row_counts(before, names).join(kept, "table_name")
    return counts.select("table_name", (F.col("row_count") - F.col("kept")).alias("removed_rows"))


def report_removed_rows(before: TableSet, after: Warehouse, names: list[str]) -> None:
    """Store ``removed_rows`` in ``after`` and log its counts."""
    for table, removed in after.write(removed_rows(before, after, names), "removed_rows").collect():
        log.info("%s: %d rows removed", table, removed)


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    root: str,
    journal_cutoff: float = 80,
    conference_cutoff: float = 88,
) -> tuple[Warehouse, DataFrame, DataFrame]:
    """Build, export, load, enforce unique names, purge orphan authorships,
    rebuild snapshots and audit.

    Returns (the refreshed warehouse, table row counts, integrity checks).  The
    checks are stored in the warehouse as ``integrity_checks``, the counts of
    dropped names and authorships as ``removed_rows``; violations are logged.
    """
    built = Warehouse(spark, os.path.join(root, "build"), unordered=WAREHOUSE_TABLES)
    build_warehouse(RawSources(spark, source_dir), built, journal_cutoff, conference_cutoff)
    export_dir = os.path.join(root, "export")
    export_tables(built, export_dir).collect()
    loaded = Warehouse(spark, os.path.join(root, "loaded"), unordered=BRIDGES)
    load_warehouse(spark, export_dir, loaded).collect()

    rewritten = DIMENSIONS + BRIDGES
    unchanged = {n: loaded.path(n) for n in WAREHOUSE_TABLES if n not in rewritten}
    final = Warehouse(spark, os.path.join(root, "current"), locations=unchanged)
    enforce_unique_names(loaded, final)
    purge_orphan_authorships(loaded, final)
    report_removed_rows(loaded, final, rewritten)
    materialize_snapshots(final).collect()
    return final, quality.table_row_counts(final), audit(final)


def audit(wh: Warehouse) -> DataFrame:
    """Run the integrity checks, store them in ``wh`` and log every violation."""
    checks = wh.write(quality.integrity_checks(wh), "integrity_checks")
    for check, violations in checks.filter("violations > 0").collect():
        log.warning("%s: %d violations", check, violations)
    return checks
