"""The warehouse: nine Parquet tables, their build and their snapshots.

``build_warehouse`` runs the whole build from the five raw inputs: each raw
dump is cleaned once into a written stage, then dimensions, facts, bridges
and the quarantine are derived and written one by one.  Every written table
cuts the lineage, so a lost executor recomputes at most one step, and later
steps see real file sizes (Catalyst broadcasts a dimension only when its
files are under the broadcast threshold).

A ``Warehouse`` is a folder of these tables.  ``Warehouse.for_sources`` opens
one below the session's shared checkpoint folder, keyed by the input files'
identity.  There each table is built when it's first read, with those that it
comes from, and kept: a query over articles doesn't wait for the authorships.
"""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.operators import ingest, matching, star
from shelfmark.operators.keys import cluster_by
from shelfmark.schemas import CLUSTERED_WRITE_OPTIONS, TABLE_CLUSTERING
from shelfmark.session import apply_recommended_conf, list_files, work_dir
from shelfmark.sources.raw import RawSources

#: The nine tables of the warehouse, in load order.
WAREHOUSE_TABLES = [
    "lookup_field_of_research_categories",
    "lookup_authors",
    "lookup_journals",
    "lookup_conferences",
    "fact_journal_articles",
    "fact_conference_articles",
    "bridge_journal_article_authors",
    "bridge_conference_article_authors",
    "rejection_logs",
]

#: Intermediate results the build keeps beside the nine tables.
BUILD_SIDE_TABLES = [
    "staged_journal_articles",
    "staged_conference_papers",
    "journal_rankings_typed",
    "conference_rankings_typed",
    "journal_resolution",
    "conference_resolution",
    "conference_aliases",
    "conference_titles",
    "journal_name_map",
    "author_spellings",
    "author_spelling_keys",
    "journal_name_keys",
    "journal_numbers",
    "conference_numbers",
    "match_statistics",
]

_DONE_MARKER = "_BUILD_COMPLETE"
_open_lock = threading.RLock()
_opened: dict[str, "Warehouse"] = {}


class TableSet:
    """Named warehouse tables plus unified views over both venue types.

    Subclasses say where tables come from: ``Warehouse`` reads a folder,
    ``MemoryTables`` wraps DataFrames (handy for small checks).
    """

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    # Unified views over both venue types ------------------------------

    def articles(self) -> DataFrame:
        """Facts of both types: venue_type, article_id, venue_id, source_id,
        title, year, pages, url."""
        cols = ["article_id", "source_id", "title", "year", "pages", "url"]
        j = self.table("fact_journal_articles").select(
            F.lit("journal").alias("venue_type"), *cols, F.col("journal_id").alias("venue_id")
        )
        c = self.table("fact_conference_articles").select(
            F.lit("conference").alias("venue_type"), *cols, F.col("conference_id").alias("venue_id")
        )
        return j.unionByName(c)

    def authorships(self) -> DataFrame:
        """Bridge rows of both types: venue_type, article_id, author_id."""
        j = self.table("bridge_journal_article_authors").select(F.lit("journal").alias("venue_type"), "article_id", "author_id")
        c = self.table("bridge_conference_article_authors").select(
            F.lit("conference").alias("venue_type"), "article_id", "author_id"
        )
        return j.unionByName(c)

    def facts(self, venue_type: str) -> DataFrame:
        """Facts of one type with a common ``venue_id`` column."""
        if venue_type == "journal":
            return self.table("fact_journal_articles").withColumnRenamed("journal_id", "venue_id")
        if venue_type == "conference":
            return self.table("fact_conference_articles").withColumnRenamed("conference_id", "venue_id")
        raise ValueError("venue_type must be 'journal' or 'conference'")

    def bridge(self, venue_type: str) -> DataFrame:
        if venue_type == "journal":
            return self.table("bridge_journal_article_authors")
        if venue_type == "conference":
            return self.table("bridge_conference_article_authors")
        raise ValueError("venue_type must be 'journal' or 'conference'")

    def venues(self, venue_type: str) -> DataFrame:
        """Dimension of one type with ``venue_id`` and ``title``."""
        if venue_type == "journal":
            return self.table("lookup_journals").withColumnRenamed("journal_id", "venue_id")
        if venue_type == "conference":
            return self.table("lookup_conferences").withColumnRenamed("conference_id", "venue_id")
        raise ValueError("venue_type must be 'journal' or 'conference'")



class MemoryTables(TableSet):
    """Warehouse tables given as DataFrames."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        return self.tables[name]


class Warehouse(TableSet):
    """A folder of written warehouse tables.

    Those in ``unordered`` are only read whole, to write them anew elsewhere.
    They are stored as they come, which saves a sort and a shuffle of each.
    """

    def __init__(self, spark: SparkSession, root: str, locations: dict[str, str] | None = None, unordered: Iterable[str] = ()):
        self.spark = spark
        self.root = root
        self.locations = dict(locations or {})
        self.ordered = TABLE_CLUSTERING.keys() - set(unordered)
        #: How to write each table that doesn't stand yet.
        self.missing: dict[str, Callable[[], None]] = {}

    def path(self, name: str) -> str:
        return self.locations.get(name) or os.path.join(self.root, name)

    def snapshot_path(self, name: str) -> str:
        return os.path.join(self.root, "snapshots", name)

    def state(self) -> str:
        """A digest of where the nine tables lie and when each was written."""
        self.complete(WAREHOUSE_TABLES)
        written = [list_files(self.spark, os.path.join(self.path(n), "_SUCCESS")) for n in WAREHOUSE_TABLES]
        return hashlib.sha256(repr(written).encode()).hexdigest()[:16]

    def _has_snapshot(self, name: str) -> bool:
        return path_exists(self.spark, os.path.join(self.snapshot_path(name), "_SUCCESS"))

    def snapshot(self, name: str) -> DataFrame | None:
        """A stored aggregate of the tables as they are now, or None."""
        if not self._has_snapshot(name):
            return None
        path = os.path.join(self.snapshot_path(name), f"tables={self.state()}")
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def last_snapshot(self, name: str, schema: StructType) -> DataFrame | None:
        """The aggregate stored last, even if tables were written since, or None."""
        if not self._has_snapshot(name):
            return None
        return self.spark.read.schema(schema).parquet(self.snapshot_path(name)).select(*schema.names)

    def complete(self, names: list[str]) -> None:
        """Build those of the tables that are still missing."""
        if self.missing:
            with _open_lock:
                for name in names:
                    if name in self.missing:
                        self.missing[name]()

    def table(self, name: str) -> DataFrame:
        self.complete([name])
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the written table.

        Tables with an entry in ``TABLE_CLUSTERING`` are stored in that order,
        unless they are ``unordered``.
        """
        options = {}
        if name in self.ordered:
            df, options = cluster_by(df, *TABLE_CLUSTERING[name]), CLUSTERED_WRITE_OPTIONS
        df.write.mode("overwrite").options(**options).parquet(self.path(name))
        self.missing.pop(name, None)
        return self.table(name)

    def has(self, name: str) -> bool:
        """Whether the table can be read."""
        return name in self.missing or path_exists(self.spark, os.path.join(self.path(name), "_SUCCESS"))

    # Opening ------------------------------------------------------------

    @classmethod
    def for_sources(
        cls,
        spark: SparkSession,
        source_dir: str,
        root: str | None = None,
        journal_cutoff: float = 80,
        conference_cutoff: float = 88,
    ) -> "Warehouse":
        """The warehouse built from the raw tables in ``source_dir``.

        Kept once per distinct input (file identity and cutoffs) below the
        shared checkpoint folder, where every table is built when it's first
        read.  In ``root``, when given, the whole warehouse is built at once, and
        an interrupted build is redone whole.
        """
        sources = RawSources(spark, source_dir)
        apply_recommended_conf(spark, sources.size())
        on_demand = root is None
        if on_demand:
            root = _root_for(sources, journal_cutoff, conference_cutoff)
        with _open_lock:
            cached = _opened.get(root)
            if cached is not None and cached.spark is spark:
                return cached
            wh = cls(spark, root)
            if on_demand:
                steps = build_steps(sources, wh, journal_cutoff, conference_cutoff)
                wh.missing = {name: step for name, step in steps.items() if not wh.has(name)}
            elif not wh._is_marked(_DONE_MARKER):
                build_warehouse(sources, wh, journal_cutoff, conference_cutoff)
                wh._mark(_DONE_MARKER)
            _opened[root] = wh
            return wh

    @classmethod
    def with_rejections(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """The warehouse of ``for_sources`` as it stands, with the quarantine and what that comes from."""
        whole = cls.for_sources(spark, source_dir)
        whole.complete(["rejection_logs"])
        return cls(spark, whole.root)

    def _is_marked(self, marker: str) -> bool:
        return path_exists(self.spark, os.path.join(self.root, marker, "_SUCCESS"))

    def _mark(self, marker: str) -> None:
        self.spark.createDataFrame([("complete",)], "state string").write.mode("overwrite").json(os.path.join(self.root, marker))


def _root_for(sources: RawSources, journal_cutoff: float = 80, conference_cutoff: float = 88) -> str:
    return work_dir(sources.spark, "shelfmark", f"warehouse-{sources.fingerprint()}-{journal_cutoff}-{conference_cutoff}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def build_steps(sources: RawSources, wh: Warehouse, journal_cutoff: float = 80, conference_cutoff: float = 88) -> dict[str, Callable[[], None]]:
    """How each of the nine tables and the side tables is written to ``wh``, in an order that puts what a table comes from before it."""
    table, write = wh.table, wh.write

    def written(name: str, rows: Callable[[], DataFrame]) -> tuple[str, Callable[[], None]]:
        return name, lambda: write(rows(), name)

    def authors() -> None:
        numbered, spellings = star.number_authors(table("author_spelling_keys"))
        write(numbered, "lookup_authors")
        write(spellings, "author_spellings")

    def authorships(stage: str, facts: str, name: str) -> tuple[str, Callable[[], None]]:
        # Stored before they are clustered: to find the ranges, Spark reads the rows once more.
        def pairs() -> DataFrame:
            found = star.build_author_bridge(table(stage), table(facts), table("author_spellings"))
            return write(found, f"unordered_{name}") if name in wh.ordered else found

        return written(name, pairs)

    return dict([
        written("staged_journal_articles", lambda: ingest.stage_publications(sources.journal_articles(), "journal")),
        written("staged_conference_papers", lambda: ingest.stage_publications(sources.conference_papers(), "booktitle")),
        written("conference_aliases", lambda: star.conference_aliases(table("staged_conference_papers"))),
        written("rejection_logs", lambda: ingest.rejection_log(*map(table, ("staged_journal_articles", "staged_conference_papers", "conference_aliases")))),
        written("journal_rankings_typed", lambda: matching.read_journal_rankings(sources.journal_rankings())),
        written("conference_rankings_typed", lambda: matching.read_conference_rankings(sources.conference_rankings())),
        written("lookup_field_of_research_categories", lambda: star.build_research_fields(sources.research_fields())),
        written("author_spelling_keys", lambda: star.author_spellings(table("staged_conference_papers"), table("staged_journal_articles"))),
        ("lookup_authors", authors),
        ("author_spellings", authors),
        written("journal_name_keys", lambda: star.journal_names(table("staged_journal_articles"))),
        written("journal_numbers", lambda: star.number_journals(table("journal_name_keys"))),
        written("journal_name_map", lambda: star.journal_name_map(table("journal_name_keys"), table("journal_numbers"))),
        written("journal_resolution", lambda: matching.resolve_journals(table("journal_numbers").select("journal"), table("journal_rankings_typed"), journal_cutoff)),
        written("lookup_journals", lambda: star.journal_dimension(*map(table, ("journal_numbers", "journal_resolution", "journal_rankings_typed")))),
        written("conference_numbers", lambda: star.number_conferences(table("conference_aliases"))),
        written("conference_resolution", lambda: matching.resolve_conferences(table("conference_numbers").select("conference_title"), table("conference_rankings_typed"), conference_cutoff)),
        written("conference_titles", lambda: star.conference_dimension(*map(table, ("conference_numbers", "conference_resolution", "conference_rankings_typed")))),
        written("lookup_conferences", lambda: table("conference_titles").drop("conference_title")),
        written("fact_journal_articles", lambda: star.build_journal_facts(table("staged_journal_articles"), table("journal_name_map"))),
        written("fact_conference_articles", lambda: star.build_conference_facts(*map(table, ("staged_conference_papers", "conference_aliases", "conference_numbers")))),
        authorships("staged_journal_articles", "fact_journal_articles", "bridge_journal_article_authors"),
        authorships("staged_conference_papers", "fact_conference_articles", "bridge_conference_article_authors"),
        written("match_statistics", lambda: matching.match_statistics(*map(table, ("journal_resolution", "conference_aliases", "conference_resolution", "rejection_logs")))),
    ])


def build_warehouse(sources: RawSources, wh: Warehouse, journal_cutoff: float = 80, conference_cutoff: float = 88) -> DataFrame:
    """Build the nine tables (and the side tables) into ``wh``, replacing what stands there.

    Returns the match counters (counter, value).
    """
    apply_recommended_conf(sources.spark, sources.size())
    wh.missing = build_steps(sources, wh, journal_cutoff, conference_cutoff)
    wh.complete(list(wh.missing))
    return wh.table("match_statistics")
