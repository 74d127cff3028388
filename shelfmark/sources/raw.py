"""Readers of the five raw inputs.

Publication dumps and ranking lists arrive as text; every column is read as a
string (Parquet here, or delimited text with the same columns) and parsed
later by the operators.  Each reader adds ``record_no``, the 1-based position
in table order, which every "first in table order" rule of the build uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfmark.operators.keys import with_file_order
from shelfmark.session import list_files
from shelfmark.sources.delimited import read_delimited

PUBLICATION_COLUMNS = ["id", "author", "{venue}", "title", "year", "pages", "url"]

JOURNAL_RANKING_COLUMNS = [
    "sourceid", "title", "publisher", "country", "best_quartile", "best_subject_area",
    "sjr_index", "citescore", "h_index", "total_docs", "total_docs_3y", "total_refs",
    "total_cites_3y", "citable_docs_3y", "cites_per_doc_2y", "refs_per_doc",
]

CONFERENCE_RANKING_COLUMNS = [
    "entry_id", "title", "acronym", "source", "rank", "listing_url", "primary_for",
]

RAW_TABLES = [
    "journal_articles", "conference_papers", "journal_rankings",
    "conference_rankings", "research_fields",
]


def _string_schema(columns: list[str], longs: tuple[str, ...] = ()) -> StructType:
    return StructType(
        [StructField(c, LongType() if c in longs else StringType()) for c in columns]
    )


def read_table(
    spark: SparkSession,
    path: str,
    columns: list[str],
    longs: tuple[str, ...] = (),
    fmt: str = "parquet",
    sep: str = ";",
    sample_rows: int | None = None,
) -> DataFrame:
    """Read one raw table with its declared schema and add ``record_no``.

    ``fmt`` is ``'parquet'`` or ``'csv'`` (see ``read_delimited``; numbers that
    can't be read are NULL).  ``sample_rows`` keeps only the
    first N rows in table order.
    """
    if fmt == "parquet":
        df = with_file_order(spark.read.schema(_string_schema(columns, longs)).parquet(path).select(*columns))
    elif fmt == "csv":
        df = read_delimited(spark, path, columns, sep).withColumns({c: F.col(c).try_cast("long") for c in longs})
    else:
        raise ValueError(f"unknown format {fmt!r}")
    if sample_rows is not None:
        if sample_rows < 0:
            raise ValueError("sample_rows must be >= 0")
        df = df.filter(F.col("record_no") <= sample_rows)
    return df


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_publications(
    spark: SparkSession, path: str, venue_column: str, sample_rows: int | None = None, **kw
) -> DataFrame:
    """A publication dump: id, author, venue, title, year, pages, url."""
    columns = [c.format(venue=venue_column) for c in PUBLICATION_COLUMNS]
    return read_table(spark, path, columns, sample_rows=sample_rows, **kw)


def read_journal_ranking_rows(spark: SparkSession, path: str, **kw) -> DataFrame:
    """The journal ranking list as given (metrics still text)."""
    return read_table(spark, path, JOURNAL_RANKING_COLUMNS, longs=("sourceid",), **kw)


def read_conference_ranking_rows(spark: SparkSession, path: str, **kw) -> DataFrame:
    """The conference ranking list as given."""
    return read_table(spark, path, CONFERENCE_RANKING_COLUMNS, longs=("entry_id",), **kw)


def read_research_field_rows(spark: SparkSession, path: str, **kw) -> DataFrame:
    """The field-of-research code sheet: code, description."""
    return read_table(spark, path, ["code", "description"], **kw)


class RawSources:
    """The five raw inputs of one build, read lazily from a folder."""

    def __init__(self, spark: SparkSession, source_dir: str, sample_rows: int | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.sample_rows = sample_rows

    def journal_articles(self) -> DataFrame:
        return read_publications(
            self.spark, table_path(self.source_dir, "journal_articles"), "journal", self.sample_rows
        )

    def conference_papers(self) -> DataFrame:
        return read_publications(
            self.spark, table_path(self.source_dir, "conference_papers"), "booktitle", self.sample_rows
        )

    def journal_rankings(self) -> DataFrame:
        return read_journal_ranking_rows(self.spark, table_path(self.source_dir, "journal_rankings"))

    def conference_rankings(self) -> DataFrame:
        return read_conference_ranking_rows(
            self.spark, table_path(self.source_dir, "conference_rankings")
        )

    def research_fields(self) -> DataFrame:
        return read_research_field_rows(self.spark, table_path(self.source_dir, "research_fields"))

    def size(self) -> int:
        """Bytes of all input files."""
        return sum(size for name in RAW_TABLES for _, size, _ in list_files(self.spark, table_path(self.source_dir, name)))

    def fingerprint(self) -> str:
        """Identity of the inputs: every file's path, size and modification
        time, read through Hadoop so that any cluster file system works."""
        import hashlib

        h = hashlib.sha256()
        h.update(str(self.sample_rows).encode())
        for name in RAW_TABLES:
            p = table_path(self.source_dir, name)
            h.update(p.encode())
            for path, size, mtime in list_files(self.spark, p):
                h.update(f"{path}:{size}:{mtime}".encode())
        return h.hexdigest()[:16]
