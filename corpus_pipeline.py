"""The corpus pipeline: from raw documents to a training mix.

Each stage takes (spark, docs, source_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  Every stage
returns the columns of ``docs``, whatever they are; columns that the operators
don't need are passed on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm import decontamination, exact_dedup, language, mixing, near_duplicates
from shelfmark.llm.tables import semi_join, written


#: Documents whose best language is less likely than this are in none.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents show.

    Without any labelled document nothing can be judged, and all stay.
    """
    model = language.train(docs.filter(~language.held_out()))
    if not model.languages:
        return docs
    rejected = language.identify(docs, model).filter(f"lang_pred = '{language.UNDETERMINED}' OR score < {LEAST_LANGUAGE_SCORE}")
    return semi_join(docs, written(rejected.select("doc_id"), "no-language"), "doc_id", "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    dropped = exact_dedup.exact_copies(spark, docs).filter("not kept").select("doc_id")
    return semi_join(docs, written(dropped, "exact-copies"), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    dropped = near_duplicates.near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return semi_join(docs, written(dropped, "near-copies"), "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(os.path.join(source_dir, "benchmark.parquet"))
    leaks = decontamination.find_leaks(docs, benchmark).select("doc_id").distinct()
    return semi_join(docs, written(leaks, "leaks"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or sample the documents so that each source gets its share of words."""
    return mixing.repeat_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source_dir``."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
