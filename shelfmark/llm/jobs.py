"""One function per corpus job: each takes (spark, source_dir) and reads whole tables below source_dir."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import (
    decontamination,
    exact_dedup,
    fill_in_middle,
    host_trust,
    language,
    lexical_search,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    token_counts,
    vector_search,
)

#: URL rules by host and path: what is allowed or blocked without a look at links.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
VOCABULARY = "byte_bpe_50k.json"
#: How much nearer than proven a group of vectors must be to be searched; 1 misses nothing, 2 found 99.9% of the nearest.
NEAREST_FACTOR = 2.0


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 1, 2, 3, repeating, for at most three epochs."""
    return mixing.mix(_table(spark, source_dir, "documents"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.main_text(_table(spark, source_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in the documents, with its license."""
    return licenses.find_licenses(_table(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.summarise(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    return language.identify_held_out(_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, by rules and by the trust in its host."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return host_trust.judge(_table(spark, source_dir, "pages"), rules)


def document_tokens(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document; the vocabulary is looked for in TOKENIZER_DIR unless given."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), vocabulary)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with the place and similarity of the passage."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of all that have its text."""
    return exact_dedup.exact_copies(spark, _table(spark, source_dir, "documents"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    return lexical_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    queries = vectors.filter("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), "vector")
    return vector_search.nearest(vectors, queries, factor=NEAREST_FACTOR)


def fill_in_middle_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is rearranged around its middle, with digests of the result and of the text rebuilt from it."""
    out = fill_in_middle.rearrange(_table(spark, source_dir, "documents"))
    return out.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
