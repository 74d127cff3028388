import os

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import quality
from shelfmark.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def odd(spark, data_root, tmp_path_factory):
    return Warehouse.for_sources(spark, os.path.join(data_root, "odd"), root=str(tmp_path_factory.mktemp("odd")))


def test_every_input_row_is_a_fact_or_rejected(spark, data_root, odd):
    src = os.path.join(data_root, "odd")
    rej = odd.table("rejection_logs")
    for table, fact in (("journal_articles", "fact_journal_articles"), ("conference_papers", "fact_conference_articles")):
        n_in = spark.read.parquet(os.path.join(src, f"{table}.parquet")).count()
        n_rej = rej.filter(F.col("source_file") == table).count()
        assert odd.table(fact).count() + n_rej == n_in


def test_keys_are_dense_and_unique(odd):
    for table, key in (("lookup_authors", "author_id"), ("lookup_journals", "journal_id"),
                       ("lookup_conferences", "conference_id"), ("fact_journal_articles", "article_id"),
                       ("fact_conference_articles", "article_id")):
        df = odd.table(table)
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("d"), F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        assert stats["n"] == stats["d"] == stats["hi"] and stats["lo"] == 1, table


def test_audit_and_bridges(odd):
    assert {r["violations"] for r in quality.integrity_checks(odd).collect()} == {0}
    for vt in ("journal", "conference"):
        bridge = odd.bridge(vt)
        assert bridge.count() == bridge.distinct().count()
    counters = {r["counter"]: r["value"] for r in odd.table("match_statistics").collect()}
    assert counters["journals_total"] == sum(counters[f"journals_{m}"] for m in ("exact", "acronym", "fuzzy", "unmatched"))
    assert counters["conferences_canonical"] == sum(
        counters[f"conferences_{m}"] for m in ("acronym", "fuzzy", "unmatched")
    )
    assert counters["rejections"] == odd.table("rejection_logs").count()
