import os

import pytest
from pyspark.sql import functions as F

from shelfmark.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_agrees_with_the_resolution(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    review = jobs.venue_match_review(spark, source)
    wh = jobs.warehouse(spark, source)
    rows = review.collect()
    assert rows, "the tables hold similarity-resolved venues"

    # Every fuzzy match is its own best candidate (same ranking title, same score).
    resolved = (
        wh.table("journal_resolution")
        .filter(F.col("match_method") == "fuzzy")
        .join(wh.table("journal_rankings_typed").select("sourceid", "title"), "sourceid")
        .select(F.col("journal").alias("venue_name"), "title", "score")
    )
    fuzzy = review.filter((F.col("venue_type") == "journal") & (F.col("match_method") == "fuzzy"))
    paired = fuzzy.join(resolved, "venue_name")
    assert paired.count() == fuzzy.count() == resolved.count()
    assert paired.filter((F.col("best_title") != F.col("title")) | (F.abs(F.col("best_score") - F.col("score")) > 1e-9)).count() == 0

    for r in rows:
        if r["match_method"] == "none":
            assert r["best_score"] is None or r["best_score"] < r["cutoff"]
        else:
            assert r["best_score"] >= r["cutoff"]
        if r["runner_up_score"] is not None:
            assert r["best_score"] >= r["runner_up_score"] >= r["cutoff"] - 10
            assert r["score_gap"] == pytest.approx(r["best_score"] - r["runner_up_score"])
        contested = r["match_method"] == "fuzzy" and (r["runner_up_score"] or 0) >= r["cutoff"]
        assert (r["review_reason"] == "contested") == contested
