import os

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import aggregates as agg
from shelfmark.operators import quality
from shelfmark.operators.timeseries import bucket_years, partial_last_years, trim_partial_last_year
from shelfmark.plans import charts, refresh
from shelfmark.plans import queries as q
from shelfmark.plans.warehouse import Warehouse
from shelfmark.sources import exchange
from tests.conftest import rows


def test_trim_partial_last_year(spark):
    df = spark.createDataFrame(
        [("a", 2000, 10), ("a", 2001, 4), ("b", 2000, 10), ("b", 2001, 5), ("c", 2005, 1),
         ("d", 1999, 0), ("d", 2003, 0), ("e", 2000, None), ("e", 2002, 3)],
        "g string, year int, n long",
    )
    kept = rows(trim_partial_last_year(df, "n", ["g"]), "g", "year")
    assert ("a", 2001) not in kept and ("b", 2001) in kept and ("c", 2005) in kept
    assert ("d", 2003) in kept and ("e", 2002) in kept
    assert rows(partial_last_years(df, "n", ["g"])) == [("a", 2001, 4, 10)]


def test_bucket_years(spark):
    df = spark.createDataFrame([("a", 1999, 1), ("a", 2001, 2), ("a", 2004, 3), ("a", 2005, 4)], "g string, year int, n long")
    assert rows(bucket_years(df, ["g"], "decade", ["n"])) == [("a", 1990, 1), ("a", 2000, 9)]
    assert rows(bucket_years(df, ["g"], "five_year", ["n"])) == [("a", 1995, 1), ("a", 2000, 5), ("a", 2005, 4)]
    with pytest.raises(ValueError):
        bucket_years(df, ["g"], "century", ["n"])


def test_article_detail_sorted_authors(fixture_wh):
    detail = q.journal_article_detail(fixture_wh, 1, 1).first()
    assert [a["author_name"] for a in detail["authors"]] == ["Oriel Fenwick", "Piet Marsh", "Tamsin Rook"]
    assert q.journal_article_detail(fixture_wh, 2, 1).count() == 0
    lone = q.journal_article_detail(fixture_wh, 3, 5).first()
    assert lone["authors"] == [] and lone["venue_title"] == "Lantern Makers Quarterly Notes"


def test_year_summary(fixture_wh):
    summary = {r["year"]: r for r in agg.year_summary(fixture_wh).collect()}
    assert sorted(summary) == [2018, 2019, 2020, 2021]
    assert summary[2020]["journal_articles"] == 2 and summary[2020]["conference_articles"] == 2
    assert summary[2020]["distinct_journals"] == 1 and summary[2020]["distinct_conferences"] == 2
    totals = agg.corpus_totals(fixture_wh).first()
    assert (totals["earliest_year"], totals["latest_year"]) == (2018, 2021)
    assert totals["total_articles"] == 11


def test_export_load_round_trip(spark, fixture_wh, tmp_path):
    out = str(tmp_path / "export")
    exported = dict(rows(exchange.export_tables(fixture_wh, out)))
    target = Warehouse(spark, str(tmp_path / "loaded"))
    loaded = dict(rows(exchange.load_warehouse(spark, out, target)))
    assert exported == loaded
    for name in ("lookup_journals", "fact_journal_articles", "rejection_logs"):
        cols = fixture_wh.table(name).columns
        assert rows(target.table(name), *cols) == rows(fixture_wh.table(name), *cols)
    ids = [r[0] for r in target.table("rejection_logs").select("rejection_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert target.table("rejection_logs").select("ingested_at").distinct().count() == 1


def test_snapshots_equal_their_views(spark, fixture_source, tmp_path):
    wh = Warehouse.for_sources(spark, fixture_source, root=str(tmp_path / "wh"))
    counts = dict(rows(refresh.materialize_snapshots(wh)))
    assert set(counts) == set(refresh.SNAPSHOTS)
    for name, compute in refresh.SNAPSHOTS.items():
        assert rows(wh.snapshot(name)) == rows(compute(wh))
    assert rows(q.year_series(wh)) == rows(q.year_series(_NoSnapshots(wh)))


class _NoSnapshots:
    def __init__(self, wh):
        self._wh = wh

    def __getattr__(self, name):
        if name == "snapshot":
            raise AttributeError(name)
        return getattr(self._wh, name)


def test_refresh_is_repeatable(spark, fixture_source, tmp_path):
    root = str(tmp_path / "refresh")
    final, counts, checks = refresh.refresh_warehouse(spark, fixture_source, root)
    first = rows(counts)
    assert {r["violations"] for r in checks.collect()} == {0}
    _, counts_again, _ = refresh.refresh_warehouse(spark, fixture_source, root)
    assert rows(counts_again) == first
    assert quality.enforce_unique_keys(final).count() == 0


def test_duplicate_names_under_collation(spark):
    authors = spark.createDataFrame([(1, "Groß"), (2, "gross"), (3, "Søren"), (4, "soren"), (5, "Ann")], "author_id long, author_name string")
    got = rows(quality.duplicate_names(authors, "author_id", "author_name"))
    assert got == [(2, 1), (4, 3)]


def test_charts(fixture_wh):
    comp = rows(charts.publication_composition(fixture_wh), "year", "band", "lower", "upper")
    assert (2020, "conference", 2, 4) in comp
    growth = rows(charts.cumulative_growth(fixture_wh))
    assert growth[-1][-1] == sum(r["total_articles"] for r in q.year_series(fixture_wh).collect())
    grid = charts.research_field_heatmap(fixture_wh).collect()
    assert len({(r["primary_for"], r["year"]) for r in grid}) == len(grid)
    options = rows(q.filter_options(fixture_wh).filter(F.col("facet") == "rank"), "position", "value")
    assert options == [(1, "A*"), (2, "A")]


def test_dimension_cardinalities_count_distinct_non_null(spark):
    # Repeated values, NULLs and case variants (text compares exactly).
    journals = spark.createDataFrame(
        [("Area A", "Pub"), ("Area A", "pub"), (None, "Pub"), ("Area B", None)],
        "best_subject_area string, publisher string",
    )
    conferences = spark.createDataFrame([("46", "A"), ("46", None), (None, "B"), ("4605", "A")], "primary_for string, rank_value string")
    tables = type("Tables", (), {"table": lambda self, n: {"lookup_journals": journals, "lookup_conferences": conferences}[n]})()
    got = dict(rows(quality.dimension_cardinalities(tables)))
    assert got == {"subject_areas": 2, "publishers": 2, "for_codes": 2, "ranks": 2}
