from pyspark.sql import functions as F

from shelfmark.operators import aggregates as agg
from shelfmark.plans import refresh
from shelfmark.plans.warehouse import WAREHOUSE_TABLES, Warehouse


def _status(wh):
    return {r["snapshot_name"]: r for r in refresh.snapshot_freshness(wh).collect()}


def test_absent_then_fresh_then_stale(spark, fixture_wh, tmp_path):
    # A warehouse over the fixture's tables with its own snapshot folder.
    wh = Warehouse(spark, str(tmp_path / "wh"), locations={n: fixture_wh.path(n) for n in WAREHOUSE_TABLES})

    before = _status(wh)
    assert set(before) == set(refresh.SNAPSHOTS)
    assert {r["status"] for r in before.values()} == {"absent"}
    assert before["year_summary"]["current_rows"] > 1

    refresh.materialize_snapshots(wh).collect()
    fresh = _status(wh)
    assert {r["status"] for r in fresh.values()} == {"fresh"}
    assert all(r["stored_rows"] == r["current_rows"] and r["stale_rows"] == r["missing_rows"] == 0 for r in fresh.values())

    # Store a year summary with the earliest year left out and one count altered.
    current = agg.year_summary(wh)
    first_year = current.agg(F.min("year")).first()[0]
    last_year = current.agg(F.max("year")).first()[0]
    altered = current.filter(F.col("year") != first_year).withColumn(
        "total_authors",
        F.when(F.col("year") == last_year, F.col("total_authors") + 1).otherwise(F.col("total_authors")),
    )
    altered.write.mode("overwrite").parquet(wh.snapshot_path("year_summary"))
    stale = _status(wh)["year_summary"]
    assert stale["status"] == "stale"
    assert stale["stored_rows"] == stale["current_rows"] - 1
    assert (stale["stale_rows"], stale["missing_rows"]) == (1, 2)
    assert _status(wh)["author_profiles"]["status"] == "fresh"


def test_a_snapshot_of_older_tables_is_not_read(spark, fixture_wh, tmp_path):
    own = "fact_journal_articles"
    wh = Warehouse(spark, str(tmp_path / "wh"), locations={n: fixture_wh.path(n) for n in WAREHOUSE_TABLES if n != own})
    wh.write(fixture_wh.table(own), own)
    assert wh.snapshot("year_summary") is None
    refresh.materialize_snapshots(wh).collect()
    assert wh.snapshot("year_summary").count() == agg.year_summary(wh).count()
    wh.write(fixture_wh.table(own).filter("year = 2019"), own)
    assert wh.snapshot("year_summary") is None
    assert _status(wh)["year_summary"]["status"] == "stale"
    # Without any article the aggregates are empty, and stored as such.
    for kind in ("journal", "conference"):
        wh.locations.pop(f"fact_{kind}_articles", None)
        wh.write(fixture_wh.table(f"fact_{kind}_articles").limit(0), f"fact_{kind}_articles")
    counts = {r["snapshot_name"]: r["row_count"] for r in refresh.materialize_snapshots(wh).collect()}
    assert counts["year_summary"] == 0 and _status(wh)["year_summary"]["status"] == "fresh"
