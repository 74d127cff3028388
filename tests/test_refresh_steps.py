"""Written results, reports and text files of the refresh, with expected values worked out by hand.

All names and numbers are made up for the tests.
"""

import os

import pytest

from shelfmark.operators.keys import cluster_by
from shelfmark.operators.timeseries import heatmap_grid
from shelfmark.plans import jobs, refresh, warehouse
from shelfmark.plans.warehouse import MemoryTables, Warehouse
from shelfmark.schemas import TABLE_CLUSTERING, WAREHOUSE_SCHEMAS
from shelfmark.sources import exchange, raw
from tests.conftest import rows


def _table(spark, name, *values):
    """A warehouse table from leading column values; the other columns are NULL."""
    schema = WAREHOUSE_SCHEMAS[name]
    return spark.createDataFrame([v + (None,) * (len(schema) - len(v)) for v in values], schema)


@pytest.fixture(scope="module")
def faulty(spark):
    """Tables with repeated names (ids 2 and 5) and one fault or more of every kind."""
    fact = lambda article, title, venue: (article, "key", title, 2020, None, None, venue)
    return MemoryTables({
        "lookup_authors": _table(spark, "lookup_authors", (1, "Åse Holm"), (2, "ase holm"), (3, "Bo Lind")),
        "lookup_journals": _table(spark, "lookup_journals", (4, "Reed Notes"), (5, "REED NOTES"), (6, None)),
        "lookup_conferences": _table(spark, "lookup_conferences", (7, "Dune Days")),
        "fact_journal_articles": _table(spark, "fact_journal_articles", fact(1, "Reeds", 4), fact(2, None, 99), fact(3, None, 4)),
        "fact_conference_articles": _table(spark, "fact_conference_articles", fact(1, "Dunes", 7)),
        "bridge_journal_article_authors": _table(spark, "bridge_journal_article_authors", (1, 1), (1, 2), (2, 3), (8, 3), (1, 77)),
        "bridge_conference_article_authors": _table(spark, "bridge_conference_article_authors", (1, 2), (1, 3)),
    })


def test_repeated_names_and_their_authorships_are_removed(spark, faulty, tmp_path):
    out = Warehouse(spark, str(tmp_path))
    assert rows(refresh.enforce_unique_names(faulty, out)) == [("authors", 2, 1), ("journals", 5, 4)]
    assert rows(out.table("lookup_authors")) == [(1, "Åse Holm"), (3, "Bo Lind")]
    assert {r["journal_id"] for r in out.table("lookup_journals").collect()} == {4, 6}

    remaining = refresh.purge_orphan_authorships(faulty, out)
    assert rows(remaining) == [("conference", 1, 3), ("journal", 1, 1), ("journal", 2, 3), ("journal", 8, 3)]
    assert rows(out.table("bridge_conference_article_authors")) == [(1, 3)]

    refresh.report_removed_rows(faulty, out, refresh.DIMENSIONS + refresh.BRIDGES)
    assert rows(out.table("removed_rows")) == [
        ("bridge_conference_article_authors", 1),
        ("bridge_journal_article_authors", 2),
        ("lookup_authors", 1),
        ("lookup_conferences", 0),
        ("lookup_journals", 1),
    ]


def test_a_refresh_sorts_each_table_once(spark, fixture_source, tmp_path, monkeypatch):
    sorted_by = []
    monkeypatch.setattr(warehouse, "cluster_by", lambda df, *keys: sorted_by.append(keys) or cluster_by(df, *keys))
    final, counts, _checks = refresh.refresh_warehouse(spark, fixture_source, str(tmp_path))
    assert sorted(sorted_by) == sorted(TABLE_CLUSTERING.values())
    assert dict(rows(counts)) == {name: final.table(name).count() for name in warehouse.WAREHOUSE_TABLES}


def test_audit_counts_stores_and_logs_violations(spark, faulty, tmp_path, caplog):
    wh = Warehouse(spark, str(tmp_path))
    for name, df in faulty.tables.items():
        wh.write(df, name)
    refresh.audit(wh)
    assert dict(rows(wh.table("integrity_checks"))) == {
        "journal_facts_without_venue": 1,
        "journal_bridge_without_article": 1,
        "journal_bridge_without_author": 1,
        "journal_articles_null_title": 2,
        "journal_venues_null_title": 1,
        "conference_facts_without_venue": 0,
        "conference_bridge_without_article": 0,
        "conference_bridge_without_author": 0,
        "conference_articles_null_title": 0,
        "conference_venues_null_title": 0,
    }
    assert "journal_articles_null_title: 2 violations" in caplog.text
    assert "conference" not in caplog.text


def test_cleaned_and_rejected_records_are_written(spark, fixture_source):
    valid = jobs.ingest_journal_articles(spark, fixture_source)
    assert [r[0] for r in rows(valid, "record_no")] == [1, 2, 3, 4, 6, 7]
    folder = os.path.dirname(os.path.dirname(valid.inputFiles()[0]))
    rejected = spark.read.parquet(os.path.join(folder, "rejection_logs"))
    assert rows(rejected, "record_no", "reason") == [(5, "missing_journal"), (8, "missing_title")]
    assert jobs.build_research_fields(spark, fixture_source).inputFiles()


def test_text_tables_keep_every_value(spark, tmp_path):
    values = [("1", "\\N", None), ("2", "", "\\\\N"), ("3", 'a "b", c', "line\nbreak"), ("4", "x\\N", "\\n"), ("5", "\\N\n", "\\")]
    name = "lookup_field_of_research_categories"
    exchange.write_text_table(_table(spark, name, *values), str(tmp_path / "t"))
    assert sorted(map(tuple, exchange.read_text_table(spark, str(tmp_path / "t"), name).collect())) == values


def test_delimited_text_reads_like_parquet(spark, tmp_path):
    records = [(f"k{i}", "Ann Reed|Bo Lind", "Reed; Notes" if i % 3 else None, f'On "reeds", part {i}', "2020", None, f"u{i}") for i in range(90)]
    columns = [c.format(venue="journal") for c in raw.PUBLICATION_COLUMNS]
    spark.createDataFrame(records, ", ".join(f"{c} string" for c in columns)).coalesce(1).write.parquet(str(tmp_path / "p"))
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    folder = tmp_path / "text"
    folder.mkdir()
    for name, part in (("a.csv", records[:70]), ("b.csv", records[70:])):
        lines = [";".join(columns)] + [";".join(map(quoted, r)) for r in part]
        (folder / name).write_text("\n".join(lines) + "\n")

    limit = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "900")  # many blocks per file
    try:
        text = raw.read_publications(spark, str(folder), "journal", fmt="csv")
        got = sorted(map(tuple, text.select("record_no", *columns).collect()))
    finally:
        spark.conf.set(limit, before)
    assert got == [(i + 1, *r) for i, r in enumerate(records)]
    parquet = raw.read_publications(spark, str(tmp_path / "p"), "journal")
    assert got == sorted(map(tuple, parquet.select("record_no", *columns).collect()))


def test_heatmap_fills_every_year_of_long_series(spark):
    cells = spark.createDataFrame([("reeds", y, 1) for y in range(1700, 2000)] + [("dunes", 1800, 7)], "area string, year int, n long")
    grid = {(r["area"], r["year"]): (r["value"], r["max_value"]) for r in heatmap_grid(cells, "area", "n").collect()}
    assert len(grid) == 600
    assert grid["dunes", 1800] == (7, 7) and grid["dunes", 1999] == (0, 7) and grid["reeds", 1700] == (1, 7)
    assert heatmap_grid(cells.limit(0), "area", "n").count() == 0
