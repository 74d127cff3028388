import os

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import quality
from shelfmark.plans.warehouse import Warehouse
from shelfmark.session import list_files
from tests.conftest import rows
from tests.fixture import ARTICLES, PAPERS


@pytest.fixture(scope="module")
def source(fixture_source):
    return fixture_source


@pytest.fixture(scope="module")
def wh(fixture_wh):
    return fixture_wh


def test_journal_resolution(wh):
    got = {r["journal"]: (r["sourceid"], r["match_method"], r["score"]) for r in wh.table("journal_resolution").collect()}
    assert got["Appl. Syst."] == (7001, "exact", None)
    assert got["J. Tidal Data Eng."] == (7002, "fuzzy", 100.0)
    method, score = got["Lantern Makers Quarterly Notes"][1:]
    # The 24 shared letters and spaces against the name: 2 * 24 / (24 + 30).
    assert method == "fuzzy" and round(score, 1) == 88.9
    assert len(got) == 3


def test_journal_dimension(wh):
    dims = {r["title"]: r for r in wh.table("lookup_journals").collect()}
    assert set(dims) == {"Appl. Syst.", "J. Tidal Data Eng.", "Lantern Makers Quarterly Notes"}
    info = dims["Appl. Syst."]
    assert info["journal_id"] == 1 and info["publisher"] == "Heron Press" and info["sjr_index"] is None
    assert info["citation_score"] == 3.6 and info["h_index"] == 58
    assert dims["J. Tidal Data Eng."]["citation_score"] is None


def test_conferences(wh):
    aliases = dict(rows(wh.table("conference_aliases"), "booktitle", "conference_title"))
    assert aliases == {
        "KQRS": "KQRS", "KQRS (best of volume)": "KQRS", "LMUV": "LMUV", "PTWX": "PTWX", "Glasshouse Workshop": "Glasshouse",
    }
    confs = {r["title"]: r for r in wh.table("lookup_conferences").collect()}
    assert [confs[t]["conference_id"] for t in ("KQRS", "LMUV", "PTWX", "Glasshouse")] == [1, 2, 3, 4]
    assert confs["LMUV"]["acronym"] == "lmuv" and confs["LMUV"]["rank_value"] == "A*"
    assert confs["Glasshouse"]["rank_value"] is None


def test_facts_and_quarantine(wh):
    jf = wh.table("fact_journal_articles")
    cf = wh.table("fact_conference_articles")
    rej = wh.table("rejection_logs")
    assert jf.count() + rej.filter(F.col("source_file") == "journal_articles").count() == len(ARTICLES)
    assert cf.count() + rej.filter(F.col("source_file") == "conference_papers").count() == len(PAPERS)
    reasons = rows(rej, "source_file", "record_no", "reason")
    assert reasons == [
        ("conference_papers", 6, "missing_booktitle"),
        ("conference_papers", 7, "empty_canonical_booktitle"),
        ("journal_articles", 5, "missing_journal"),
        ("journal_articles", 8, "missing_title"),
    ]
    facts = {r["article_id"]: r for r in jf.collect()}
    assert sorted(facts) == list(range(1, 7))
    assert facts[2]["title"] == "Moon tables" and facts[2]["year"] == 2020 and facts[4]["year"] is None


def test_authors_and_bridges(wh):
    authors = rows(wh.table("lookup_authors"), "author_id", "author_name")
    names = [n for _, n in authors]
    assert names == sorted(names) and [i for i, _ in authors] == list(range(1, len(names) + 1))
    assert "Oriel Fenwick" in names and "Óriel Fenwick" not in names
    assert "Lena Foss" in names and "Keir Wold" in names
    by_name = {n: i for i, n in authors}
    jb = rows(wh.table("bridge_journal_article_authors"))
    # Articles 1 and 6 share a source id, so both carry every author of both raw rows.
    shared = {by_name["Oriel Fenwick"], by_name["Tamsin Rook"], by_name["Piet Marsh"]}
    assert {a for art, a in jb if art == 1} == shared
    assert {a for art, a in jb if art == 6} == shared
    assert not [a for art, a in jb if art == 5]
    assert len(jb) == len(set(jb))


def test_audit_is_clean(wh):
    assert {r["violations"] for r in quality.integrity_checks(wh).collect()} == {0}
    fields = rows(wh.table("lookup_field_of_research_categories"))
    assert fields == [
        ("0806", "Lock keeping", None),
        ("46", "Harbour and river computing", None),
        ("4605", "Tide tables", None),
        ("460501", "Tide gauges", "4605"),
    ]


def test_rebuild_is_identical(spark, source, wh, tmp_path):
    again = Warehouse.for_sources(spark, source, root=str(tmp_path))
    for name in ("lookup_authors", "lookup_journals", "fact_journal_articles", "bridge_conference_article_authors"):
        assert rows(again.table(name)) == rows(wh.table(name))


def test_the_quarantine_is_built_alone_and_kept_by_the_whole_build(spark, tmp_path):
    from tests.fixture import write_fixture

    source = write_fixture(spark, str(tmp_path / "raw"))
    part = Warehouse.with_rejections(spark, source)
    rejected = sorted(map(tuple, part.table("rejection_logs").collect()), key=repr)
    written = list_files(spark, part.path("rejection_logs"))
    assert rejected and not part.has("lookup_authors") and not part.has("journal_resolution")
    whole = Warehouse.for_sources(spark, source)
    assert whole.root == part.root and whole.has("lookup_authors")
    assert list_files(spark, whole.path("rejection_logs")) == written
    assert sorted(map(tuple, Warehouse.with_rejections(spark, source).table("rejection_logs").collect()), key=repr) == rejected


def test_authorships_are_stored_before_they_are_clustered(wh):
    for name in ("bridge_journal_article_authors", "bridge_conference_article_authors"):
        assert rows(wh.table(f"unordered_{name}")) == rows(wh.table(name)) != []


def test_a_query_builds_only_the_tables_it_reads(spark, tmp_path):
    from shelfmark.operators import aggregates
    from tests.fixture import write_fixture

    wh = Warehouse.for_sources(spark, write_fixture(spark, str(tmp_path / "raw")))
    assert aggregates.conference_yearly_statistics(wh).count() == 4
    stands = lambda name: bool(list_files(spark, wh.path(name)))
    assert stands("bridge_conference_article_authors")
    assert not any(map(stands, ("journal_resolution", "conference_resolution", "fact_journal_articles", "bridge_journal_article_authors")))
    assert wh.table("lookup_journals").count() == 3 and stands("journal_resolution")
