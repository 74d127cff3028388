"""Names put together, careers, title search and column profiles against brute force over small invented tables."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from shelfmark.operators import article_search, careers, profiling, quality, same_names
from shelfmark.plans import charts
from shelfmark.plans.warehouse import MemoryTables
from tests.conftest import rows
from tests.test_collaboration import corpus

NAMES = ["Ada Strøm", "ada strom", "Adá Strom", "Bo Weiß", "BO WEISS", "100% Cy", "1000 Cy", "Dov", "under_score", "underXscore"]
JOURNALS = [
    (1, "J. Tide Syst.", None), (2, "Journal of Tide Systems", "Q2"), (3, "Journal on Tidé Systems", "Q1"), (4, "The of", "Q1"), (5, "of the", None), (6, "Kelp", "Q5"),
]


def named_corpus(spark):
    tables, facts, teams, named, _ = corpus(spark, authors=len(NAMES))
    names = {a: NAMES[a - 1] if a <= len(NAMES) else "Nobody" for a in named}
    ranks = {1: "A*", 2: "A", 3: "B", 4: "C", 5: "Australasian B", 6: None, 7: "A*"}
    tables.tables["lookup_authors"] = spark.createDataFrame(list(names.items()), "author_id long, author_name string")
    tables.tables["lookup_journals"] = spark.createDataFrame(JOURNALS, "journal_id long, title string, best_quartile string")
    tables.tables["lookup_conferences"] = spark.createDataFrame([(i, f"Conference {i}", r) for i, r in ranks.items()], "conference_id long, title string, rank_value string")
    return tables, facts, teams, names, ranks


def plain(name):
    """The name without case, accents and the two letters that the tests' names write in two ways."""
    text = unicodedata.normalize("NFKD", name.lower().replace("ø", "o").replace("ß", "ss"))
    return "".join(c for c in text if not unicodedata.combining(c))


@pytest.mark.parametrize("query, found", [(None, None), ("STRÖM", {"ada strom"}), ("strøm", {"ada strom"}), ("weiß", {"bo weiss"}), ("0%c", {"100% cy", "1000 cy"}), ("r_s", {"under_score", "underxscore"}), ("zz", set())])
def test_authors_found_by_any_spelling(spark, query, found):
    tables, facts, teams, names, _ = named_corpus(spark)
    groups = defaultdict(list)
    for author, name in names.items():
        groups[plain(name)].append(author)
    expected = []
    for key, members in groups.items():
        if found is None or key in found:
            articles = [a for a, team in teams.items() if team & set(members)]
            years = [facts[a][3] for a in articles if facts[a][3]]
            expected.append((min(members), names[min(members)], sorted(names[m] for m in members), len(articles), min(years, default=None), max(years, default=None)))
    assert rows(same_names.search_author_groups(tables, query)) == sorted(expected)


def test_authors_without_a_search_are_those_that_unique_names_keep(spark):
    tables, *_, names, _ = named_corpus(spark)
    dropped = {r["dropped_id"] for r in quality.duplicate_names(tables.table("lookup_authors"), "author_id", "author_name").collect()}
    assert {r["author_id"] for r in same_names.search_author_groups(tables).collect()} == set(names) - dropped


def test_journals_under_several_names_are_counted_together(spark):
    tables, facts, teams, _, _ = named_corpus(spark)
    members = same_names.journal_members(tables)
    journals, merged = same_names.merged_journals(tables, members), same_names.merged_facts(tables, members)
    found = rows(same_names.merged_journal_totals(journals, merged, tables.bridge("journal")))
    expected = []
    for ids, quartile in (((1, 2, 3), "Q2"), ((4,), "Q1"), ((5,), None), ((6,), "Q5")):
        here = [a for a, f in facts.items() if a[0] == "journal" and f[6] in ids]
        years, titles = [facts[a][3] for a in here if facts[a][3]], [t for i, t, _ in JOURNALS if i in ids]
        authors = set().union(*[teams.get(a, set()) for a in here])
        expected.append((ids[0], titles[0], sorted(titles), quartile, len(here), min(years), max(years), len(authors)))
    assert found == expected


def test_output_by_rank(spark):
    tables, facts, teams, names, ranks = named_corpus(spark)
    quartiles = {i: q for i, _, q in JOURNALS}
    columns = ["Q1", "Q2", "Q3", "Q4", "journal", "A*", "A", "B", "C", "conference"]
    expected = []
    for author, name in names.items():
        mine = Counter()
        for article in (a for a, team in teams.items() if author in team):
            rank = (quartiles if article[0] == "journal" else ranks)[facts[article][6]]
            mine[rank if rank in columns else article[0]] += 1
        total = sum(mine.values())
        share = math.floor(100 * (mine["Q1"] + mine["A*"]) / total + 0.5) / 100 if total else None
        expected.append((author, name, *[mine[c] for c in columns], total, share))
    assert rows(careers.author_ranked_output(tables)) == sorted(expected)


def test_turnover_of_authors(spark):
    tables, facts, teams, _, _ = named_corpus(spark)
    years = defaultdict(set)
    for article, team in teams.items():
        if facts[article][3]:
            for author in team:
                years[author, article[0], facts[article][6]].add(facts[article][3])
    debut = defaultdict(lambda: 9999)
    for (author, *_), active in years.items():
        debut[author] = min(debut[author], *active)
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for (author, *venue), active in years.items():
        for year in active:
            for i, one in enumerate((True, year == min(active), year == debut[author], year < max(active))):
                counts[*venue, year][i] += one
    assert rows(careers.venue_author_turnover(tables)) == sorted((*k, *v) for k, v in counts.items())


def test_best_titles(spark):
    tables, facts, *_ = corpus(spark)
    terms = {a: re.findall(r"\w+", f[2].lower().replace("é", "e")) for a, f in facts.items()}
    mean = sum(map(len, terms.values())) / len(terms)

    def score(mine):
        total = 0
        for t in {"kelp", "tide", "again"} & set(mine):
            n, f = sum(t in other for other in terms.values()), mine.count(t)
            total += math.log(1 + (len(terms) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(mine) / mean)
        return round(total, 4)

    best = sorted((-score(t), *a) for a, t in terms.items() if {"kelp", "tide", "again"} & set(t))
    found = article_search.search_articles(tables, "KÉLP, tide; again kelp", maximum_results=90).collect()
    assert [(r["position"], -r["score"], r["venue_type"], r["article_id"]) for r in found] == [(i, *b) for i, b in enumerate(best[:90], 1)]
    assert article_search.search_articles(tables, "... !").collect() == []
    assert article_search.search_articles(tables, "unheard").collect() == []


def test_column_profiles(spark):
    values = [(1, "b"), (1, "B"), (2, "b"), (10, "a"), (None, "a"), (3, ""), (3, "  "), (4, None), (5, "🐚é")]
    tables = {"shells": spark.createDataFrame(values, "size long, name string"), "none": spark.createDataFrame([], "x string"), "null": spark.createDataFrame([(None,)], "x string")}
    assert rows(profiling.profile_columns(tables)) == [
        ("none", "x", 0, 0, 0, 0, None, None, None, 0),
        ("null", "x", 1, 1, 0, 0, None, None, None, 0),
        ("shells", "name", 9, 1, 2, 6, 0, 2, "a", 2),
        ("shells", "size", 9, 1, 0, 6, 1, 2, "1", 2),
    ]


def test_scatter_ranges_are_taken_before_log_axes_drop_points(fixture_wh):
    linear, log = charts.authors_articles_scatter(fixture_wh).collect(), charts.authors_articles_scatter(fixture_wh, y_scale="log").collect()
    assert {r["venue_type"] for r in linear} == {"journal", "conference"}
    for kind in ("journal", "conference"):
        points = [r for r in linear if r["venue_type"] == kind]
        for axis in ("x", "y", "size"):
            found = [p[axis] for p in points]
            assert all((p[f"{axis}_min"], p[f"{axis}_max"]) == (min(found), max(found)) for p in points)
    lantern = [r for r in linear if r["label"].startswith("Lantern")]
    assert [(r["y"], r["y_min"]) for r in lantern] == [(0.0, 0.0)]
    assert sorted(map(tuple, log)) == sorted(tuple(r) for r in linear if r["y"] > 0)
    with pytest.raises(ValueError):
        charts.authors_articles_scatter(fixture_wh, "root")


def test_audit_counts_planted_faults(spark, fixture_wh):
    names = quality.NINE_TABLES
    planted = MemoryTables({n: fixture_wh.table(n) for n in names})
    planted.tables["lookup_journals"] = planted.tables["lookup_journals"].filter("journal_id > 1")
    removed = spark.createDataFrame([("lookup_journals", 1), ("lookup_authors", 0), ("bridge_journal_article_authors", 7)], "table_name string, removed_rows long")
    found = {(r["section"], r["item"]): (r["value"], r["percent"]) for r in quality.audit_report(planted, removed).collect()}
    facts, journals = fixture_wh.table("fact_journal_articles"), planted.table("lookup_journals")
    assert found["integrity", "journal_facts_without_venue"] == (facts.filter("journal_id = 1").count(), None)
    assert found["row_counts", "lookup_journals"] == found["corpus_span", "total_journals"] == (journals.count(), None)
    assert found["cleanup", "dropped_journals"] == (1, None) and found["cleanup", "removed_journal_authorships"] == (7, None)
    matched = journals.filter("best_quartile IS NOT NULL").count()
    assert found["match_rates", "journals"] == (matched, pytest.approx(100 * matched / journals.count(), abs=0.051))
    assert found["corpus_span", "earliest_year"] == (2018, None)
    assert Counter(s for s, _ in found) == {"row_counts": 9, "cleanup": 3, "match_rates": 2, "rejections": fixture_wh.table("rejection_logs").select("reason").distinct().count(), "integrity": 10, "corpus_span": 8, "cardinalities": 4}
