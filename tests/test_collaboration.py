"""Collaboration between authors against brute force over small invented tables."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelfmark.operators import collaboration
from shelfmark.plans.warehouse import MemoryTables
from tests.conftest import rows

FACT = "article_id long, source_id string, title string, year int, pages string, url string, {}_id long"
TITLES = ["Kelp, again", "KELP again!", "Kélp  again", "Tides", "...", "A tide of tides", "ß and straße"]


def corpus(spark, seed=3, authors=40, articles=120, large=0):
    """Random articles of both types; ``large`` authors share one more article."""
    draw = random.Random(seed)
    facts, links = {"journal": [], "conference": []}, {"journal": [], "conference": []}
    for kind in facts:
        for i in range(1, articles + 1):
            facts[kind].append((i, f"s{i}", draw.choice(TITLES), draw.choice([None, 1999, 2001, 2011, 2012]), draw.choice([None, "", "1-2"]), None, draw.randrange(1, 7)))
            links[kind] += [(i, a) for a in draw.sample(range(1, authors + 1), draw.choice([0, 1, 1, 2, 3]))]
    if large:
        facts["journal"].append((articles + 1, "large", "All of us", 2005, None, None, 1))
        links["journal"] += [(articles + 1, a) for a in range(100, 100 + large)]
    named = sorted({a for pairs in links.values() for _, a in pairs} | {999_999})
    tables = {f"fact_{k}_articles": spark.createDataFrame(v, FACT.format(k)) for k, v in facts.items()}
    tables |= {f"bridge_{k}_article_authors": spark.createDataFrame(v, "article_id long, author_id long") for k, v in links.items()}
    tables["lookup_authors"] = spark.createDataFrame([(a, f"Author {a}") for a in named], "author_id long, author_name string")
    conferences = [(1, "One", "46"), (2, "Two", "46"), (3, "Three", "08"), (4, "Four", None), (5, "Five", " "), (6, "Six", "99"), (7, "Seven", "46")]
    tables["lookup_conferences"] = spark.createDataFrame([(i, t, "X", "A", f) for i, t, f in conferences], "conference_id long, title string, acronym string, rank_value string, primary_for string")
    tables["lookup_field_of_research_categories"] = spark.createDataFrame([("46", "Harbours", None), ("08", "Locks", None)], "code string, description string, parent_code string")
    teams = defaultdict(set)
    for kind, pairs in links.items():
        for article, author in pairs:
            teams[kind, article].add(author)
    return MemoryTables(tables), {(k, f[0]): f for k, v in facts.items() for f in v}, teams, named, conferences


def test_network_equals_counting_pairs_and_spreads_large_articles(spark):
    tables, facts, teams, _, _ = corpus(spark, large=1500)
    years = defaultdict(list)
    for article, team in teams.items():
        for pair in combinations(sorted(team), 2):
            years[pair].append(facts[article][3])
    expected = sorted((*pair, len(found), min(filter(None, found), default=None), max(filter(None, found), default=None)) for pair, found in years.items())
    found = collaboration.coauthor_network(tables)
    assert sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("start", [None, "fourth", 999_999, -1])
def test_distances_equal_a_search_by_hand(spark, start):
    tables, _, teams, named, _ = corpus(spark, authors=90, articles=45)
    start = named[3] if start == "fourth" else start
    articles = Counter(a for team in teams.values() for a in team)
    first = start if start else min(named, key=lambda a: (-articles[a], a))
    distance, newest = {first: 0}, {first}
    while newest:
        near = {b for team in teams.values() if team & newest for b in team} - distance.keys()
        distance |= dict.fromkeys(near, max(distance.values()) + 1)
        newest = near
    expected = [] if start == -1 else [(a, f"Author {a}", distance.get(a)) for a in named]
    assert sorted(map(tuple, collaboration.collaboration_distance(tables, start).collect())) == expected


def test_distance_follows_long_chains(spark):
    chain = [(i, a) for i in range(1, 31) for a in (i, i + 1)]
    tables, *_ = corpus(spark, articles=1)
    tables.tables |= {
        "bridge_journal_article_authors": spark.createDataFrame(chain, "article_id long, author_id long"),
        "bridge_conference_article_authors": spark.createDataFrame([], "article_id long, author_id long"),
        "lookup_authors": spark.createDataFrame([(a, "x") for a in range(1, 33)], "author_id long, author_name string"),
    }
    found = {r["author_id"]: r["distance"] for r in collaboration.collaboration_distance(tables, 1).collect()}
    assert found == {a: a - 1 for a in range(1, 32)} | {32: None}


def test_double_counted_articles(spark):
    tables, facts, teams, _, _ = corpus(spark, authors=4, articles=200)
    works = defaultdict(list)
    keys = {"Kelp, again": "kelpagain", "KELP again!": "kelpagain", "Kélp  again": "kelpagain", "Tides": "tides", "...": "", "A tide of tides": "atideoftides", "ß and straße": "ßandstraße"}
    for article, fact in facts.items():
        if keys[fact[2]] and teams[article]:
            works[keys[fact[2]], fact[3], fact[4] or "", frozenset(teams[article])].append(article)
    expected = sorted((*a, *min(found), len(found)) for found in works.values() if len(found) > 1 for a in found)
    assert expected and rows(collaboration.double_counted_articles(tables)) == expected


def test_suggested_fields_equal_counting_votes(spark):
    tables, facts, teams, _, conferences = corpus(spark)
    fields, members = {i: f for i, _, f in conferences if f and f.strip()}, defaultdict(set)
    for (kind, article), team in teams.items():
        if kind == "conference":
            members[facts[kind, article][6]] |= team
    expected = []
    for i, title, listed in conferences:
        ballots = {a: {fields[j] for j in members if j != i and j in fields and a in members[j]} for a in members[i]}
        votes, voters = Counter(c for codes in ballots.values() for c in codes), sum(map(bool, ballots.values()))
        best = min(votes, key=lambda c: (-votes[c], c), default=None)
        expected.append((i, title, listed, best, {"46": "Harbours", "08": "Locks"}.get(best), votes[best], voters, votes[best] / voters if voters else None))
    found = sorted(map(tuple, collaboration.suggest_conference_fields(tables).collect()))
    assert [r[:7] for r in found] == [r[:7] for r in expected]
    assert [r[7] for r in found] == pytest.approx([r[7] for r in expected], abs=0.00501)  # two decimals


def test_title_terms_by_decade(spark):
    tables, facts, _, _, _ = corpus(spark)
    sizes, counts = Counter(), Counter()
    for fact in facts.values():
        if fact[3]:
            decade = fact[3] // 10 * 10
            sizes[decade] += 1
            counts.update((t, decade) for t in set(re.findall(r"\w+", fact[2].lower().replace("é", "e"))))
    share = {k: n / sizes[k[1]] for k, n in counts.items()}
    expected = {k: (n, share[k], share[k] / share[k[0], k[1] - 10] if (k[0], k[1] - 10) in share else None) for k, n in counts.items()}
    found = {(r[0], r[1]): tuple(r[2:]) for r in collaboration.emerging_title_terms(tables).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)
