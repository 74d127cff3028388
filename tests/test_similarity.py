import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.functions.similarity import lcs_length, token_set_score
from shelfmark.operators import matching
from shelfmark.operators.matching import best_by_score, fuzzy_title_match, scored_title_pairs


def lcs_table(a, b):
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            m[i + 1][j + 1] = m[i][j] + 1 if x == y else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


def brute_score(a, b):
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    inter = " ".join(sorted(ta & tb))
    x = " ".join(filter(None, [inter, " ".join(sorted(ta - tb))]))
    y = " ".join(filter(None, [inter, " ".join(sorted(tb - ta))]))
    if inter and (ta <= tb or tb <= ta):
        return 100.0

    def sim(p, q):
        return 200 * lcs_table(p, q) / (len(p) + len(q)) if p or q else 0.0

    best = sim(x, y)
    if inter:
        best = max(best, sim(inter, x), sim(inter, y))
    return best


words = st.sampled_from(["net", "nets", "system", "systems", "data", "journal", "of", "a", "ab", "b"])
titles = st.lists(words, min_size=0, max_size=5).map(" ".join)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abc d", max_size=14), st.text(alphabet="abcd e", max_size=14))
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs_table(a, b)


@settings(max_examples=300, deadline=None)
@given(titles, titles)
def test_score_matches_definition(a, b):
    assert abs(token_set_score(a, b) - brute_score(a, b)) < 1e-9


def test_known_scores():
    assert round(token_set_score("network system", "networks systems"), 1) == 93.3
    assert round(token_set_score("test journal without match", "journal without dblp match"), 1) == 89.4
    assert token_set_score("data", "journal of data") == 100.0
    assert token_set_score("", "x") == 0.0


def brute_match(left, right, cutoff):
    """Best right title per left title over all pairs (earliest wins ties)."""
    out = {}
    for lt in left:
        best = None
        for order, rt in right:
            s = brute_score(lt, rt)
            if s >= cutoff and (best is None or s > best[1] or (s == best[1] and order < best[2])):
                best = (rt, s, order)
        if best is not None:
            out[lt] = (best[0], round(best[1], 6))
    return out


def test_similarity_join_is_lossless(spark):
    rng = random.Random(7)
    vocab = ["network", "networks", "system", "systems", "data", "journal", "of", "and", "theory",
             "theoretical", "computer", "computing", "science", "sciences", "letters", "review"]

    def title():
        return " ".join(rng.choice(vocab) for _ in range(rng.randint(1, 5)))

    left = sorted({title() for _ in range(60)})
    right = [(i, title()) for i in range(80)]
    for cutoff in (80, 88):
        got = fuzzy_title_match(
            spark.createDataFrame([(t,) for t in left], "left_title string"),
            spark.createDataFrame([(t, o) for o, t in right], "right_title string, record_no long"),
            cutoff,
        )
        actual = {r["left_title"]: (r["right_title"], round(r["score"], 6)) for r in got.collect()}
        assert actual == brute_match(left, right, cutoff)


def test_similarity_join_ties_go_to_earliest(spark):
    left = spark.createDataFrame([("data",)], "left_title string")
    right = spark.createDataFrame([("data mining", 5), ("data science", 2), ("data", 9)], "right_title string, record_no long")
    got = fuzzy_title_match(left, right, 80).collect()
    assert [(r["right_title"], r["score"]) for r in got] == [("data science", 100.0)]
    assert fuzzy_title_match(left.filter(F.lit(False)), right, 80).count() == 0


def test_scored_pairs_are_every_pair_over_the_floor(spark):
    rng = random.Random(11)
    vocab = ["network", "networks", "system", "systems", "data", "journal", "of", "and", "theory",
             "computer", "computing", "science", "letters", "review", "x", "xy"]

    def title():
        return " ".join(rng.choice(vocab) for _ in range(rng.randint(1, 4)))

    left = sorted({title() for _ in range(40)})
    right = [(i, title()) for i in range(50)]
    first = {}
    for order, rt in right:
        first.setdefault(rt, order)
    for floor in (60, 75):
        got = scored_title_pairs(
            spark.createDataFrame([(t,) for t in left], "left_title string"),
            spark.createDataFrame([(t, o) for o, t in right], "right_title string, record_no long"),
            floor,
        )
        actual = sorted((r["left_title"], r["right_title"], r["right_order"], round(r["score"], 6)) for r in got.collect())
        expected = sorted(
            (lt, rt, order, round(brute_score(lt, rt), 6))
            for lt in left
            for rt, order in first.items()
            if brute_score(lt, rt) >= floor
        )
        assert actual == expected


def test_best_and_runner_up_follow_score_then_order(spark):
    pairs = spark.createDataFrame(
        [("a", "x", 3, 90.0), ("a", "y", 1, 90.0), ("a", "z", 0, 85.0), ("b", "x", 3, 70.0)],
        "left_title string, right_title string, right_order long, score double",
    )
    best = {r["left_title"]: (r["right_title"], r["score"]) for r in best_by_score(pairs).collect()}
    assert best == {"a": ("y", 90.0), "b": ("x", 70.0)}


def test_scored_pairs_lossless_over_a_tiny_alphabet(spark):
    # Random words over four letters: character multisets overlap heavily,
    # so the character-overlap check is at its least selective.
    rng = random.Random(3)

    def word():
        return "".join(rng.choice("abcd") for _ in range(rng.randint(1, 5)))

    def title():
        return " ".join(word() for _ in range(rng.randint(1, 4)))

    left = sorted({title() for _ in range(50)})
    right = [(i, title()) for i in range(50)]
    first = {}
    for order, rt in right:
        first.setdefault(rt, order)
    for floor in (70, 80, 88):
        got = scored_title_pairs(
            spark.createDataFrame([(t,) for t in left], "left_title string"),
            spark.createDataFrame([(t, o) for o, t in right], "right_title string, record_no long"),
            floor,
        )
        actual = sorted((r["left_title"], r["right_title"], round(r["score"], 6)) for r in got.collect())
        expected = sorted(
            (lt, rt, round(brute_score(lt, rt), 6)) for lt in left for rt in first if brute_score(lt, rt) >= floor
        )
        assert actual == expected, floor


def test_only_the_best_pairs_of_each_title_leave_a_block(spark, monkeypatch):
    # All titles share most words, so nearly every pair reaches the cutoff.
    left = [f"journal of applied systems {chr(97 + i)}" for i in range(26)]
    right = [(i, f"journal of applied systems {chr(97 + i % 26)}{i}") for i in range(200)] + [(200, "journal of applied systems " + "long " * 30 + "title" * 20)]
    frames = spark.createDataFrame([(t,) for t in left], "left_title string"), spark.createDataFrame([(t, o) for o, t in right], "right_title string, record_no long")
    every = scored_title_pairs(*frames, 80).collect()
    assert len(every) > 5000
    for block_titles, most in ((8192, 2 * 26), (64, 4 * 2 * 26)):
        monkeypatch.setattr(matching, "BLOCK_TITLES", block_titles)
        kept = scored_title_pairs(*frames, 80, best=2).collect()
        assert len(kept) <= most
        for title in left:
            order = lambda r: (-r["score"], r["right_order"])
            own = [sorted((r for r in rows if r["left_title"] == title), key=order)[:2] for rows in (every, kept)]
            assert own[0] == own[1]


def test_blocks_are_compared_in_tasks_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_TITLES", 4)
    names = [(f"journal {c * 9}", i) for i, c in enumerate("abcdefghijklmnop")]
    side = spark.createDataFrame(names, "title string, record_no long")
    pairs = scored_title_pairs(side, side, 95, "title", "title")
    assert pairs.select(F.spark_partition_id()).distinct().count() > 3
    assert {(r["left_title"], r["right_title"]) for r in pairs.collect()} == {(t, t) for t, _ in names}
