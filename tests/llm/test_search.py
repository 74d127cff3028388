"""Both searches and the rearranging of texts, against plain Python over small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import fill_in_middle, lexical_search, vector_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ranked_plainly(docs, items, k):
    """Every document scored for every item."""
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    terms = {i: re.findall(TERM, lower(t)) for i, t in docs}
    holding = Counter(t for words in terms.values() for t in set(words))
    n, length = sum(bool(w) for w in terms.values()), sum(map(len, terms.values()))
    out = []
    for item, text in items:
        scores = []
        for doc, words in terms.items():
            counts = Counter(words)
            norm = 75 + 25 * len(words) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * norm)) for t in re.findall(TERM, lower(text)) if counts[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes, block_terms, vocabulary", [(8 << 20, 200_000, 1_000_000), (3000, 40, 5)])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard_bytes, block_terms, vocabulary):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "VOCABULARY", vocabulary)
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(4000)] + ["Él", "ÉL", "straße", "x_y"]
    text = lambda n: draw.choice(" ,-\n").join(draw.choice(words) for _ in range(n))
    docs = [(i, text(draw.choice([0, 3, 20, 60]))) for i in range(400)]
    docs += [(i, "W1 w2 w250 copy") for i in range(400, 460)] + [(460, None), (461, " .,"), (462, text(5000)), (463, "only rare")]
    items = [(i, text(12)) for i in range(12)] + [(20, "w1 w1 w2 copy"), (21, None), (22, "absent"), (23, "W1 W1 w7"), (24, "rare")]
    table = spark.createDataFrame([(i, t, "?") for i, t in docs], "doc_id long, text string, term string").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    assert sorted(map(tuple, lexical_search.search(table, asked, k=7).collect())) == ranked_plainly(docs, items, 7)


def test_search_of_empty_tables_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (3, "c"), (3, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in lexical_search.search(docs, items).collect()]
    assert sorted(found, key=str) == sorted([(None, 1, 1), (None, 2, 1), (3, 1, 2), (3, 2, 1), (3, 3, 1)], key=str)


VECTOR = "vec_id long, vector array<float>, query_id string"


@pytest.mark.parametrize("shard", [16_384, 300])
def test_nearest_equals_comparing_every_vector(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(8, 6))
    vectors = (centres[draw.integers(0, 8, 900)] + 0.3 * draw.normal(size=(900, 6))).astype(np.float32)
    vectors[100:200] = vectors[7]  # more equal vectors than are asked for
    table = spark.createDataFrame([(i, v.tolist(), "?") for i, v in enumerate(vectors)], VECTOR)
    asked = table.filter("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), "vector")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.nearest(table, asked, k=9).collect()}
    exact = vectors.astype(np.float64)
    for query in range(0, 900, 20):
        scores = np.einsum("ij,j->i", exact, exact[query])
        order = [i for i in np.lexsort((np.arange(900), -scores.round(12))) if i != query][:9]
        assert [found[query, r][0] for r in range(1, 10)] == order
        assert [found[query, r][1] for r in range(1, 10)] == pytest.approx(scores[order], abs=1e-12)
    assert len(found) == 45 * 9
    some = {(r["query_id"], r["vec_id"]) for r in vector_search.nearest(table, asked, k=9, factor=1.5).collect()}
    assert len(some & {(q, v) for (q, _), (v, _) in found.items()}) >= 0.9 * len(found)


def test_nearest_leaves_unusable_vectors_out(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, None]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [2.0, 2.0]), (8, []), (9, [1.0, 0.0, 0.0]), (None, [1.0, 1.0]), (10, [-1.0, 0.0])]
    table = spark.createDataFrame([(i, v, None) for i, v in rows], VECTOR)
    asked = table.select(F.col("vec_id").alias("query_id"), "vector")
    found = sorted(map(tuple, vector_search.nearest(table, asked.union(asked), k=2).collect()))
    assert found == [(1, 1, 7, 2.0), (1, 2, 10, -1.0), (7, 1, 1, 2.0), (7, 2, 10, -2.0), (10, 1, 1, -1.0), (10, 2, 7, -2.0)]
    assert vector_search.nearest(table.limit(0), asked).count() == 0 and vector_search.nearest(table, asked.limit(0)).count() == 0


def rearranged_plainly(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, two, whether, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or whether % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if order % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [4096, 7])
def test_texts_are_rearranged_and_restored(spark, monkeypatch, block):
    monkeypatch.setattr(fill_in_middle, "BLOCK", block)
    draw = random.Random(2)
    piece = lambda: draw.choice(["a", "word", "ñandú", "日本", "😀", " ", "\n\n", "\t", " ", "<", "S>", "<P"]) + draw.choice(["", " "])
    rows = [(i, "".join(piece() for _ in range(draw.choice([1, 2, 9, 50, 3000])))) for i in range(300)]
    rows += [(300, ""), (301, " \n "), (302, "x <M> y"), (303, "long " * 100_000), (304, "n" * 50_000), (304, "again the same id")]
    docs = spark.createDataFrame([(i, t, "?") for i, t in rows] + [(305, None, None), (None, "no id", None)], "doc_id long, text string, output string")
    # The setting must reach the workers, so the function runs here for small blocks.
    batches = [b for b in docs.select("doc_id", "text").toArrow().to_batches()]
    found = [tuple(r.values()) for b in fill_in_middle._rearranged(iter(batches), 42, 50, 80) for r in b.to_pylist()]
    assert found[:-2] == [(i, *rearranged_plainly(i, t)) for i, t in rows]
    assert found[-2] == (305, 0, "plain", None, None, "") and found[-1][:2] == (None, 2)
    result = fill_in_middle.rearrange(docs)
    assert sorted(map(str, map(tuple, result.collect()))) == sorted(map(str, found))
    back = result.select("doc_id", fill_in_middle.restored(F.col("output"), F.col("form")).alias("text"))
    assert sorted(map(str, map(tuple, back.collect()))) == sorted(str((i, t or "")) for i, t in [*rows, (305, None), (None, "no id")])
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0
