"""Ranked search for the documents that share the most telling terms with a text.

Documents are indexed in shards of bounded size, one row per shard: the
posting list of every term holds the documents with it and how often.  For a
search each posting gets its impact on the score, and a sparse table per list
answers at once which document has the largest impact in any interval.

A shard is searched best first.  Summed over the terms, the largest impacts
bound the score of every document of an interval.  The interval with the
highest bound is split at the document with the largest impact, which is scored
exactly; intervals whose bound can't reach the best documents found so far are
never opened.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.tables import lower_ascii, written

#: Terms are runs of letters and digits, every character beyond ASCII included.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same for UTF-8: bytes of terms with A-Z lower-cased, all others a space.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Text of a shard in bytes.
SHARD_BYTES = 8 << 20
#: With more different terms than this in all searches, documents are indexed by all their terms.
VOCABULARY = 1_000_000
#: Terms of the searches that are run at once.
BLOCK_TERMS = 200_000
#: Intervals that are split at once.
WIDTH = 256

_SHARD = "doc_ids array<long>, sizes array<int>, terms array<string>, lengths array<int>, places array<int>, times array<int>"


def _shard(ids: list, sizes: list, postings: dict) -> pa.RecordBatch:
    """One index row.  Documents with the same leading term and a similar size lie together, which keeps bounds close."""
    terms = list(postings)
    lengths = np.array([len(postings[t]) for t in terms], np.int64)
    flat = np.array([x for t in terms for x in postings[t]], np.int64).reshape(-1, 2)
    number = np.repeat(np.arange(len(terms)), lengths)
    leading = np.full(len(ids), -1)
    by_times = np.argsort(flat[:, 1], kind="stable")
    leading[flat[by_times, 0]] = number[by_times]
    order = np.lexsort((ids, sizes, leading))
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    flat[:, 0] = place[flat[:, 0]]
    flat = flat[np.lexsort((flat[:, 0], number))]
    values = [np.array(ids, np.int64)[order], np.array(sizes, np.int32)[order], [t.decode() for t in terms], lengths.astype(np.int32), flat[:, 0].astype(np.int32), flat[:, 1].astype(np.int32)]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
    names = ["doc_ids", "sizes", "terms", "lengths", "places", "times"]
    return pa.RecordBatch.from_arrays([pa.array([v], pa.list_(kind)) for v, kind in zip(values, kinds)], names)


def _indexed(batches: Iterator[pa.RecordBatch], vocabulary, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    wanted = vocabulary and vocabulary.value
    ids, sizes, postings, held = [], [], defaultdict(list), 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary())):
            text = text.as_py() or b""
            terms = text.translate(_TERM_BYTES).split()
            counts = Counter(terms)
            for term in counts if wanted is None else wanted & counts.keys():
                postings[term].append((len(ids), counts[term]))
            ids.append(doc_id.as_py())
            sizes.append(len(terms))
            held += len(text) + 100
            if held > shard_bytes:
                yield _shard(ids, sizes, postings)
                ids, sizes, postings, held = [], [], defaultdict(list), 0
    if ids:
        yield _shard(ids, sizes, postings)


def index_documents(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """The written index of ``docs`` (doc_id, text), one row per shard; with ``terms`` (term) of these only."""
    vocabulary = None
    if terms is not None:
        found = terms.select("term").distinct().limit(VOCABULARY + 1).toArrow()["term"].to_pylist()
        if len(found) <= VOCABULARY:
            vocabulary = docs.sparkSession.sparkContext.broadcast({t.encode() for t in found})
    rows = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return written(rows.mapInArrow(partial(_indexed, vocabulary=vocabulary, shard_bytes=SHARD_BYTES), _SHARD), "term-index")


class _Postings:
    """The posting lists of a shard with their impacts and range maxima."""

    def __init__(self, row: dict, documents: int, length: int):
        self.ids = row["doc_ids"]
        self.terms = {t: i for i, t in enumerate(row["terms"].tolist())}
        self.starts = np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)])
        places, times = row["places"].astype(np.int64), row["times"].astype(np.int64)
        norm = 75 + 25 * row["sizes"].astype(np.int64) * documents // max(length, 1)
        self.impact = 10**9 * times // (1000 * times + 12 * norm[places])
        self.keys = np.repeat(np.arange(len(row["lengths"])), row["lengths"]) * len(self.ids) + places
        # Level i holds, from each posting on, the largest of 2**i: its impact, then its document.
        self.peaks = [self.impact << 32 | places]
        for i in range(int(max(row["lengths"], default=0)).bit_length() - 1):
            half, last = 1 << i, self.peaks[-1]
            level = last.copy()
            np.maximum(last[:-half], last[half:], out=level[:-half])
            self.peaks.append(level)
        self.peaks = np.array(self.peaks)

    def _peak(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Impact and document of the largest posting of each range."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        low, second = np.minimum(low, len(self.keys) - 1), np.maximum(high - (1 << level), 0)
        return np.where(size > 0, np.maximum(self.peaks[level, low], self.peaks[level, second]), 0)

    def best(self, terms: list[str], weights: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` documents for the weighed ``terms``, given those found so far."""
        known = [(self.terms[t], w) for t, w in zip(terms, weights) if t in self.terms and w > 0]
        if not known:
            return scores, ids
        lists, weights = np.array(known, np.int64).T

        def opened(low, high):
            peaks = self._peak(low, high)
            worth = (peaks >> 32) * weights
            leading = peaks[np.arange(len(peaks)), worth.argmax(axis=1)]
            return low, high, worth.sum(axis=1), leading & 0xFFFFFFFF

        low, high, bound, split = opened(self.starts[lists][None], self.starts[lists + 1][None])
        while True:
            least = scores[-1] if len(scores) == k else 1
            left = bound >= least
            if not left.all():
                low, high, bound, split = low[left], high[left], bound[left], split[left]
            if not len(bound):
                return scores, ids
            turn = np.argpartition(-bound, WIDTH)[:WIDTH] if len(bound) > WIDTH else np.arange(len(bound))
            wanted = lists * len(self.ids) + split[turn, None]
            at = np.searchsorted(self.keys, wanted)
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            found = (np.where(held, self.impact[np.minimum(at, len(self.keys) - 1)], 0) * weights).sum(axis=1)
            good = found >= least
            scores, ids = _top(np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[split[turn[good]]]]), k)
            parts = opened(np.vstack([low[turn], at + held]), np.vstack([at, high[turn]]))
            rest = np.ones(len(bound), bool)
            rest[turn] = False
            low, high, bound, split = (np.concatenate([old[rest], new]) for old, new in zip((low, high, bound, split), parts))


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _searched(batches: Iterator[pa.RecordBatch], searches, documents: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best of all shards of this task; what one shard gives narrows the search of the next."""
    nothing = np.empty(0, np.int64), np.empty(0, np.int64)
    best = [nothing] * len(searches.value)
    for batch in batches:
        for i in range(len(batch)):
            row = {name: column[i].values.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)}
            if len(row["terms"]):
                shard = _Postings(row, documents, length)
                best = [shard.best(terms, weights, k, *known) for (_, terms, weights), known in zip(searches.value, best)]
    for (item_id, _, _), (scores, ids) in zip(searches.value, best):
        if len(ids):
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) with the highest score for each of ``items`` (item_id, text).

    A document's score sums weight * frequency part over the item's terms,
    repeated ones repeatedly.  The weight falls with the number of documents
    that hold the term; the frequency part rises with the term's count and falls
    with the document's length.  Only whole numbers are added, so results agree
    to the last digit wherever they are computed.

    Returns item_id, rank from 1, doc_id and score.  Equal scores are ranked by
    doc_id, and only scores above 0 count.  Null and empty texts have no terms.
    Rows that share an item_id are one item with the terms of all; documents
    that repeat a doc_id are ranked one by one, and those without are left out.
    Empty tables give no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    terms = F.regexp_extract_all(lower_ascii(F.coalesce(F.col("text"), F.lit(""))), F.lit(TERM), F.lit(0))
    asked = written(items.select(F.col("item_id").cast("long"), F.explode(terms).alias("term")).groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times")), "search-terms")
    index = index_documents(docs, asked)

    sizes = index.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    holding = index.select(F.explode(F.arrays_zip("terms", "lengths")).alias("t")).groupBy("t.terms").agg(F.sum("t.lengths").alias("n"))
    weight = F.floor(1000 * F.log((2 * F.lit(sizes["documents"]) + 2) / (2 * F.col("n") + 1)))
    weighed = written(asked.join(holding, asked["term"] == holding["terms"]).select("item_id", "term", (F.col("times") * weight).alias("weight")), "weighed-terms")

    blocks = max(1, -(-weighed.count() // BLOCK_TERMS))
    found = None
    for block in range(blocks):
        part = weighed.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        lists = part.groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")).toArrow().to_pylist()
        searches = spark.sparkContext.broadcast([(r["item_id"], r["terms"], np.array(r["weights"], np.int64)) for r in lists])
        rows = index.mapInArrow(partial(_searched, searches=searches, documents=sizes["documents"], length=sizes["length"], k=k), "item_id long, doc_id long, score long")
        found = rows if found is None else found.union(rows)
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
