"""Near-duplicate documents by an exact Jaccard join on word shingles.

Grouped prefix filtering: order every document's shingles by one order over
all, frequent ones last.  Two documents whose sets reach the similarity share a
shingle among the first few (the prefix).  Documents with the same prefix and
set size form one group, which is looked up once.  Groups that share a prefix
shingle are expanded to their members, and each pair is verified on whole sets.

Only components are asked for, so not every pair needs a look: the documents
that share a shingle are first compared with one of them, and later only with
documents of other components.  A large group of near copies then costs a few
comparisons per copy, and no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.components import connected_components
from shelfmark.llm.shingles import shingle_sets
from shelfmark.llm.tables import BROADCAST_ROWS, semi_join, written

#: This many of the most frequent shingles go last in the order.  Any order is exact; this one keeps
#: passages that many documents share out of the prefixes.
FREQUENT = 131_072
#: Least bits per shingle of the parity sketch that rules pairs out before their sets are fetched.
SKETCH_BITS = 2
#: Rounds in which each document is compared with one that shares a shingle, before all others are.
STAR_ROUNDS = 1
#: Of the shingles that two documents share in a row, only one in about this many makes a pair.
LOOK_BACK = 4


def _repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of this task hold, with how many do.

    Documents with the same smallest shingle are mostly copies and count once.
    What copies share tells them from the rest; what different documents share
    is what makes long lists.
    """
    pending, held, seen = [], 0, set()
    known = np.empty(0, np.uint64), np.empty(0, np.int64)

    def merge(known, pending):
        found, counts = np.unique(np.concatenate(pending), return_counts=True)
        found, counts = found[counts > 1], counts[counts > 1]
        every, inverse = np.unique(np.concatenate([known[0], found]), return_inverse=True)
        return every, np.bincount(inverse, np.concatenate([known[1], counts]), len(every)).astype(np.int64)

    for batch in batches:
        for shingles in shingle_sets(batch.column(0)):
            if not len(shingles) or int(shingles[0]) in seen:
                continue
            seen.add(int(shingles[0]))
            pending.append(shingles)
            held += len(shingles)
            if held > 4_000_000:
                known, pending, held = merge(known, pending), [], 0
    if pending:
        known = merge(known, pending)
    top = np.argsort(-known[1], kind="stable")[:FREQUENT]
    yield pa.RecordBatch.from_arrays([pa.array(known[0][top].view(np.int64)), pa.array(known[1][top])], ["shingle", "n"])


def _digest(*arrays: np.ndarray) -> bytes:
    digest = hashlib.blake2b(digest_size=16)
    for a in arrays:
        digest.update(a.tobytes())
    return digest.digest()


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the shingles' counts over a power of two of bits, as 64-bit numbers."""
    bits = 1 << max(6, (SKETCH_BITS * len(shingles) - 1).bit_length())
    odd = np.bincount(((shingles >> np.uint64(20)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch], frequent, percent: int) -> Iterator[pa.RecordBatch]:
    """Size, prefix, keys of set and group, and parity sketch of every document."""
    hashes, ranks = frequent.value
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            rows = []
            for shingles in shingle_sets(part.column(1)):
                n = len(shingles)
                rank = np.zeros(n, np.int64)
                if len(hashes) and n:
                    at = np.minimum(np.searchsorted(hashes, shingles), len(hashes) - 1)
                    rank = np.where(hashes[at] == shingles, ranks[at], 0)
                length = n - -(-percent * n // 100) + 1 if n else 0
                prefix = shingles[np.argsort(rank, kind="stable")[:length]]
                rows.append((n, _digest(shingles), _digest(prefix, np.array([n])), prefix.view(np.int64), _sketch(shingles)))
            size, set_key, group_key, prefix, sketch = zip(*rows) if rows else ([],) * 5
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(size, pa.int64()), pa.array(set_key, pa.binary()), pa.array(group_key, pa.binary()), pa.array(prefix, longs), pa.array(sketch, longs)],
                ["doc_id", "n_shingles", "set_key", "group_key", "prefix", "sketch"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column(1))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), sets], ["node", "shingles"])


def _halved(sketch: Column) -> Column:
    """The sketch of the same set over half as many bits."""
    half = (F.size(sketch) / 2).cast("int")
    return F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def _linked(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose whole sets reach the similarity."""

    def both(df: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            df = df.join(table.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return df

    n, m = F.col("n_a"), F.col("n_b")
    a, b = F.col("sketch_a"), F.col("sketch_b")
    a, b = F.when(F.size(a) > F.size(b), _halved(a)).otherwise(a), F.when(F.size(b) > F.size(a), _halved(b)).otherwise(b)
    apart = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    # Sets that reach the similarity differ in at most this part of their joint size.  Sketches whose lengths
    # still differ give null and rule nothing out.
    close = F.coalesce(apart * (100 + percent) <= (100 - percent) * (n + m), F.lit(True))
    possible = both(pairs, sketches, "n", "sketch").filter((100 * F.least(n, m) >= percent * F.greatest(n, m)) & close)
    possible = written(possible.select("a", "b", "n_a", "n_b"), "possible-pairs")
    ids = written(possible.select("a").union(possible.select("b")).distinct(), "possible-duplicates")
    sets = written(semi_join(docs.select("doc_id", "text"), ids, "doc_id").mapInArrow(_sets, "node long, shingles array<long>"), "shingle-sets")
    if possible.count() <= BROADCAST_ROWS:  # then the sets of one side needn't move
        possible = F.broadcast(possible)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    checked = both(possible, sets, "shingles").withColumn("common", common)
    return checked.filter(100 * F.col("common") >= percent * (n + m - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Components of ``docs`` (doc_id, text) under links of at least ``percent`` Jaccard similarity.

    A document's set holds its distinct five-word shingles, A-Z lower-cased;
    with fewer words, the whole sequence.  Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links reach, itself included, for
    every row.  Texts that are null, empty or blank have no set and link with
    nothing.  Rows that share a doc_id count as one document, linked if any of
    their texts is; rows without doc_id get the component of their equals, else
    null.  Other columns are ignored.
    """
    spark = docs.sparkSession
    counted = docs.select("text").mapInArrow(_repeated_shingles, "shingle long, n long")
    top = counted.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    hashes, ranks = top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(hashes)
    frequent = spark.sparkContext.broadcast((hashes[order], ranks[order]))
    profiles = written(
        docs.select("doc_id", "text").mapInArrow(
            partial(_profiles, frequent=frequent, percent=percent),
            "doc_id long, n_shingles long, set_key binary, group_key binary, prefix array<long>, sketch array<long>",
        ),
        "shingle-profiles",
    )

    # Equal sets are one node, named by its smallest doc_id; equal prefixes and sizes are one group.
    filled = profiles.filter("n_shingles > 0")
    nodes = written(filled.groupBy("set_key", "group_key", "n_shingles").agg(F.min("doc_id").alias("node")), "shingle-nodes")
    groups = written(nodes.groupBy("group_key").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("members")), "shingle-groups")
    others = filled.select("doc_id", "group_key").join(groups, "group_key").filter("doc_id != leader").select("doc_id")
    leaders = semi_join(filled, written(others, "shingle-followers"), "doc_id", "left_anti")
    postings = leaders.select(F.posexplode("prefix").alias("at", "token"), F.col("doc_id").alias("leader"), "n_shingles")
    # The smaller of two linked documents has their first common shingle this early.
    early = (100 + percent) * (F.col("n_shingles") - F.col("at")) >= 2 * percent * F.col("n_shingles")
    held = postings.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bool_or(early).alias("early"))
    shared = written(held.filter("n > 1 and early").select("token"), "shared-shingles")
    postings = postings.drop("n_shingles")
    grouped = nodes.join(groups, "group_key").select("leader", "node", "members", F.col("n_shingles").cast("int").alias("n"))
    hits = written(
        postings.join(shared, "token").join(grouped, "leader").select("token", "node", "at", "n")
        .union(grouped.filter("members > 1").select(F.xxhash64(F.lit("group"), "leader"), "node", F.lit(-1), "n")),
        "shingle-hits",
    )

    wanted = written(hits.select("node").distinct(), "linked-candidates")
    sketches = written(semi_join(filled, wanted, "doc_id").select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "sketch"), "sketches")

    labels = wanted.withColumn("component", F.col("node"))
    # The first shingle that two linked documents share leaves both enough shingles after it.
    enough = (100 + percent) * F.least(F.col("n") - F.col("at"), F.col("n_other") - F.col("at_other")) >= percent * (F.col("n") + F.col("n_other"))
    for turn in range(STAR_ROUNDS + 1):
        placed = hits.withColumn("component", F.col("node"))
        if turn:
            moved = written(labels.filter("node != component"), "moved")
            moved = F.broadcast(moved) if moved.count() <= BROADCAST_ROWS else moved
            placed = hits.join(moved, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # First the documents with the fewest rare shingles stand for the others: they are closest to what all copy.
        stands = F.struct((F.col("at") if turn == 0 else F.lit(0)).alias("rare"), F.xxhash64("node", F.lit(turn)).alias("draw"), F.col("node").alias("a"), F.col("component").alias("of"), F.col("at").alias("at_other"), F.col("n").alias("n_other"))
        lists = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(stands).alias("one"))
        open_lists = written(lists.filter("low < high").select("token", "one"), "open-lists")
        if open_lists.isEmpty():
            break
        if turn < STAR_ROUNDS:
            # Of the nodes that stand for its shingles, a node is compared with one.
            offered = placed.join(open_lists.select("token", "one.*"), "token").filter((F.col("component") != F.col("of")) & enough)
            pairs = offered.groupBy("node").agg(F.min(F.struct("rare", "draw", "a")).alias("one")).select("one.a", F.col("node").alias("b"))
        else:
            # Documents that share many shingles would meet at each.  They meet where none of the last few is common,
            # which holds at their first common one, as all prefixes follow one order.
            back = Window.partitionBy("node").orderBy("at").rowsBetween(-LOOK_BACK, -1)
            rest = written(placed.join(open_lists.select("token"), "token").withColumn("last", F.collect_list("token").over(back)), "open-hits")
            mate = rest.select("token", F.col("node").alias("b"), F.col("component").alias("other"), F.col("at").alias("at_other"), F.col("n").alias("n_other"), F.col("last").alias("last_other"))
            joined = (rest["token"] == mate["token"]) & (F.col("component") < F.col("other")) & enough & ~F.arrays_overlap("last", "last_other")
            pairs = rest.join(mate, joined).select(F.col("node").alias("a"), "b")
        links = _linked(written(pairs.distinct(), "candidate-pairs"), sketches, docs, percent)
        ends = labels.select(F.col("node").alias("a"), F.col("component").alias("ca")), labels.select(F.col("node").alias("b"), F.col("component").alias("cb"))
        joined = connected_components(links.join(ends[0], "a").join(ends[1], "b").select(F.col("ca").alias("a"), F.col("cb").alias("b")))
        merged = labels.join(joined.select(F.col("node").alias("component"), F.col("component").alias("into")), "component", "left")
        labels = written(merged.select("node", F.coalesce("into", "component").alias("component")), "components")

    named = written(nodes.join(labels, "node", "left").select("set_key", F.coalesce("component", "node").alias("component")), "node-components")
    return profiles.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
