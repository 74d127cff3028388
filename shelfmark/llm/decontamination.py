"""Benchmark decontamination: passages of documents that repeat a benchmark item.

Windows as long as an item are fingerprinted with SimHash over their words.
The 64 bits are cut into ``BLOCKS`` blocks.  Of two fingerprints that differ in
at most ``RADIUS`` bits, some block differs in at most ``RADIUS // BLOCKS``, so
looking up every block with so few bits changed finds all of them.  The exact
similarity of all shingles then decides.

A window that reaches the similarity shares most of its word shingles with the
item, so one of them is hit even when only every few words a shingle is looked
up (``tile_step``).  Only windows that such a tile places are fingerprinted.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tables import BROADCAST_ROWS, semi_join, words, written

BITS, BLOCKS = 64, 6
#: Bits in which the fingerprints of item and window may differ.  Windows right at a similarity of 0.8 differ in about 8.
RADIUS = 23
_EDGES = [BITS * b // BLOCKS for b in range(BLOCKS + 1)]


def shingle_hashes(tokens: Column, size: int, step: Column | int = 1) -> Column:
    """Hashes of the ``size``-word shingles starting at every ``step``-th word; a shorter text is one shingle."""
    last = F.greatest(F.lit(1), F.size(tokens) - (size - 1))
    starts = F.sequence(F.lit(1), last, F.lit(step) if isinstance(step, int) else step)
    return F.when(F.size(tokens) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, size)))).otherwise(
        F.array().cast("array<bigint>")
    )


def simhash(tokens: Column) -> Column:
    """64-bit SimHash of an array of words: each bit is that of most words' hashes, repeats counted."""
    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    votes = lambda i: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, F.lit(i)).cast("int"))
    # Numbers above 2^63 don't fit a long, so the last bit is the sign.
    values = [F.lit((1 << i) if i < BITS - 1 else -(1 << i)).cast("long") for i in range(BITS)]
    bits = F.array(*[F.when(votes(i) * 2 > F.size(tokens), value).otherwise(F.lit(0).cast("long")) for i, value in enumerate(values)])
    return F.aggregate(bits, F.lit(0).cast("long"), lambda print_, bit: print_.bitwiseOR(bit))


def blocks(fingerprint: Column) -> list[Column]:
    """The bits of each block as a number."""
    return [F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(_EDGES, _EDGES[1:])]


def _block_lookups(block: int, bits: Column) -> Column:
    width = _EDGES[block + 1] - _EDGES[block]
    changes = [sum(1 << i for i in chosen) for n in range(RADIUS // BLOCKS + 1) for chosen in combinations(range(width), n)]
    return F.transform(F.lit(changes).cast("array<bigint>"), lambda c: F.struct(F.lit(block).alias("block"), bits.bitwiseXOR(c).alias("bits")))


def lookups(fingerprint: Column) -> Column:
    """Every (block, bits) that a fingerprint within the radius shows in one of its blocks at least."""
    return F.flatten(F.array(*[_block_lookups(block, bits) for block, bits in enumerate(blocks(fingerprint))]))


def near_items(windows: DataFrame, prints: DataFrame) -> DataFrame:
    """``windows`` (n_words, print, ...) with each item of that length whose fingerprint lies within the radius.

    ``prints`` holds item, n_words and item_print.  Each pair comes once, from
    the first block that finds it.
    """
    table = written(prints.select("*", F.explode(lookups(F.col("item_print"))).alias("_at")).select(*prints.columns, "_at.*"), "fingerprint-blocks")
    if table.count() <= BROADCAST_ROWS:
        table = F.broadcast(table)
    keyed = windows.select("*", F.posexplode(F.array(*blocks(F.col("print")))).alias("block", "bits"))
    apart = F.col("print").bitwiseXOR(F.col("item_print"))
    finds = F.array(*[F.bit_count(b) <= RADIUS // BLOCKS for b in blocks(apart)])
    near = (F.bit_count(apart) <= RADIUS) & (F.array_position(finds, True) == F.col("block") + 1)
    return keyed.join(table, ["n_words", "block", "bits"]).filter(near).drop("block", "bits", "print", "item_print")


def weighted_jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays as multisets: an element weighs as often as it occurs."""
    times = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def tile_step(items: DataFrame, shingle: int, similarity: float) -> int:
    """Words between two looked-up shingles such that no window reaching ``similarity`` is missed.

    With m shingles in item and window, a similarity s needs 2s/(1+s) * m common ones.  A step k looks
    up at least m // k shingles of the window, so one is common if m // k exceeds the number missing.
    """
    sizes = [r[0] for r in items.select(F.greatest(F.lit(1), F.least(F.col("n_words") - shingle + 1, F.lit(200)))).distinct().collect()]
    fits = lambda k: all(m // k > int(m * (1 - similarity) / (1 + similarity) + 1e-9) for m in sizes)
    return next((k for k in range(shingle, 1, -1) if fits(k)), 1)


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Benchmark items found in ``docs`` (doc_id, text), from ``benchmark`` (item_id, text).

    Returns one row per document and item: doc_id, item_id, word_start (first
    word of the best window, from 1), n_words and similarity (weighted Jaccard
    of the ``shingle``-word shingles of window and item, at least
    ``similarity``).  Case of A-Z and white space don't matter.

    Null, empty and blank texts match nothing.  An item of fewer than
    ``shingle`` words matches only documents that consist of the same words.
    Repeated items each match under their own item_id; repeated documents each
    appear, as one row per doc_id.  Other columns are ignored.
    """
    named = written(
        benchmark.select("item_id", words(F.col("text")).alias("tokens"))
        .withColumn("n_words", F.size("tokens"))
        .filter("n_words > 0")
        .distinct()
        .withColumn("shingles", shingle_hashes(F.col("tokens"), shingle))
        .withColumn("item", F.xxhash64("shingles", "n_words")),
        "benchmark-items",
    )
    # Items with the same shingles are compared once.
    items = named.dropDuplicates(["item"]).select("item", "n_words", "shingles", simhash(F.col("tokens")).alias("item_print"))
    items = written(items, "benchmark-texts")
    step = tile_step(items, shingle, similarity)
    anchors = written(
        items.select(F.posexplode("shingles").alias("at", "hash"), "n_words").distinct(), "benchmark-shingles"
    )
    if anchors.count() <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)

    tokens = docs.select("doc_id", words(F.col("text")).alias("tokens"))
    tiles = tokens.select("doc_id", F.size("tokens").alias("doc_words"), F.posexplode(shingle_hashes(F.col("tokens"), shingle, step)).alias("tile", "hash"))
    start = F.greatest(F.lit(1), F.least(F.col("tile") * step - F.col("at") + 1, F.col("doc_words") - F.col("n_words") + 1))
    places = written(
        tiles.join(anchors, "hash")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(start.alias("word_start"), "n_words")).alias("places")),
        "leak-places",
    )

    found = semi_join(docs.select("doc_id", "text"), places.select("doc_id"), "doc_id")
    windows = (
        found.select("doc_id", words(F.col("text")).alias("tokens"))
        .join(places.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
        .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(p["word_start"].alias("word_start"), p["n_words"].alias("n_words"), F.slice("tokens", p["word_start"], p["n_words"]).alias("tokens")))).alias("w"))
        .select("doc_id", "w.*")
    )
    windows = written(
        windows.select("doc_id", "word_start", "n_words", simhash(F.col("tokens")).alias("print"), shingle_hashes(F.col("tokens"), shingle).alias("shingles")),
        "leak-windows",
    )
    texts = items.select("item", F.col("shingles").alias("item_shingles"))
    names = named.select("item", "item_id")
    if names.count() <= BROADCAST_ROWS // 10:
        texts, names = F.broadcast(texts), F.broadcast(names)
    scored = (
        near_items(windows, items.select("item", "n_words", "item_print"))
        .join(texts, "item")
        .withColumn("similarity", weighted_jaccard(F.col("shingles"), F.col("item_shingles")))
        .filter(F.col("similarity") >= similarity)
        .join(names, "item")
    )
    best = F.struct("similarity", -F.col("word_start"))
    return (
        scored.groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("word_start", "n_words", "similarity"), best).alias("w"))
        .select("doc_id", "item_id", "w.*")
    )
