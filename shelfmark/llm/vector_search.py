"""Nearest vectors by inner product, with vantage-point trees.

Vectors are dealt to shards by hash, and every shard grows a tree: a vantage
point splits the vectors into a nearer and a farther half, again and again.
The triangle inequality then bounds how near anything in a leaf can be to a
query.  An inner product isn't a distance, so each vector gets one component
more that gives all of a shard the same length: among equally long vectors the
largest inner product is the smallest distance.

Queries meet the shards in blocks, so a task holds one shard and one block
whatever the size of either table.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard, queries of a block, and vectors of a leaf.
SHARD, BLOCK, LEAF = 16_384, 32_768, 64
#: Queries that are searched at once.
CHUNK = 1024
#: Leaves are visited in this order of nearness: the first, the next few, and so on; each step knows better what can be left out.
STEPS = (1, 4, 16)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten()
    return np.asarray(flat, dtype=np.float64).reshape(len(column), -1)


class VantageTree:
    """Leaves of distinct points, each with the (vantage point, side, radius) on the way to it."""

    def __init__(self, points: np.ndarray):
        self.vantages, self.leaves, self.paths = [], [], []
        open_nodes = [(np.arange(len(points)), ())]
        while open_nodes:
            rows, path = open_nodes.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                self.paths.append(path)
                continue
            # A point far from another one tells the rest apart better than one amid them.
            vantage = points[rows[np.argmax(np.linalg.norm(points[rows] - points[rows[0]], axis=1))]]
            distance = np.linalg.norm(points[rows] - vantage, axis=1)
            order, half, number = np.argsort(distance, kind="stable"), len(rows) // 2, len(self.vantages)
            self.vantages.append(vantage)
            open_nodes.append((rows[order[:half]], (*path, (number, 1.0, distance[order[half - 1]]))))
            open_nodes.append((rows[order[half:]], (*path, (number, -1.0, distance[order[half]]))))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf, a distance below which the leaf has no point."""
        out = np.zeros((len(queries), len(self.leaves)))
        if self.vantages:
            vantages = np.array(self.vantages)
            squares = (queries**2).sum(1)[:, None] + (vantages**2).sum(1) - 2 * queries @ vantages.T
            distance = np.sqrt(np.maximum(squares, 0))
            for leaf, path in enumerate(self.paths):
                for vantage, side, radius in path:
                    np.maximum(out[:, leaf], side * (distance[:, vantage] - radius), out=out[:, leaf])
        return out


def _best_rows(tree: VantageTree, vectors: np.ndarray, reach: float, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
    """The rows of ``vectors`` with the ``k`` largest inner products with each query; -1 fills up."""
    n = len(queries)
    scores, rows = np.full((n, k), -np.inf), np.full((n, k), -1)
    bounds = tree.bounds(np.column_stack([queries, np.zeros(n)]))
    nearness = np.argsort(np.argsort(bounds, axis=1, kind="stable"), axis=1)
    squares = (queries**2).sum(1) + reach**2
    for low, high in zip((0, *STEPS), (*STEPS, len(tree.leaves))):
        for leaf, members in enumerate(tree.leaves):
            within = np.sqrt(np.maximum(squares - 2 * scores[:, -1], 0)) * (1 + 1e-9) + 1e-9
            turn = np.flatnonzero((nearness[:, leaf] >= low) & (nearness[:, leaf] < high) & (bounds[:, leaf] * factor <= within))
            found = queries[turn] @ vectors[members].T
            better = (found >= scores[turn, -1:]).any(axis=1)
            turn, found = turn[better], found[better]
            if len(turn):
                both = np.hstack([scores[turn], found])
                which = np.hstack([rows[turn], np.broadcast_to(members, found.shape)])
                top = np.argsort(-both, axis=1, kind="stable")[:, :k]
                scores[turn], rows[turn] = np.take_along_axis(both, top, 1), np.take_along_axis(which, top, 1)
    return rows


def _search(candidates: pa.Table, queries: pa.Table, k: int, factor: float) -> pa.Table:
    """The ``k`` nearest of one shard for one block of queries."""
    out = []
    if len(candidates) and len(queries):
        ids = candidates["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        # Equal vectors are one point of the tree; their smallest ids stand for them.
        vectors, point = np.unique(_matrix(candidates["vector"])[order], axis=0, return_inverse=True)
        members = np.argsort(point.ravel(), kind="stable")
        counts = np.bincount(point.ravel(), minlength=len(vectors))
        starts = np.cumsum(counts) - counts
        lengths = np.linalg.norm(vectors, axis=1)
        reach = lengths.max()
        tree = VantageTree(np.column_stack([vectors, np.sqrt(np.maximum(reach**2 - lengths**2, 0))]))
        query_ids, every = queries["query_id"].to_numpy(), _matrix(queries["vector"])
        for start in range(0, len(every), CHUNK):
            asked, names = every[start : start + CHUNK], query_ids[start : start + CHUNK]
            rows = _best_rows(tree, vectors, reach, asked, k + 1, factor)  # one more, as the query itself may be among them
            query, place = np.nonzero(rows >= 0)
            rows = rows[query, place]
            # With ties, the k smallest ids of a point besides the query's own are all that can count.
            times = np.minimum(counts[rows], k + 1)
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            query, rows = np.repeat(query, times), np.repeat(rows, times)
            found = ids[members[starts[rows] + nth]]
            score = np.einsum("ij,ij->i", asked[query], vectors[rows])
            others = found != names[query]
            query, found, score = query[others], found[others], score[others]
            order = np.lexsort((found, -score, query))
            query, found, score = query[order], found[order], score[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < k
            out.append(pa.table({"query_id": names[query[first]], "vec_id": found[first], "score": score[first]}))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    return pa.concat_tables(out) if out else schema.empty_table()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, vector) with the largest inner product with each of ``queries`` (query_id, vector).

    Returns query_id, rank from 1, vec_id and score, in double precision; equal
    scores are ranked by vec_id.  A vector with the query's own id is no
    candidate.  ``factor`` says how much nearer than the triangle inequality
    proves a leaf must be to be searched: 1 finds exactly the nearest, more
    saves work and may miss some.

    Vectors that are null or zero, or that hold null or non-finite components,
    take no part, nor do rows without id.  Vectors of different length don't
    meet.  Rows that repeat an id are candidates of their own; repeated queries
    are asked once.  Empty tables give no rows, and other columns are ignored.
    """
    pick = lambda df, key: df.filter(F.col(key).isNotNull() & usable(F.col("vector"))).select(F.col(key).cast("long"), "vector", F.size("vector").alias("length"))
    candidates, asked = pick(vectors, "vec_id"), pick(queries, "query_id").dropDuplicates(["query_id"])
    shards, blocks = -(-candidates.count() // SHARD), -(-asked.count() // BLOCK)
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(max(n, 1))).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    keys = ["length", "shard", "block"]
    left = candidates.withColumn("shard", dealt("vec_id", shards)).withColumn("block", all_of(blocks))
    right = asked.withColumn("block", dealt("query_id", blocks)).withColumn("shard", all_of(shards))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(partial(_search, k=k, factor=factor), "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
