"""Nearest vectors by cosine, found with a forest of hash prefixes.

Vectors are dealt into shards; each shard holds a forest: per tree, all its
vectors sorted by a long string of sign bits from a random rotation.  A query
descends every tree to its longest matching prefix, then all trees ascend
together, one bit at a time.  Candidates are compared exactly on the way, and the
ascent ends once a vector as near as the worst of the best found would hardly have
been missed: early among clustered vectors, late among vectors without any order.
The shards' best are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 64, 24
#: Chance of missing a vector as near as the last one returned.
MISSED = 0.05
SHARD_ROWS = 20_000
SLICE = 1024


def rotations(size: int) -> np.ndarray:
    """TREES x BITS hyperplanes, orthogonal in groups, the same on every executor."""
    random = np.random.default_rng(size)
    groups = [np.linalg.qr(random.normal(size=(size, size)))[0]
              for _ in range(-(-TREES * BITS // size))]
    return np.concatenate(groups)[:TREES * BITS]


def hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One BITS-long string per tree and vector, as integers."""
    strings, values = np.empty((TREES, len(vectors)), np.int32), 1 << np.arange(BITS)[::-1]
    for first in range(0, len(vectors), SLICE):
        bits = (vectors[first:first + SLICE] @ planes.T > 0).reshape(-1, TREES, BITS)
        strings[:, first:first + SLICE] = (bits @ values).T
    return strings


class Forest:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.planes = rotations(vectors.shape[1])
        strings = hash_strings(vectors, self.planes)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def ranges(self, queries: np.ndarray) -> np.ndarray:
        """Start and end of the entries that share a prefix, by query, its length and tree."""
        strings = hash_strings(queries, self.planes)
        found = np.empty((len(queries), BITS + 1, TREES, 2), np.int32)
        for length in range(BITS + 1):
            free = BITS - length
            first = strings >> free << free
            for tree, entries in enumerate(self.sorted):
                found[:, length, tree, 0] = np.searchsorted(entries, first[tree])
                found[:, length, tree, 1] = np.searchsorted(entries, first[tree] + (1 << free))
        return found

    def compared(self, query: int, vector: np.ndarray, ranges: np.ndarray, k: int):
        """Rows compared with one query, and their cosines."""
        left = self.ids != query
        rows, scores = np.empty(0, np.int64), np.empty(0)
        size = math.sqrt((vector * vector).sum())
        entries = (ranges[:, :, 1] - ranges[:, :, 0]).sum(axis=1)
        for length in range(int(np.count_nonzero(entries > TREES)) - 1, -1, -1):
            covered = np.zeros(len(left), bool)
            for order, (start, end) in zip(self.order, ranges[length].tolist()):
                covered[order[start:end]] = True
            new = np.flatnonzero(covered & left)
            left[new] = False
            rows = np.append(rows, new)
            products = np.einsum("ij,j->i", self.vectors[new], vector)
            scores = np.append(scores, products / (self.lengths[new] * size))
            if len(rows) >= k:
                last = min(1.0, max(-1.0, np.partition(scores, -k)[-k]))
                same_bit = 1 - math.acos(last) / math.pi
                if (1 - same_bit ** length) ** TREES <= MISSED:
                    break
        return rows, scores

    def nearest(self, queries: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
        """(query id, row id, cosine) of the ``k`` nearest found for each query."""
        for first in range(0, len(queries), SLICE):
            some = vectors[first:first + SLICE]
            for query, vector, ranges in zip(queries[first:first + SLICE].tolist(), some,
                                             self.ranges(some)):
                rows, scores = self.compared(query, vector, ranges, k)
                if len(rows) > k:
                    near = scores >= np.partition(scores, -k)[-k]
                    rows, scores = rows[near], scores[near]
                best = np.lexsort((self.ids[rows], -scores))[:k]
                yield from zip([query] * len(best), self.ids[rows][best].tolist(),
                               scores[best].tolist())


def usable(vector: Column) -> Column:
    """Vectors with a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of each query row, nearest first, ties to smaller ids.

    Needs ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    without a direction take no part, and only vectors of equal length are
    compared.  A vector's copies are kept to the ``k + 1`` smallest ids: more can
    never be among the nearest, so this loses nothing however often one repeats.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"),
                          F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    queries = rows.where(is_query)
    n_rows, n_queries = rows.count(), queries.count()
    shard_rows = max(SHARD_ROWS, 4 * math.isqrt(n_rows))
    shards, blocks = -(-n_rows // shard_rows) or 1, -(-n_queries // (4 * shard_rows)) or 1
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    pool = (rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
            .select("vec_id", "embedding", F.size("embedding").alias("size"),
                    F.pmod(F.xxhash64("vec_id"), F.lit(shards).cast("bigint")).alias("shard"),
                    F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    asked = queries.select("vec_id", "embedding", F.size("embedding").alias("size"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                F.lit(shards - 1).cast("bigint"))).alias("shard"),
                           F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block"))

    def search(queries: pa.Table, pool: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if queries.num_rows and pool.num_rows:
            size = pool["size"][0].as_py()
            data, asked = (np.asarray(pc.list_flatten(t["embedding"])).reshape(-1, size)
                           for t in (pool, queries))
            found += Forest(pool["vec_id"].to_numpy(), data).nearest(
                queries["vec_id"].to_numpy(), asked, k)
        queries_, ids_, scores_ = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(queries_, pa.int64()),
                         "vec_id": pa.array(ids_, pa.int64()),
                         "score": pa.array(scores_, pa.float64())})

    key = ["size", "shard", "block"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.groupBy(*key).cogroup(pool.groupBy(*key))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
