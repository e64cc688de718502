"""Clusters against plain k-means, and bounds against measured distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from marquee.llm import clustering

SCHEMA = "vec_id bigint, embedding array<double>, cluster string, distance string"


def plain_clusters(rows, k, rounds, size):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    data = np.array([v for _, v in kept], np.int64)
    centroids = data[:k].copy()
    for turn in range(rounds + 1):
        squared = ((data[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = squared.argmin(axis=1)
        if turn < rounds:
            for own in set(cluster.tolist()):
                members = data[cluster == own]
                centroids[own] = members.sum(axis=0) // len(members)
    nearest = squared.min(axis=1)
    return sorted((str(i), int(c), int(d), int(nearest[cluster == c].sum()), int(nearest.sum()),
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (i, _), c, d in zip(kept, cluster, nearest))


def found(spark, rows, **options):
    table = spark.createDataFrame([(i, v, "x", None) for i, v in rows], SCHEMA).repartition(3)
    return sorted((str(row["vec_id"]), *tuple(row)[1:]) for row in
                  clustering.cluster_vectors(spark, table, **options).collect())


def test_clusters_equal_plain_rounds(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + 0.4 * draw.normal(size=6)).tolist()) for i in range(400)]
    rows += [rows[0], rows[0], (None, [0.0] * 6), (900, None), (901, [1.0] * 5), (902, []),
             (903, [1.0] * 5 + [None]), (904, [1.0] * 5 + [math.inf]), (905, [math.nan] * 6)]
    assert found(spark, rows, size=6, rounds=6) == plain_clusters(rows, 8, 6, 6)


def test_few_equal_and_no_vectors(spark):
    rows = [(i, [0.5, 0.25]) for i in range(5)] + [(7, [3.0, -1.0])]
    assert found(spark, rows, size=2, rounds=3) == plain_clusters(rows, 8, 3, 2)
    assert found(spark, rows[:1], size=2) == plain_clusters(rows[:1], 8, 10, 2)
    assert found(spark, [(1, None)], size=2) == []


def test_loosening_covers_every_approach_and_is_less_than_the_move():
    draw = np.random.default_rng(8)
    less = 0
    for _ in range(200):
        before = draw.integers(-3000, 3000, (4, 5))
        after = before + draw.integers(-800, 800, (4, 5))
        radii = draw.uniform(0, 2500, 4)
        allowed = clustering.loosening(before, after, radii)
        for cluster, radius in enumerate(radii):
            steps = draw.normal(size=(300, 5))
            steps *= radius / np.sqrt((steps ** 2).sum(axis=1))[:, None]
            points = before[cluster] + steps
            others = [i for i in range(4) if i != cluster]
            closer = [np.sqrt(((points - before[i]) ** 2).sum(axis=1))
                      - np.sqrt(((points - after[i]) ** 2).sum(axis=1)) for i in others]
            assert np.max(closer) <= allowed[cluster] + 1e-6
            moves = np.sqrt(((after - before)[others] ** 2).sum(axis=1))
            less += allowed[cluster] < 0.95 * moves.max()
    assert less > 100
