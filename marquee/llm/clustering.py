"""K-means on whole numbers that skips most distances by geometry.

Each vector keeps two bounds: one above the distance to its own centroid, one
below the distance to any other.  When centroids move, the lower bound would
have to give way by the full length of the longest move.  But all vectors of a
cluster lie in a sphere around its old centroid, and seen from there a move
mostly goes sideways.  In the plane through the sphere's centre and the line of
the move, the angle between both limits how much nearer the moved centroid can
come, so the bound is loosened by that much only.  Vectors whose bounds still
overlap are compared with every centroid exactly.

All values are integers, so results do not depend on partitions or order.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import new_run_folder
from marquee.sources.storage import remove_folder

SCALE = 1024
# Scaled components stay within this, so that every squared distance fits a long.
LARGEST_COMPONENT = 1 << 27
LARGEST_LONG = (1 << 63) - 1
STATE = "vec_id bigint, components array<int>, cluster int, upper double, lower double"


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and integer ``components`` of the vectors with ``size`` finite components."""
    vector = F.col("embedding").cast("array<double>")
    usable = (F.size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    scaled = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST_COMPONENT), F.least(
        F.lit(LARGEST_COMPONENT), F.floor(x * SCALE))).cast("int"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("bigint"), scaled.alias("components"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The components of the ``k`` vectors whose hashed ids come first."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(drawn, "components").limit(k).select("components").collect()
    return np.array([row["components"] for row in rows], np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact, one column per centroid."""
    return np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def nearest_two(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest centroid (ties: the first), its distance and the second smallest distance."""
    squared = squared_distances(vectors, centroids)
    cluster = squared.argmin(axis=1)
    upper = np.sqrt(squared[np.arange(len(squared)), cluster])
    if len(centroids) == 1:
        return cluster, upper, np.full(len(squared), np.inf)
    return cluster, upper, np.sqrt(np.partition(squared, 1, axis=1)[:, 1])


def loosening(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid may have come to its vectors.

    For a point at angle t from the line of a move of length d, seen from the
    move's midpoint, the distance shrinks by at most d cos t.  A sphere spans
    the angles around its centre's up to the tangent.
    """
    moves = (after - before).astype(float)
    lengths = np.sqrt((moves ** 2).sum(axis=1))
    result = np.zeros(len(before))
    for cluster, radius in enumerate(radii):
        for other in np.flatnonzero(lengths):
            if other == cluster:
                continue
            towards = before[cluster] - (before[other] + after[other]) / 2
            distance = math.sqrt((towards ** 2).sum())
            nearer = lengths[other]
            if distance > radius:
                cosine = towards @ moves[other] / (distance * lengths[other])
                angle = math.acos(max(-1.0, min(1.0, cosine))) - math.asin(radius / distance)
                nearer *= max(0.0, math.cos(max(0.0, angle)))
            result[cluster] = max(result[cluster], nearer)
    return result


def overlapping(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Where another centroid could be as near, with room for rounding."""
    return upper * (1 + 1e-9) + 1e-6 >= lower


def next_bounds(vectors: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray,
                before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, ...]:
    """Clusters and bounds after the centroids moved; only unclear vectors are compared."""
    drifts = np.sqrt(((after - before) ** 2).sum(axis=1))
    upper, lower = upper + drifts[cluster], lower - loosening(before, after, radii)[cluster]
    unclear = np.flatnonzero(overlapping(upper, lower))
    upper[unclear] = np.sqrt(((vectors[unclear] - after[cluster[unclear]]) ** 2).sum(axis=1))
    unclear = unclear[overlapping(upper[unclear], lower[unclear])]
    if len(unclear):
        cluster = cluster.copy()
        cluster[unclear], upper[unclear], lower[unclear] = nearest_two(vectors[unclear], after)
    return cluster, upper, lower


def in_batches(rows: DataFrame, step: Callable[..., tuple], schema: str, size: int) -> DataFrame:
    """Applies ``step`` to arrays of a table's columns; keeps ``vec_id`` and what ``schema`` names."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.compute.list_flatten(batch["components"]).to_numpy(zero_copy_only=False)
            others = [column.to_numpy(zero_copy_only=False) for column in batch.columns[2:]]
            found = step(flat.astype(np.int64).reshape(-1, size), *others)
            kept = {"vec_id": batch["vec_id"], "components": batch["components"]}
            kept |= dict(zip([name for name in names if name not in kept], map(pa.array, found)))
            yield pa.RecordBatch.from_pydict({name: kept[name] for name in names})

    return rows.mapInArrow(run, schema)


def cluster_vectors(spark: SparkSession, vectors: DataFrame, k: int = 8, rounds: int = 10,
                    size: int = 64, seed: int = 3) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance`` and each cluster's and all vectors' totals.

    Needs ``vec_id`` and ``embedding``; other columns are ignored.  Vectors of
    another size or with null or non-finite components take no part; repeated
    rows count each time, and null ids are allowed.  Components are scaled by
    1024, rounded down and held within 2^27.  With fewer than ``k`` vectors there
    are fewer clusters; without any the result is empty.

    Each round is a table written to the shared folder, which replaces the one
    before it, so a lost executor repeats only its part of the current round.
    """
    folder = None

    def written(rows: DataFrame) -> DataFrame:
        nonlocal folder
        replaced, folder = folder, new_run_folder(spark, "clusters")
        rows.write.parquet(folder)
        if replaced:
            remove_folder(spark, replaced)
        return spark.read.schema(rows.schema).parquet(folder)

    state = written(whole_vectors(vectors, size))
    centroids = first_centroids(state, k, seed)
    if not len(centroids):
        return spark.createDataFrame(
            [], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, "
            "inertia bigint, centroid_sha256 string")

    def first(own: np.ndarray) -> tuple:
        cluster, upper, lower = nearest_two(own, centroids)
        return cluster.astype(np.int32), upper, lower

    state = written(in_batches(state, first, STATE, size))
    sums = [F.sum(F.col("components")[i].cast("bigint")).alias(f"s{i}") for i in range(size)]
    for _ in range(rounds):
        after, radii = centroids.copy(), np.zeros(len(centroids))
        for row in state.groupBy("cluster").agg(
                F.count("*").alias("n"), F.max("upper").alias("radius"), *sums).collect():
            after[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
            radii[row["cluster"]] = row["radius"]
        if (after == centroids).all():
            break  # every further round would repeat this one

        def step(own, cluster, upper, lower, moved=(centroids, after, radii)) -> tuple:
            cluster, upper, lower = next_bounds(own, cluster, upper, lower, *moved)
            return cluster.astype(np.int32), upper, lower

        state = written(in_batches(state, step, STATE, size))
        centroids = after

    def distances(own, cluster, *_) -> tuple:
        return cluster, ((own - centroids[cluster]) ** 2).sum(axis=1)

    placed = in_batches(state, distances, "vec_id bigint, cluster int, distance bigint", size)
    totals = {row["cluster"]: int(row["total"]) for row in placed.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertia = min(LARGEST_LONG, sum(totals.values()))
    # One row per cluster.
    clusters = spark.createDataFrame(
        [(cluster, min(LARGEST_LONG, total), inertia,
          hashlib.sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
         for cluster, total in totals.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
