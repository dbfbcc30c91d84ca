"""Clusters of embeddings around centroids, in whole numbers, with few exact distances.

For points x and c and pivots p and q, Ptolemy's inequality gives
d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|.
Distances from points to pivots are computed once and kept with the points, so each
round gets a lower bound on every distance to a centroid from a few numbers.
Only centroids whose bound allows them to be nearest are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barograph.llm.frames import read_text_table, stage
from barograph.session import ship_barograph

SIZE = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
PIVOT_PAIRS = 6
LARGEST = 2**21
BLOCK_ROWS = 4096
# Far above the rounding error of a handful of double operations.
SLACK = 1e-12


def _numbers(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances from whole-number points to one centre."""
    gap = points - centre
    return np.einsum("ij,ij->i", gap, gap)


def pick_pivots(starts: np.ndarray) -> np.ndarray:
    """Up to ``PIVOT_PAIRS`` pairs of the starting centroids: the widest pair, then the widest of the others."""
    apart = np.stack([squared_distances(starts, s) for s in starts])
    pairs = []
    while len(pairs) < PIVOT_PAIRS and apart.max(initial=0) > 0:
        p, q = np.unravel_index(apart.argmax(), apart.shape)
        pairs.append(starts[[p, q]])
        apart[[p, q]] = 0
        apart[:, [p, q]] = 0
    return np.concatenate(pairs) if pairs else np.zeros((0, starts.shape[1]), np.int64)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from each point to each pivot."""
    return np.sqrt(np.stack([squared_distances(points, p) for p in pivots], axis=1)) if len(pivots) else np.zeros((len(points), 0))


def lower_bounds(to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each point and centre, a number that their squared distance doesn't fall below, rounding errors included."""
    bounds = np.zeros((len(to_pivots), len(centres)))
    from_centres = pivot_distances(centres, pivots)
    for p in range(0, len(pivots), 2):
        one = np.outer(to_pivots[:, p], from_centres[:, p + 1])
        two = np.outer(to_pivots[:, p + 1], from_centres[:, p])
        width = np.sqrt(squared_distances(pivots[p : p + 1], pivots[p + 1])[0])
        np.maximum(bounds, (np.abs(one - two) - SLACK * (one + two)) / width, out=bounds)
    return bounds * bounds * (1 - SLACK)


def nearest_centres(points: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centre; of equally near ones, the smallest number."""
    bounds = lower_bounds(to_pivots, centres, pivots)
    nearest = bounds.argmin(axis=1)
    gap = points - centres[nearest]
    least = np.einsum("ij,ij->i", gap, gap)
    tried = nearest.copy()
    for number, centre in enumerate(centres):
        open_rows = np.flatnonzero((bounds[:, number] <= least) & (tried != number))
        distance = squared_distances(points[open_rows], centre)
        better = (distance < least[open_rows]) | ((distance == least[open_rows]) & (number < nearest[open_rows]))
        nearest[open_rows[better]], least[open_rows[better]] = number, distance[better]
    return nearest, least


def whole_number_points(vectors: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """Vectors (vec_id, embedding) of ``size`` finite components as points, each component x as floor(scale * x).

    Other vectors are left out, and so are those with a component of 2**21 or more in
    size: their squared distances don't fit a long.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter((F.size("embedding") == size) & sound).select("vec_id", whole.alias("point"))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points with the smallest hashes of ``seed:vec_id``; there are at most ``clusters``."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = points.select("point", order.alias("hash")).orderBy("hash", "point").limit(clusters).collect()
    return np.array([r["point"] for r in rows], np.int64)


_POINTS = pa.schema([("vec_id", pa.int64()), ("point", pa.list_(pa.int64())), ("to_pivots", pa.list_(pa.float64()))])
_SUMS = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])
_NEAREST = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])


def _lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column of lists."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(ends, matrix.ravel())


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def with_pivot_distances(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Points with their distances to the pivots, staged for all rounds."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            kept = pivot_distances(_numbers(block["point"]), pivots)
            yield pa.RecordBatch.from_arrays([block["vec_id"], block["point"], _lists(kept)], schema=_POINTS)

    return stage(points.mapInArrow(measure, from_arrow_schema(_POINTS)), "points")


def assign_points(points: DataFrame, centres: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """Each point's cluster and squared distance."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            nearest, least = nearest_centres(_numbers(block["point"]), _numbers(block["to_pivots"]), centres, pivots)
            yield pa.RecordBatch.from_arrays([block["vec_id"], pa.array(nearest.astype(np.int32)), pa.array(least)], schema=_NEAREST)

    return points.mapInArrow(assign, from_arrow_schema(_NEAREST))


def move_centres(points: DataFrame, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every centre that has points at the floor of their mean, the others where they were.

    Each task sums its own points, so a row per task and cluster is shuffled.
    """

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for block in _blocks(batches):
            own = _numbers(block["point"])
            nearest, _ = nearest_centres(own, _numbers(block["to_pivots"]), centres, pivots)
            for number in np.unique(nearest):
                sums[number] += own[nearest == number].sum(axis=0)
            n += np.bincount(nearest, minlength=len(centres))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centres), dtype=np.int32)), pa.array(n), _lists(sums)], schema=_SUMS)

    per_task = points.mapInArrow(add_up, from_arrow_schema(_SUMS)).filter("n > 0")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    means = per_task.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(exact("n").alias("n"), exact("col").alias("total"))
    moved = centres.copy()
    for r in means.collect():
        moved[r["cluster"], r["pos"]] = int(r["total"]) // int(r["n"])
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE, seed: int = 1) -> DataFrame:
    """Cluster of each usable vector (see :func:`whole_number_points`), with its squared distance and its centroid.

    Centroids start as the vectors with the smallest hashes of their ids and move ``rounds``
    times.  Also gives the distances summed over the cluster and over all vectors, null where
    they don't fit a long.  Repeated rows count each time; with fewer vectors than
    ``clusters`` there are as many clusters as vectors.
    """
    spark = vectors.sparkSession
    ship_barograph(spark)
    points = whole_number_points(vectors, size, scale)
    centres = first_centroids(points, clusters, seed)
    if not len(centres):
        centres = np.zeros((1, size), np.int64)
    pivots = pick_pivots(centres)
    points = with_pivot_distances(points, pivots)
    for _ in range(rounds):
        centres = move_centres(points, centres, pivots)
    nearest = stage(assign_points(points, centres, pivots), "clusters")
    sums = {r["cluster"]: int(r["total"]) for r in nearest.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fit = lambda x: x if x < 2**63 else None
    about = [(number, fit(total), fit(sum(sums.values())), centres[number].tolist()) for number, total in sums.items()]
    clusters_seen = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return nearest.join(F.broadcast(clusters_seen), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in clusters, with a digest of each centroid's components."""
    found = cluster_vectors(read_text_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
