"""Centroid clustering against a plain computation with every distance."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from barograph.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, distance string, point int"


def plain_clusters(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    centres = [v for _, _, v in sorted((sha(f"1:{i}"), i, v) for i, v in kept)[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((distance(v, c), n) for n, c in enumerate(centres)) for _, v in kept]
    for _ in range(rounds):
        members = {}
        for (_, v), (_, n) in zip(kept, assign()):
            members.setdefault(n, []).append(v)
        centres = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c for n, c in enumerate(centres)]
    last = assign()
    inertia = {n: sum(d for d, m in last if m == n) for _, n in last}
    return sorted((i, n, d, inertia[n], sum(inertia.values()), centres[n]) for (i, _), (d, n) in zip(kept, last))


def found_clusters(spark, rows):
    given = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(4)
    return sorted(map(tuple, clusters.cluster_vectors(given).collect()))


def test_clusters_equal_comparing_every_distance(spark):
    rng = np.random.default_rng(13)
    middles = rng.normal(0, 0.2, (9, 64))
    vectors = (middles[rng.integers(0, 9, 400)] + rng.normal(0, 0.05, (400, 64))).astype(np.float32).tolist()
    rows = list(enumerate(vectors)) + [(1000 + k, vectors[3]) for k in range(60)]
    rows += [(2000, None), (2001, []), (2002, [0.5] * 63), (2003, [None] + [0.5] * 63), (2004, [math.nan] * 64), (2005, [math.inf] + [0.0] * 63), (2006, [0.0] * 64), (2007, [1000.0] * 64)]
    assert found_clusters(spark, rows) == plain_clusters(rows)


def test_few_equal_and_no_vectors(spark):
    for rows in ([(1, [0.25] * 64)] * 3, [(k, [0.25] * 64) for k in range(30)], [(1, [0.5] * 64), (2, [-0.5] * 64)], [(1, None)], []):
        assert found_clusters(spark, rows) == plain_clusters(rows)


def test_bounds_never_exceed_distances_and_spare_work():
    rng = random.Random(14)
    points = np.array([[rng.randint(-40, 40) + 60 * (k % 8 == d % 8) for d in range(64)] for k in range(500)], np.int64)
    centres = points[:16]
    pivots = clusters.pick_pivots(centres)
    bounds = clusters.lower_bounds(clusters.pivot_distances(points, pivots), centres, pivots)
    exact = np.stack([clusters.squared_distances(points, c) for c in centres], axis=1)
    assert (bounds <= exact).all()
    assert (bounds > exact.min(axis=1, keepdims=True)).mean() > 0.3
