"""Clusters and hard negatives of vectors against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from bucketwise.llm.centroid_clusters import cluster_vectors
from bucketwise.llm.hard_negatives import hard_negatives
from tests.llm.samples import rows

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, is_anchor int, components string"


def _table(spark, vectors: list[tuple]):
    return spark.createDataFrame([(*v, 1, 2, "x") for v in vectors], SCHEMA)


def _random_vectors(n: int, width: int, steps: int = 8, seed: int = 3) -> list[tuple]:
    """Coarse values, so that equal distances and scores are frequent."""
    draw = random.Random(seed)
    return [(i, [draw.randrange(-steps, steps) / 8 for _ in range(width)], draw.randrange(3)) for i in range(n)]


ODD = [
    (900, None, 1), (901, [], 1), (902, [0.5, None, 0.5, 0.5], 1), (903, [float("nan")] * 4, 0), (904, [float("inf")] * 4, 0),
    (905, [1e30] * 4, 2), (906, [0.5] * 4, None), (5, [0.25] * 4, 0), (5, [0.25] * 4, 0), (None, [0.125] * 4, 0),
]


def _clustered(vectors: list[tuple], k: int, updates: int, scale: int, width: int) -> list[tuple]:
    usable = lambda v: v is not None and len(v) == width and all(x is not None and abs(x) < 1e6 for x in v)
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, _ in vectors if usable(v)]
    draw = lambda row: (row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1])
    centres = [v for _, v in sorted(kept, key=draw)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(updates):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centres)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = lambda c: sum(d for _, g, d in found if c is None or g == c)
    digest = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    return [(i, c, d, inertia(c), inertia(None), digest(c)) for i, c, d in found]


@pytest.mark.parametrize("n", [0, 3, 300])
def test_clusters(spark, n):
    vectors = _random_vectors(n, 4) + (ODD if n else [])
    found = [tuple(r.values()) for r in rows(cluster_vectors(_table(spark, vectors).repartition(3), 5, 3, 64, 4))]
    key = lambda r: (r[0] is None, r)
    assert sorted(found, key=key) == sorted(_clustered(vectors, 5, 3, 64, 4), key=key)


def _mined(vectors: list[tuple], every: int, scale: int = 256) -> list[tuple]:
    usable = lambda i, v, label: None not in (i, v, label) and all(x is not None and abs(scale * x) < 1 << 27 for x in v)
    kept = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in vectors if usable(i, v, label)]
    out = []
    for anchor, a, label in kept:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in kept)
        for below, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -below <= 100 * -s[0] <= 100 * -below][:5]
            out += [(anchor, positive, rank, i, -below, -n) for rank, (n, i, _) in enumerate(hard, 1)]
    return out


@pytest.mark.parametrize("anchors_at_once", [7, 1000])
def test_hard_negatives(spark, anchors_at_once):
    vectors = _random_vectors(3000, 4, seed=8) + ODD
    table = _table(spark, vectors).repartition(3)
    found = hard_negatives(table, table["vec_id"] % 100 == 0, anchors_at_once=anchors_at_once)
    assert sorted(tuple(r.values()) for r in rows(found)) == sorted(_mined(vectors, 100))


def test_large_components_are_multiplied_exactly(spark):
    vectors = [(0, [3e5, 0.01], 0), (1, [3e5, 1.0], 0), (2, [3e5, 0.5], 1), (3, [3e5, 0.25], 1), (4, [3e5, 0.26], 1)]
    table = _table(spark, vectors)
    found = [tuple(r.values()) for r in rows(hard_negatives(table, table["vec_id"] == 0))]
    assert sorted(found) == sorted(_mined(vectors, 100)) and len(found) == 3


def test_no_anchors_and_no_rows(spark):
    table = _table(spark, _random_vectors(10, 4))
    assert hard_negatives(table, table["vec_id"] < 0).count() == 0
    assert hard_negatives(table.limit(0), table["vec_id"] == 0).count() == 0
