"""k-means over integer vectors with exact, repeatable centroids.

Components are rounded down to whole steps, so few different integers occur in
each dimension. A round tabulates the squared difference of each of them to each
centroid; the distances of a batch of vectors are then sums of looked-up numbers.
All arithmetic is on integers, so the result does not depend on how the rows are
spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketwise.llm.texts import saved

CLUSTERS, UPDATES, SCALE, DIMENSIONS = 16, 3, 64, 64
#: Components from this size on would carry squared distances beyond 64 bits.
TOO_LARGE = 1 << 27
_ROWS_AT_ONCE = 16_384


def _vectors(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.int64).reshape(len(column), -1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row its nearest centroid, of equally near ones the first, and the squared distance."""
    distances = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for values, centres in zip(vectors.T, centroids.T):
        levels, place = np.unique(values, return_inverse=True)
        table = (levels[:, None] - centres) ** 2
        distances += table[place]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(vectors)), best]


def integer_vectors(vectors: DataFrame, scale: int, dimensions: int, vector: str = "embedding") -> DataFrame:
    """(vec_id, components) of the rows with ``dimensions`` finite components, each times ``scale``, rounded down."""
    whole = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(f"`{vector}`", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < TOO_LARGE))
    kept = vectors.where((F.size(f"`{vector}`") == dimensions) & usable)
    return kept.select("vec_id", whole.cast("array<int>").alias("components"))


def _totals(kept: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """For each centroid with vectors their number and componentwise sums."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                vectors = _vectors(batch.column(0).slice(at, _ROWS_AT_ONCE))
                best, _ = nearest(vectors, centroids)
                counts += np.bincount(best, minlength=len(centroids))
                for c in np.unique(best):
                    sums[c] += vectors[best == c].sum(axis=0)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"]
        )

    parts = kept.select("components").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    added = parts.select("cluster", "n", F.posexplode("sums").alias("dimension", "part")).groupBy("cluster", "dimension")
    totals: dict[int, tuple[int, list[int]]] = {}
    for row in added.agg(exact("n").alias("n"), exact("part").alias("total")).orderBy("cluster", "dimension").collect():
        totals.setdefault(row["cluster"], (int(row["n"]), []))[1].append(int(row["total"]))
    return totals


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    updates: int = UPDATES,
    scale: int = SCALE,
    dimensions: int = DIMENSIONS,
    seed: int = 1,
    *,
    vector: str = "embedding",
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) per usable row.

    Components become ``floor(scale * x)``. The first centroids are the vectors
    with the smallest SHA-256 of ``seed:vec_id``. Each update assigns every
    vector to its nearest centroid (of equally near ones the first) and moves
    each centroid to its vectors' mean, rounded down; one without vectors stays.
    ``distance`` is the squared distance to the final centroid, the inertias are
    its sums over the cluster and over all rows, null beyond 64 bits.

    Rows are left out if the vector is null, has another length, or has a
    component that is null, not finite, or ``2^27`` or more after scaling.
    Repeated rows stay and count each time. A null vec_id is no first centroid
    unless nothing else is left. With fewer rows than ``clusters`` each is a
    centroid; an empty table gives an empty one. Only centroids and their
    totals reach the driver.
    """
    kept = saved(integer_vectors(vectors, scale, dimensions, vector), "integer-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "components").limit(clusters).collect()
    centroids = np.array([r["components"] for r in first], dtype=np.int64).reshape(len(first), dimensions)
    for _ in range(updates if first else 0):
        for c, (n, sums) in _totals(kept, centroids).items():
            centroids[c] = [s // n for s in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                ids, components = batch.slice(at, _ROWS_AT_ONCE).columns
                best, distance = nearest(_vectors(components), centroids)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(best.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
                )

    id_type = kept.schema["vec_id"].dataType.simpleString()
    assigned = saved(kept.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")
    ).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    digest = lambda centre: hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest()
    rows = [(c, fits(inertia[c]), fits(sum(inertia.values())), digest(centroids[c].tolist())) for c in sorted(inertia)]
    about = kept.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
