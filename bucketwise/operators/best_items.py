"""Each user's items with the highest factor scores, exactly and without pairing all users with all items.

A score, the scalar product of two factor rows, is at most the product of their
norms. Items are therefore taken by falling norm, and a user is finished once no
later item can reach the last place of the list found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketwise.operators.index import dense_index
from bucketwise.operators.reuse import checkpoint_table

#: Items that are sent to all tasks together; more of them are taken in turns.
ITEMS_AT_ONCE = 200_000
#: Users and items in one matrix product.
USERS_IN_BLOCK, ITEMS_IN_BLOCK = 1024, 1024
#: Far above the rounding error of a scalar product, as a share of the norms' product.
MARGIN = 1e-9


@dataclass
class Items:
    """Items by falling norm."""

    ids: np.ndarray
    factors: np.ndarray
    norms: np.ndarray


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int, kind: type = np.float64) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(rows, len(flat) // max(1, rows))


def _items(table: pa.Table) -> Items:
    ids, factors = table["id"].to_numpy().astype(np.int64), _matrix(table["features"], len(table))
    norms = np.sqrt((factors**2).sum(axis=1))
    order = np.lexsort((ids, -norms))
    return Items(ids[order], factors[order], norms[order])


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Scalar products row by row, summed in one fixed order, so that equal factors give equal scores."""
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k] * b[:, k]
    return total


def improve(users: np.ndarray, ids: np.ndarray, scores: np.ndarray, items: Items) -> np.ndarray:
    """Bring each user's list (a row of ``ids`` and ``scores``, best first) up to date with ``items``.

    Free places have the score -inf. Returns which users a later item, of no
    larger norm than the last one here, could still concern.
    """
    top, norms = ids.shape[1], np.sqrt((users**2).sum(axis=1))
    for at in range(0, len(items.ids), ITEMS_IN_BLOCK):
        reach = norms * items.norms[at] * (1 + MARGIN)
        unfinished = np.flatnonzero(scores[:, -1] <= reach)
        if not len(unfinished):
            break
        # The fast product only rules items out; _scores decides among the rest.
        rough = users[unfinished] @ items.factors[at : at + ITEMS_IN_BLOCK].T
        least = scores[unfinished, -1]
        if rough.shape[1] >= top and np.isneginf(least).any():
            least = np.maximum(least, np.partition(rough, -top, axis=1)[:, -top])
        row, column = np.nonzero(rough >= (least - MARGIN * reach[unfinished])[:, None])
        owner = np.concatenate([np.repeat(unfinished, top), unfinished[row]])
        item = np.concatenate([ids[unfinished].ravel(), items.ids[at + column]])
        score = np.concatenate([scores[unfinished].ravel(), _scores(users[unfinished[row]], items.factors[at + column])])
        order = np.lexsort((item, -score, owner))
        best = order[np.searchsorted(owner[order], unfinished)[:, None] + np.arange(top)]
        ids[unfinished], scores[unfinished] = item[best], score[best]
    return scores[:, -1] <= norms * items.norms[-1] * (1 + MARGIN)


def best_items(users: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """(user, item, rank, score) of the ``top`` items with the highest scores for every user.

    Both tables have an integer ``id`` and ``features``, an array of numbers.
    Items with equal scores are ranked by id.
    """
    norm = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    by_norm = dense_index(items.select("id", "features", (-norm).alias("order")), ["order", "id"], "place")
    n_items = by_norm.count()
    lists = users.select(
        F.col("id").cast("long"), "features", F.lit(True).alias("unfinished"),
        F.array().cast("array<long>").alias("items"), F.array().cast("array<double>").alias("scores"),
    )
    for start in range(0, n_items, ITEMS_AT_ONCE):
        part = by_norm.where((F.col("place") >= start) & (F.col("place") < start + ITEMS_AT_ONCE))
        shared = users.sparkSession.sparkContext.broadcast(_items(part.select("id", "features").toArrow()))
        lists = lists.mapInArrow(_improver(shared, top, min(top, start)), lists.schema)
        if start + ITEMS_AT_ONCE < n_items:
            lists = checkpoint_table(lists)
            if lists.where("unfinished").isEmpty():
                break
    places = lists.select(F.col("id").alias("user"), F.posexplode(F.arrays_zip("items", "scores")).alias("place", "found"))
    return places.select(
        "user", F.col("found.items").alias("item"), (F.col("place") + 1).alias("rank"), F.col("found.scores").alias("score")
    )


def _improver(shared, top: int, filled: int):
    """A function over batches of users whose lists have ``filled`` items so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        now = min(top, filled + len(items.ids))
        for whole in batches:
            for at in range(0, whole.num_rows, USERS_IN_BLOCK):
                batch = whole.slice(at, USERS_IN_BLOCK)
                n = batch.num_rows
                ids, scores = np.full((n, top), np.iinfo(np.int64).max), np.full((n, top), -np.inf)
                ids[:, :filled] = _matrix(batch["items"], n, np.int64)
                scores[:, :filled] = _matrix(batch["scores"], n)
                unfinished = improve(_matrix(batch["features"], n), ids, scores, items)
                ends = pa.array(np.arange(n + 1) * now, type=pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x[:, :now].ravel())) for x in (ids, scores)]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["features"], pa.array(unfinished), *lists], names=batch.schema.names)

    return run
