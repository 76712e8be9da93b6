"""Hard negatives for training embeddings, by slot-decomposed selection.

For every anchor and each of its best rows of the same label (its positives),
the best rows of other labels are wanted that score at most as much as the
positive, and not much less. The positives of an anchor thus ask about
overlapping ranges of scores. Their upper limits part the scores into slots that
do not overlap, so each task keeps a few rows for each slot, whatever the number
of positives. Put together from the highest slot down, the rows of an anchor are
in order, and the answer for a positive begins where its slot does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketwise.llm.texts import saved, unused_name
from bucketwise.storage import fresh_folder

SCALE, POSITIVES, NEGATIVES = 256, 5, 5
#: A negative scores from 80% to 100% of the positive.
LOW_PERCENT, HIGH_PERCENT = 80, 100
#: Anchors that are broadcast together; each takes a pass over all rows.
ANCHORS_AT_ONCE = 16_384
#: Components from this size on would carry scores beyond 64 bits.
TOO_LARGE = 1 << 27
_ROWS, _ANCHORS = 2048, 512  # scores computed at once


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` whole numbers; shorter ones end with zeros."""
    lengths = np.asarray(column.value_lengths(), dtype=np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[row[place < width], place[place < width]] = np.asarray(column.flatten(), dtype=np.int64)[place < width]
    return out


def _scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is used, and much quicker, where it is exact."""
    bound = int(np.abs(rows).max(initial=0)) * int(np.abs(anchors).max(initial=0)) * max(1, rows.shape[1])
    if bound < 1 << 53:
        return (rows.astype(np.float64) @ anchors.T.astype(np.float64)).astype(np.int64)
    return rows @ anchors.T


@dataclass
class Search:
    """Anchors, and the slots in which the best rows are looked for.

    Slot ``s`` of an anchor holds scores up to ``upper[s]`` and above
    ``upper[s + 1]``, but none below ``lower``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    upper: np.ndarray
    lower: np.ndarray
    same_label: bool
    keep: int


class _Best:
    """The best rows of each slot for some anchors, kept up to date batch by batch."""

    def __init__(self, search: Search, at: int):
        part = slice(at, at + _ANCHORS)
        self.search, self.at = search, at
        self.ids, self.labels, self.vectors = search.ids[part], search.labels[part], search.vectors[part]
        self.upper, self.lower = search.upper[part], search.lower[part].copy()
        self.last = np.full(self.upper.shape, np.iinfo(np.int64).min)  # least score kept in each full slot
        self.found = np.zeros((3, 0), dtype=np.int64)  # slot (numbered over all anchors), score, vec_id

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores, same = _scores(vectors, self.vectors), labels[:, None] == self.labels
        wanted = same & (ids[:, None] != self.ids) if self.search.same_label else ~same
        row, anchor = np.nonzero(wanted & (scores >= self.lower) & (scores <= self.upper[:, 0]))
        score = scores[row, anchor]
        slot = anchor * self.upper.shape[1] + (score[:, None] <= self.upper[anchor]).sum(axis=1) - 1
        good = score >= self.last.ravel()[slot]
        if not good.any():
            return
        found = np.concatenate([self.found, np.stack([slot, score, ids[row]])[:, good]], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        nth = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        full = nth == self.search.keep - 1
        self.last.ravel()[found[0, full]] = found[1, full]
        self.found = found[:, nth < self.search.keep]
        np.maximum(self.lower, self.last[:, -1], out=self.lower)

    def rows(self) -> pa.RecordBatch:
        anchor, slot = np.divmod(self.found[0], self.upper.shape[1])
        columns = [anchor + self.at, slot, self.found[1], self.found[2]]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor", "slot", "score", "vec_id"])


def _best_rows(rows: DataFrame, search: Search, label: str) -> DataFrame:
    """(anchor, slot, score, vec_id): the first ``search.keep`` rows of every slot, by score and then vec_id."""
    shared = rows.sparkSession.sparkContext.broadcast(search)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        best = [_Best(wanted, at) for at in range(0, len(wanted.ids), _ANCHORS)]
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                ids, labels, components = batch.slice(at, _ROWS).columns
                vectors = _matrix(components, wanted.vectors.shape[1])
                for b in best:
                    b.add(np.asarray(ids), np.asarray(labels), vectors)
        yield from (b.rows() for b in best)

    found = rows.select("vec_id", "label", "components").mapInArrow(select, "anchor long, slot long, score long, vec_id long")
    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    kept = saved(found.withColumn("place", place).where(F.col("place") <= search.keep).drop("place"), label)
    shared.destroy()
    return kept


def _for_anchors(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The hard negatives of some anchors, few enough for the driver."""
    anchors = anchors.combine_chunks()
    components = anchors["components"].combine_chunks()
    vectors = _matrix(components, int(np.asarray(components.value_lengths()).max(initial=0)))
    ids, labels = (np.asarray(anchors[c], dtype=np.int64) for c in ("vec_id", "label"))
    limits = np.iinfo(np.int64)
    everything = np.full((len(ids), 1), limits.max), np.full(len(ids), limits.min)
    found = _best_rows(rows, Search(ids, labels, vectors, *everything, same_label=True, keep=positives), "positives")

    best = found.orderBy("anchor", F.desc("score"), "vec_id").toArrow()
    anchor, score = np.asarray(best["anchor"]), np.asarray(best["score"])
    upper = np.full((len(ids), positives), limits.min)
    # floor(high * score / 100), and the least lower limit of all positives, in steps that stay within 64 bits
    upper[anchor, np.arange(len(anchor)) - np.searchsorted(anchor, anchor)] = score // 100 * high + score % 100 * high // 100
    lower = np.full(len(ids), limits.max)
    np.minimum.at(lower, anchor, -(-score // 100 * low + -score % 100 * low // 100))
    negative = _best_rows(rows, Search(ids, labels, vectors, upper, lower, same_label=False, keep=negatives), "negatives")

    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")))
    listed = negative.groupBy("anchor").agg(ordered.alias("negatives"))
    wide = lambda c: c.cast("decimal(38,0)")
    score, below = F.col("positive_score"), lambda n: -n["below"]
    from_slot = F.slice(F.filter("negatives", lambda n: wide(below(n)) * 100 <= wide(score) * high), 1, negatives)
    answer = F.filter(from_slot, lambda n: wide(below(n)) * 100 >= wide(score) * low)
    names = rows.sparkSession.createDataFrame(list(enumerate(ids.tolist())), "anchor long, anchor_id long")
    return (
        found.select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        .join(listed, "anchor")
        .select("anchor", "positive_id", "positive_score", F.posexplode(answer).alias("place", "negative"))
        .join(F.broadcast(names), "anchor")
        .select(
            "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
            "positive_score", (-F.col("negative.below")).alias("negative_score"),
        )
    )


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low: int = LOW_PERCENT,
    high: int = HIGH_PERCENT,
    scale: int = SCALE,
    *,
    vector: str = "embedding",
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and a vector, whose components become
    ``floor(scale * x)``; a score is the inner product with the anchor. Higher
    scores come first, then smaller vec_ids. An anchor's positives are its first
    ``positives`` rows of the same label and another vec_id. For each, the first
    ``negatives`` rows of other labels between ``low`` and ``high`` hundredths
    of its score are returned, or as many as there are. Where none is, the
    positive has no row.

    Rows take no part if vec_id, label, vector or a component is null, or a
    component is not finite or ``2^27`` or more after scaling. A shorter vector
    counts as if zeros followed. Repeated rows count each time, as anchors too.
    Further columns play no part, and an empty table gives an empty one.
    """
    values = F.col(f"`{vector}`")
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < TOO_LARGE))
    whole = F.transform(values, lambda x: F.floor(x.cast("double") * scale)).cast("array<int>")
    chosen = unused_name("is_anchor", vectors.columns)
    marked = vectors.withColumn(chosen, F.coalesce(is_anchor, F.lit(False)))
    rows = saved(
        marked.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & values.isNotNull() & usable).select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("components"), F.col(chosen).alias("is_anchor")
        ),
        "labelled-vectors",
    )
    anchors = rows.where("is_anchor")
    parts = max(1, -(-anchors.count() // anchors_at_once))
    path = fresh_folder(rows.sparkSession, "hard-negatives")
    for part in range(parts):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).drop("is_anchor").toArrow()
        result = _for_anchors(rows, some, positives, negatives, low, high)
        result.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(result.schema).parquet(path)
