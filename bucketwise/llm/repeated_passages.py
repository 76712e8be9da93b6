"""Removing passages that an earlier document already has.

A passage is a window of 50 consecutive words. Comparing all windows would
shuffle one row for nearly every word, so a count-min sketch comes first:

1. Every window has an anchor, the least hash of the 8-word runs in it. Equal
   windows have equal anchors, and neighbouring windows mostly share one, so a
   document has few. The sketch counts in how many documents each anchor
   occurs. Counts of partitions are merged by cell; a cell that several
   anchors share only counts too much, so no repeated window is lost.
2. Windows whose anchor may be in two documents are grouped exactly. Neighbours
   with one anchor travel as a block. Whole equal blocks, which copies of
   documents consist of, are settled as such; only blocks that share an anchor
   but differ are compared window by window, one copy of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bucketwise.llm.texts import map_texts, saved

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
#: Each of the sketch's two rows has 2 to this power cells, about eight for each
#: anchor within these limits. One bit a cell is broadcast: 256 MB at most. With
#: more anchors the sketch sorts out less, and the result stays the same.
LEAST_CELL_BITS, MOST_CELL_BITS = 16, 30
_BLOCK_BITS = 16  # of a cell's number, within a block of cells that one row packs

_M = 0x9E3779B97F4A7C15
_M_INVERSE = pow(_M, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _RunHashes:
    """64-bit hashes of any run of a text's words, from sums over its beginnings."""

    def __init__(self, words: list[bytes]):
        single = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(single * _powers(_M, len(words)), dtype=np.uint64)])
        self.shift = _powers(_M_INVERSE, len(words) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.shift[starts] * _MIX
        return mixed ^ (mixed >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    n, covered = len(values) - width + 1, 1
    while 2 * covered <= width:
        values, covered = np.minimum(values[:-covered], values[covered:]), 2 * covered
    return np.minimum(values[:n], values[width - covered : width - covered + n])


def window_anchors(words: list[bytes], window: int) -> tuple[_RunHashes, np.ndarray] | None:
    """Hashes of the words' runs, and the anchor of every window; None for texts shorter than a window."""
    if len(words) < window:
        return None
    runs, size = _RunHashes(words), min(ANCHOR_WORDS, window)
    starts = np.arange(len(words) - size + 1)
    return runs, _least(runs.of(starts, starts + size), window - size + 1) * _MIX


def _words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def _anchor_sketch(docs: DataFrame, window: int) -> tuple[int, Broadcast]:
    """Bits per cell number, and for both rows of the sketch which cells count two documents or more."""

    def anchors(texts: pa.Array) -> dict[str, object]:
        found = [window_anchors(_words(t), window) for t in texts.to_pylist()]
        return {"anchors": [np.unique(f[1]).view(np.int64) if f else [] for f in found]}

    lists = saved(map_texts(docs, anchors, {"anchors": pa.list_(pa.int64())}, keep=[]), "anchors")
    n = lists.agg(F.sum(F.size("anchors"))).first()[0] or 0
    bits = min(MOST_CELL_BITS, max(LEAST_CELL_BITS, (8 * n).bit_length()))
    anchor = F.explode("anchors").alias("anchor")
    cells = F.explode(
        F.array(F.shiftrightunsigned("anchor", 64 - bits), F.col("anchor").bitwiseAND(F.lit((1 << bits) - 1)) + (1 << bits))
    )
    counted = lists.select(anchor).select(cells.alias("cell")).groupBy("cell").count().where("count > 1")
    block, place = F.shiftright("cell", _BLOCK_BITS), F.col("cell").bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)).cast("int")
    blocks = counted.groupBy(block.alias("block")).agg(F.collect_list(place).alias("places"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for places in batch.column(1):
                marks = np.zeros(1 << _BLOCK_BITS, dtype=bool)
                marks[np.asarray(places.values)] = True
                packed.append(np.packbits(marks, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["block", "bits"])

    sketch = np.zeros((2 << bits) // 8, dtype=np.uint8)
    size = (1 << _BLOCK_BITS) // 8
    for number, data in blocks.mapInArrow(pack, "block long, bits binary").toLocalIterator():
        sketch[number * size : (number + 1) * size] = np.frombuffer(data, dtype=np.uint8)
    return bits, docs.sparkSession.sparkContext.broadcast(sketch)


def _repeated(sketch: np.ndarray, bits: int, anchors: np.ndarray) -> np.ndarray:
    """Which anchors may be in two documents: both of their cells say so."""
    marked = lambda cells: (sketch[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0
    first = marked(anchors >> np.uint64(64 - bits))
    return first & marked((anchors & np.uint64((1 << bits) - 1)) + np.uint64(1 << bits))


def _blocks(docs: DataFrame, bits: int, sketch: Broadcast, window: int) -> DataFrame:
    """Neighbouring windows with one anchor that may be repeated: (doc_id, text_hash, start, size, anchor, block, windows)."""
    columns = {"start": pa.int64(), "size": pa.int64(), "anchor": pa.int64(), "block": pa.int64(), "windows": pa.list_(pa.int64())}

    def compute(texts: pa.Array) -> dict[str, object]:
        out: dict[str, list] = {c: [] for c in columns}
        for text in texts.to_pylist():
            row: dict[str, object] = {c: [] for c in columns}
            if found := window_anchors(_words(text), window):
                runs, anchors = found
                starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
                ends = np.r_[starts[1:], len(anchors)]
                some = _repeated(sketch.value, bits, anchors[starts])
                starts, ends = starts[some], ends[some]
                if len(starts):
                    each = np.arange(len(anchors))
                    windows = runs.of(each, each + window).view(np.int64)
                    row = {
                        "start": starts,
                        "size": ends - starts,
                        "anchor": anchors[starts].view(np.int64),
                        "block": runs.of(starts, ends + window - 1).view(np.int64),
                        "windows": [windows[a:b] for a, b in zip(starts, ends)],
                    }
            for c, v in row.items():
                out[c].append(v)
        return out

    lists = map_texts(docs, compute, {c: pa.list_(t) for c, t in columns.items()}, keep=["doc_id", "text_hash"])
    return lists.select("doc_id", "text_hash", F.inline(F.arrays_zip(*columns)).alias(*columns))


def _removed_windows(blocks: DataFrame) -> DataFrame:
    """(doc_id, text_hash, removed): for each text with windows to remove, their first words."""
    same = ["anchor", "size", "block"]
    # One copy of each different block, with the smallest document that has it.
    different = saved(
        blocks.groupBy(*same).agg(F.min("doc_id").alias("first"), F.first("windows").alias("windows")).where("first is not null"),
        "blocks",
    )
    several = saved(different.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    windows = different.join(several, "anchor", "left_semi").select(*same, "first", F.posexplode("windows").alias("at", "window"))
    earliest = saved(
        windows.groupBy("anchor", "window").agg(F.min("first").alias("earliest"), F.count("*").alias("n")).where("n > 1"), "earliest"
    )
    partly = (
        windows.join(earliest.drop("n"), ["anchor", "window"])
        .where("earliest < first")
        .groupBy(*same)
        .agg(F.collect_list("at").alias("places"))
    )
    settled = different.select(*same, "first").join(partly, same, "left")
    whole = F.col("doc_id") > F.col("first")
    places = F.when(whole, F.sequence(F.lit(0), F.col("size").cast("int") - 1)).otherwise(F.col("places"))
    removed = blocks.select("doc_id", "text_hash", "start", *same).join(settled, same).where(whole | F.col("places").isNotNull())
    starts = F.transform(places, lambda p: F.col("start") + p)
    return removed.groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list(starts)).alias("removed"))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, *, text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) per row of ``docs``.

    A word goes if it lies in a window of ``window`` words whose sequence also
    starts in a document with a smaller doc_id. Kept words are joined by single
    spaces. Repetition within one document stays, and so do the words of rows
    with a null doc_id, which are no source for others either. A null text has
    no words.
    """
    keyed = docs.select("doc_id", F.col(text).cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    bits, sketch = _anchor_sketch(keyed, window)
    blocks = saved(_blocks(keyed.where("doc_id is not null"), bits, sketch, window), "windows")
    removed = _removed_windows(blocks)
    whole = keyed.join(removed, ["doc_id", "text_hash"], "left").select("doc_id", "text", "removed")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts, starts = batch.columns
            n_words, n_removed, kept = [], [], []
            for text, removed in zip(texts.to_pylist(), starts):
                words = _words(text)
                n_words.append(len(words))
                if removed.is_valid:
                    at = np.unique(np.asarray(removed.values))
                    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    words = list(compress(words, (np.cumsum(change)[:-1] == 0).tolist()))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            counts = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([doc_ids, *counts, pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return whole.mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
