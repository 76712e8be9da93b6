"""Token ids of documents in ORC files, in document order.

Rows are spread over files by ranges of doc_id and sorted within each, so a
file, a stripe and a row group each cover a narrow range of ids. ORC packs the
ids by integer run-length encoding, keeps the least and greatest doc_id of each
row group in its row index and a Bloom filter of them beside it. Readers take
stripes in parallel, and a search for some documents skips the rest by metadata.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import WhitespaceSplit

from bucketwise.llm.pieces import piece_starts
from bucketwise.llm.texts import slices

END_OF_DOCUMENT = 0
ROWS_PER_INDEX_ENTRY = 1000
SCHEMA = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"

#: Bytes of text whose words are looked up together; one longer text comes alone, whole.
SLICE_BYTES = 16_000_000
#: Words that the tokenizer gets at once.
WORDS_AT_ONCE = 20_000
#: Pieces that are a single match of the splitting pattern: letters up to U+023F, digits or signs, and a space before.
_PLAIN = r"^ ?([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{23F}]+|[0-9]+|[!-/:-@\[-`{-~]+)$"


def _byte_letters() -> str:
    """The letter that byte-level BPE writes for each byte: itself if it can be seen, else one from U+0100 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in seen else next(others)) for b in range(256))


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), type=pa.int32()), pa.array(values))


class TextEncoder:
    """Ids of whole texts by a byte-level BPE vocabulary; each distinct piece of some texts is encoded once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        definition = json.loads(tokenizer_json)
        splitter = definition.get("pre_tokenizer") or {}
        if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True) or splitter.get("add_prefix_space"):
            raise ValueError("the vocabulary must be byte-level BPE that splits text before each space")
        if definition.get("normalizer"):
            raise ValueError("the vocabulary must not change text before encoding it")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # Takes words in byte letters, parted by spaces. They are distinct, so that a cache would only cost time.
        model = {k: v for k, v in definition["model"].items() if k != "type" and v is not None}
        model["merges"] = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.words = Tokenizer(BPE(**model, cache_capacity=0))
        self.words.pre_tokenizer = WhitespaceSplit()
        letters = _byte_letters()
        self.knows_all_bytes = model["vocab"].keys() >= set(letters)
        self.letters = np.array([ord(c) for c in letters], dtype="<u4")
        self.letters[ord("\n")] = ord(" ")
        self.token_bytes = np.zeros(max(model["vocab"].values()) + 1, dtype=np.int64)
        for token, i in model["vocab"].items():
            self.token_bytes[i] = len(token)

    def _plain_ids(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each line has, and all ids. A word ends where its tokens have as many bytes."""
        data = np.frombuffer(words.encode(), dtype=np.uint8)
        text = self.letters[data].tobytes().decode("utf-32-le")
        ids = np.array(self.words.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int32)
        breaks = np.append(np.flatnonzero(data == ord("\n")), len(data))
        last = np.searchsorted(np.cumsum(self.token_bytes[ids]), breaks - np.arange(len(breaks)))
        return np.diff(last, prepend=-1), ids

    def _piece_ids(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of each piece."""
        plain = np.asarray(pc.match_substring_regex(pieces, _PLAIN)) & self.knows_all_bytes
        words = pieces.filter(pa.array(plain))
        groups = pa.array([*range(0, len(words), WORDS_AT_ONCE), len(words)], type=pa.int32())
        found = [self._plain_ids(w) for w in pc.binary_join(pa.ListArray.from_arrays(groups, words), "\n").to_pylist()]
        others = self.tokenizer.encode_batch_fast(pieces.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)
        found += [(np.array([len(o)]), np.array(o.ids, dtype=np.int32)) for o in others]
        place = np.empty(len(pieces), dtype=np.int64)
        place[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(pieces))
        return _lists(*map(np.concatenate, zip(*found))).take(pa.array(place))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text and the end of the document; that alone for a null or empty text."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
        end = pa.array([[END_OF_DOCUMENT]], type=pa.list_(pa.int32()))
        if bounds[0] == bounds[-1]:
            return end.take(pa.array(np.zeros(len(texts), dtype=np.int64)))
        text = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        starts = piece_starts(text, bounds)
        cuts = pa.py_buffer(np.append(starts, len(text)).astype(np.int32))
        pieces = pa.StringArray.from_buffers(len(starts), cuts, pa.py_buffer(text)).dictionary_encode()
        ids = pa.concat_arrays([self._piece_ids(pieces.dictionary), end])
        before = np.searchsorted(starts, bounds[1:])  # pieces up to the end of each text
        parts = ids.take(pa.array(np.insert(np.asarray(pieces.indices), before, len(ids) - 1)))
        ends = np.asarray(parts.offsets)[before + np.arange(1, len(texts) + 1)]
        return _lists(np.diff(ends, prepend=0), np.asarray(parts.values))


_encoders: dict[str, TextEncoder] = {}  # while the Python worker lives


def _encoder_of(tokenizer_json: str) -> TextEncoder:
    """The worker's encoder. Only functions of the module reach its ``_encoders``: those sent to tasks get a copy."""
    if tokenizer_json not in _encoders:
        _encoders[tokenizer_json] = TextEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, text: str = "text") -> None:
    """Encode every text of ``docs`` and write the ids to new ORC files under ``path``.

    ``tokenizer_file`` is a byte-level BPE vocabulary of the tokenizers library,
    read by this process. Each document ends with id 0; a null or empty text is
    that id alone. Null doc_ids come first; rows of one doc_id keep their input
    order, and may lie in neighbouring files.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(json.dumps(json.load(f), ensure_ascii=False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder_of(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, length in slices(batch, batch.column(1), SLICE_BYTES):
                doc_ids, texts = batch.slice(at, length).columns
                ids = encoder.encode(texts)
                ends = np.asarray(ids.offsets).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(length, part, dtype=np.int32)), doc_ids, pa.array(start + ends[:-1]), pa.array(np.diff(ends)), ids],
                    names=["part", "doc_id", "start_in_part", "n_tokens", "ids"],
                )
                start += int(ends[-1])
        pa.default_memory_pool().release_unused()  # the worker lives on for other tasks

    rows = docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string").alias("text"))
    order = ["doc_id", "input_order"]
    ranged = rows.withColumn("input_order", F.monotonically_increasing_id()).repartitionByRange(*order)
    encoded = ranged.sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(encode, SCHEMA)
    writer = encoded.write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
    writer.option("orc.row.index.stride", str(ROWS_PER_INDEX_ENTRY)).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids); ``start`` counts the ids of all documents before.

    The files hold starts within each part. The parts' totals, a row for each
    file, are added up and joined to them.
    """
    files = spark.read.schema(SCHEMA).orc(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    joined = files.join(F.broadcast(bases), "part")
    return joined.select("doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of rows with ids; the checksum is over 32-bit little-endian ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, starts, ids = batch.columns
            flat = np.asarray(ids.flatten()).astype("<u4", copy=False)
            bounds = np.cumsum(np.concatenate([[0], np.asarray(ids.value_lengths())])).tolist()
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(bounds, bounds[1:])]
            sizes = pa.array(np.diff(bounds), type=pa.int64())
            yield pa.RecordBatch.from_arrays(
                [doc_ids, starts, sizes, pa.array(crc, type=pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return tokens.select("doc_id", "start", "ids").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
