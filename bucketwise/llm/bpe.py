"""Byte-level BPE from a table of ranks.

A word that is itself a token is found at once through a minimal perfect hash:
a function without collisions that sends the vocabulary's n tokens to the n
slots of one table. Other words start as single bytes in a linked list; a heap
gives the neighbours with the lowest merged rank, which are joined until none
of the remaining pairs is a token.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from bucketwise.llm.texts import map_texts

#: How text is parted before merging: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words whose ids an encoder remembers before it starts afresh: as many as fit a dictionary of 2**19 places.
REMEMBERED_WORDS = 349_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token to id, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class PerfectHash:
    """Slots 0 to n-1 for n different keys, by hash and displacement.

    Keys are thrown into small buckets. Largest first, each bucket gets the
    first displacement that sends its keys to free slots. A bucket of one key
    stores its slot outright, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        hashes = [xxh64_intdigest(k) for k in keys]
        buckets: list[list[int]] = [[] for _ in range(max(1, self.n // 3))]
        for i, h in enumerate(hashes):
            buckets[h % len(buckets)].append(i)
        self.shifts = [0] * len(buckets)
        self.keys: list[bytes | None] = [None] * self.n
        free = set(range(self.n))
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            members = buckets[b]
            if len(members) == 1:
                slots = [free.pop()]
                self.shifts[b] = -slots[0] - 1
            elif members:
                shift = 0
                while True:
                    slots = [self._displaced(hashes[i], shift) for i in members]
                    if len(set(slots)) == len(slots) and free.issuperset(slots):
                        break
                    shift += 1
                self.shifts[b] = shift
                free.difference_update(slots)
            for i, slot in zip(members, slots if members else ()):
                self.keys[slot] = keys[i]

    def _displaced(self, h: int, shift: int) -> int:
        return (((h ^ shift * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) >> 32) % self.n

    def slot(self, key: bytes) -> int:
        """The key's slot, or -1 for a key that is not in the table."""
        if not self.n:
            return -1
        h = xxh64_intdigest(key)
        shift = self.shifts[h % len(self.shifts)]
        slot = -shift - 1 if shift < 0 else self._displaced(h, shift)
        return slot if self.keys[slot] == key else -1


class BytePairEncoder:
    """Encodes and decodes with the given ranks; each single byte must have one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.ids = [ranks[k] for k in self.whole.keys]
        self.tokens = {i: t for t, i in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    @cached_property
    def numerals(self) -> dict[int, bytes]:
        """Each id in decimal with a comma after it."""
        return {i: b"%d," % i for i in self.tokens}

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word by joining its bytes, the pair of lowest rank (then leftmost) first."""
        rank, n = self.ranks.get, len(word)
        bits = n.bit_length()
        mask = (1 << bits) - 1
        ends = list(range(1, n + 1))  # where the part that starts here ends; 0: joined to the one before
        before = list(range(-1, n))
        # An entry is one number: rank, start and end of a pair, which sorts quicker than a tuple.
        heap = [((r << bits) + i << bits) + i + 2 for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i, end = entry >> bits & mask, entry & mask
            middle = ends[i]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two has been joined to something else since
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                after = ends[end]
                if (r := rank(word[i:after])) is not None:
                    heappush(heap, ((r << bits) + i << bits) + after)
            if i:
                left = before[i]
                if (r := rank(word[left:end])) is not None:
                    heappush(heap, ((r << bits) + left << bits) + end)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[word[i : ends[i]]])
            i = ends[i]
        return out

    def word(self, word: str) -> list[int]:
        """Ids of one match of the split pattern."""
        data = word.encode()
        slot = self.whole.slot(data)
        return [self.ids[slot]] if slot >= 0 else self.merge(data)

    def packed(self, text: str) -> bytes:
        """Ids of ``text`` as 32-bit integers one after the other; the ids of its words are remembered."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        words = self.split.findall(text)
        for word in set(words).difference(self.known):
            self.known[word] = array("i", self.word(word)).tobytes()
        return b"".join(map(self.known.__getitem__, words))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), dtype=np.int32).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _shared_encoder(docs: DataFrame, rank_file: str) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(BytePairEncoder(read_ranks(rank_file)))


def encode_texts(docs: DataFrame, rank_file: str, *, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The kept columns and ``ids``, the token ids of every text; a null or empty text has none.

    A kept column that is itself named ``ids`` gives way to them.
    ``rank_file`` is read by this process. The split pattern and the merges are
    those of the tiktoken library without special tokens.
    """
    coder = _shared_encoder(docs, rank_file)

    def compute(texts: pa.Array) -> dict[str, object]:
        ids = [coder.value.packed(t or "") for t in texts.to_pylist()]
        bounds = pa.array(np.cumsum([0, *(len(i) // 4 for i in ids)]), type=pa.int32())
        return {"ids": pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))}

    others = [c for c in keep if c.lower() != "ids"]
    return map_texts(docs, compute, {"ids": pa.list_(pa.int32())}, keep=others, text=text)


def round_trip_digests(docs: DataFrame, rank_file: str, *, text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every text encoded and decoded again.

    Null and empty texts have no tokens, and the digests of nothing. Repeated
    rows stay, texts of any length are encoded whole, further columns play no
    part, and an empty table gives an empty one.
    """
    shared = _shared_encoder(docs, rank_file)

    def compute(texts: pa.Array) -> dict[str, object]:
        coder = shared.value
        out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for t in texts.to_pylist():
            ids = coder.encode(t or "")
            numerals = b"".join(map(coder.numerals.__getitem__, ids))
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(hashlib.sha256(numerals[:-1]).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(coder.decode(ids)).hexdigest())
        return out

    fields = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return map_texts(docs, compute, fields, text=text)
