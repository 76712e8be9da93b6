"""Language of a text, by a string kernel and kernel ridge regression.

The kernel of two texts is the number of character n-grams, n from 1 to 3, that
occur in both (how often does not matter), over the geometric mean of the
numbers in each. A few hundred training texts serve as Nystroem landmarks: the
regression for each language against the rest is solved in the space that they
span. As the kernel is a scalar product of presence vectors, landmarks and
weights multiply out to one matrix, and a batch of texts is scored by a single
matrix product. A long text would hold nearly every n-gram of any language, so it
is scored in stretches, and their scores are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketwise.llm.texts import map_texts

LONGEST_NGRAM = 3
#: n-grams are hashed to this many places, a power of two.
PLACES = 1 << 13
#: Most characters in a stretch: even all different, their n-grams leave many places free.
STRETCH = 2000
TEXTS_PER_LANGUAGE = 400
#: Landmarks in all, unless there are so many languages that each needs its own.
LANDMARKS = 300
LANDMARKS_PER_LANGUAGE = 3
ROWS_AT_ONCE = 1024
RIDGE = 0.1
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def presence(chars: np.ndarray) -> np.ndarray:
    """Which places the n-grams of these code points hash to, as a row of zeros and ones."""
    out = np.zeros(PLACES, dtype=np.float32)
    for n in range(1, LONGEST_NGRAM + 1):
        if len(chars) >= n:
            h = np.full(len(chars) - n + 1, n, dtype=np.uint32)
            for i in range(n):
                h = h * np.uint32(0x9E3779B1) + chars[i : i + len(h)]
            out[(h * np.uint32(0x85EBCA6B)) >> np.uint32(32 - PLACES.bit_length() + 1)] = 1
    return out


def stretches(text: str) -> Iterator[np.ndarray]:
    """Presence rows of the text's stretches, which are about equally long and cover all its n-grams."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    n = max(1, -(-len(chars) // STRETCH))
    for i in range(n):
        yield presence(chars[len(chars) * i // n : len(chars) * (i + 1) // n + LONGEST_NGRAM - 1])


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=-1, keepdims=True), 1))


def profile(text: str) -> np.ndarray:
    """The mean of the text's scaled presence rows; its scores are the means of the stretches' scores."""
    total, n = np.zeros(PLACES, dtype=np.float32), 0
    for row in stretches(text):
        total += _scaled(row)
        n += 1
    return total / n


def packed(row: np.ndarray) -> bytes:
    """A profile in about 1 KB: its largest value, and each place in 255ths of that."""
    largest = max(row.max(), np.float32(1e-9))
    return largest.astype("<f4").tobytes() + zlib.compress(np.rint(row * (255 / largest)).astype(np.uint8).tobytes(), 1)


def unpacked(rows: list[bytes]) -> np.ndarray:
    places = np.frombuffer(b"".join(zlib.decompress(r[4:]) for r in rows), dtype=np.uint8).reshape(-1, PLACES)
    return places * (np.frombuffer(b"".join(r[:4] for r in rows), dtype="<f4")[:, None] / np.float32(255))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  #: a column for each language

    def scores(self, profiles: np.ndarray) -> np.ndarray:
        """For rows of profiles, each language's regression value: near 1 for the right one, near -1 else."""
        return profiles @ self.weights


def fit(profiles: list[bytes], languages: list[str]) -> LanguageModel:
    """One-versus-rest kernel ridge regression over packed profiles with Nystroem landmarks.

    Every language gives the same number of landmarks, its first rows.
    """
    names, which = np.unique(np.array(languages, dtype=object), return_inverse=True)
    if not len(names):
        return LanguageModel([], np.zeros((PLACES, 0), dtype=np.float32))
    sizes = np.bincount(which)
    place = np.empty(len(which), dtype=np.int64)
    place[np.argsort(which, kind="stable")] = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chosen = place < max(LANDMARKS_PER_LANGUAGE, -(-LANDMARKS // len(names)))
    landmarks = unpacked([profiles[i] for i in np.flatnonzero(chosen)])
    left = RIDGE * (landmarks @ landmarks.T).astype(np.float64) + 1e-6 * np.eye(len(landmarks))
    right = np.zeros((len(landmarks), len(names)))
    for at in range(0, len(profiles), ROWS_AT_ONCE):
        kernel = (unpacked(profiles[at : at + ROWS_AT_ONCE]) @ landmarks.T).astype(np.float64)
        left += kernel.T @ kernel
        right += kernel.T @ np.where(which[at : at + ROWS_AT_ONCE, None] == np.arange(len(names)), 1.0, -1.0)
    return LanguageModel(names.tolist(), (landmarks.T @ np.linalg.solve(left, right)).astype(np.float32))


def train(labelled: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit on about ``TEXTS_PER_LANGUAGE`` texts of every language, or all that it has.

    The sample is drawn by a hash of ``key``. Whole texts are learned, each by
    the profile that it would be judged by. Only packed profiles reach the
    driver, mostly 1 KB each. Rows without language or letters are passed over.
    """
    columns = [F.col(c).alias(name) for c, name in ((key, "key"), (lang, "lang"), (text, "text"))]
    usable = labelled.select(*columns).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    shares = usable.groupBy("lang").agg((TEXTS_PER_LANGUAGE / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000
    sample = usable.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
    pack = lambda texts: {"profile": [packed(profile(t)) for t in texts.to_pylist()]}
    rows = map_texts(sample, pack, {"profile": pa.binary()}, keep=["lang", "key"]).orderBy(F.xxhash64("key"), "profile").collect()
    return fit([r["profile"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, *, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The kept columns, ``lang_pred`` and ``score`` between 0 and 1 for every text.

    A text that is null or has no letter, or a model without languages, gives
    ``und`` and 0. Repeated rows stay, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> dict[str, object]:
        names, values = shared.value.languages, texts.to_pylist()
        picked, score = [UNKNOWN] * len(values), [0.0] * len(values)
        known = [i for i, t in enumerate(values) if t and names and _LETTER.search(t)]
        for at in range(0, len(known), 256):
            part = known[at : at + 256]
            scores = shared.value.scores(np.stack([profile(values[i]) for i in part]))
            for i, best, value in zip(part, scores.argmax(axis=1), scores.max(axis=1)):
                picked[i], score[i] = names[best], min(1.0, max(0.0, (float(value) + 1) / 2))
        return {"lang_pred": picked, "score": score}

    return map_texts(docs, compute, {"lang_pred": pa.string(), "score": pa.float64()}, keep=keep, text=text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that is kept from training; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
