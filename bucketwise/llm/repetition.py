"""Repeated passages within a text, by suffix arrays of words.

The suffixes of a text's words are sorted. Each one's longest common prefix
with its neighbours in that order is the longest passage that starts there and
comes again in the text. Together these intervals cover every maximal repeated
passage, so the union of their spans gives the repeated part of the text.
Many texts are sorted at once as numpy arrays; a text never matches another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketwise.llm.texts import map_texts, unused_name

#: Shortest repeated passage that counts, in words.
MIN_REPEAT_WORDS = 5
#: Texts with fewer words, or a larger percentage of them in repeated passages, are rejected.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Longest repeated passage that a text may have, in words. Licences, manuals and
#: prose that pass the other rules stay below it; a passage pasted twice does not,
#: also where it is too small a part of the text for the percentage.
MAX_REPEAT_WORDS = 50
SYMBOLS = b"#*$%&|<>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, parted by ASCII white space, and for each the number of its text."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    owners = np.repeat(np.arange(len(texts)), np.asarray(lists.value_lengths()))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), owners[np.asarray(real)]


class _RunHashes:
    """Hashes of any run of numbers, from sums over its beginnings."""

    FACTOR = 0x9E3779B97F4A7C15

    def __init__(self, numbers: np.ndarray):
        spread = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        spread = (spread ^ (spread >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        spread ^= spread >> np.uint64(32)
        powers = lambda base: np.cumprod(np.full(len(numbers), base, dtype=np.uint64))
        self.back = powers(pow(self.FACTOR, -1, 1 << 64))
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(spread * powers(self.FACTOR))])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]


def longest_repeats(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that comes again in the same text.

    ``words`` holds small numbers, equal for equal words; ``owners``, in
    ascending order, the text of each word. Ranks of suffixes by their first
    1, 2, 4, ... words give their order; common prefixes of neighbours are then
    found by 64-bit hashes of runs. Memory grows with the words alone.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    ends = np.searchsorted(owners, owners, side="right")
    key = owners.astype(np.int64) * (int(words.max()) + 1) + words
    active, old = np.arange(n), np.zeros(n, dtype=np.int64)
    ranks = np.full(n + 1, -1, dtype=np.int64)
    width = 0  # words that the ranks tell apart so far
    while True:
        order = np.argsort(key, kind="stable")
        active, old, key = active[order], old[order], key[order]
        # Suffixes with one old rank fill the places from that rank on.
        places = np.arange(len(active))
        first_of_old = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], places, 0))
        first_of_new = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], places, 0))
        ranks[active] = old + first_of_new - first_of_old
        width = max(1, 2 * width)
        shared = np.bincount(first_of_new, minlength=len(active))[first_of_new] > 1
        active = active[shared]
        if not len(active):
            break
        old = ranks[active]
        after = active + width
        key = old * (n + 2) + np.where(after < ends[active], ranks[np.minimum(after, n)] + 1, 0)
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[ranks[:n]] = np.arange(n)

    common = np.zeros(n + 1, dtype=np.int64)  # between the suffixes at places i - 1 and i
    alike = (words[suffixes[1:]] == words[suffixes[:-1]]) & (owners[suffixes[1:]] == owners[suffixes[:-1]])
    pairs = np.flatnonzero(alike) + 1
    a, b = suffixes[pairs - 1], suffixes[pairs]
    length = np.zeros(len(pairs), dtype=np.int64)
    hashes, room = _RunHashes(words), ends[a] - np.maximum(a, b)
    while width:
        some = np.flatnonzero(length + width <= room)
        x, y = a[some] + length[some], b[some] + length[some]
        length[some] += width * (hashes.of(x, x + width) == hashes.of(y, y + width))
        width //= 2
    common[pairs] = length
    out = np.empty(n, dtype=np.int64)
    out[suffixes] = np.maximum(common[:-1], common[1:])
    return out


def _per_text(values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owners, weights=values, minlength=n).astype(np.int64)


def _measure(texts: pa.Array, min_repeat_words: int, max_repeat_words: int) -> dict[str, object]:
    n = len(texts)
    words, owners = split_words(texts)
    n_words = np.bincount(owners, minlength=n)
    repeats = longest_repeats(np.asarray(words.dictionary_encode().indices), owners)
    starts = np.flatnonzero(repeats >= min_repeat_words)
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + repeats[starts], minlength=len(words) + 1)
    covered = _per_text(np.cumsum(change)[:-1] > 0, owners, n)
    longest = np.zeros(n, dtype=np.int64)
    np.maximum.at(longest, owners[starts], repeats[starts])
    symbols, again = [], []
    for data in (t.encode() if t else b"" for t in texts.to_pylist()):
        symbols.append(len(data) - len(data.translate(None, SYMBOLS)))
        lines = [line for line in data.split(b"\n") if line.strip()]
        again.append(len(lines) - len(set(lines)))
    failed = (n_words < MIN_WORDS) | (100 * covered > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": _per_text(np.asarray(pc.utf8_length(words)), owners, n),
        "n_symbols": symbols,
        "n_dup_lines": again,
        "n_repeat_words": covered,
        "base_failed": failed,
        "kept": ~failed & (longest <= max_repeat_words),
        "longest_repeat": longest,
    }


_FIELDS = {k: pa.int64() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")} | {
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
    "longest_repeat": pa.int64(),
}


def repetition_report(
    docs: DataFrame,
    min_repeat_words: int = MIN_REPEAT_WORDS,
    max_repeat_words: int = MAX_REPEAT_WORDS,
    *,
    keep: tuple[str, ...] = ("doc_id",),
    into: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated words per text, and whether to keep it.

    A text is kept if it has ``MIN_WORDS`` words, at most
    ``MAX_REPEATED_PERCENT`` percent of them in passages of
    ``min_repeat_words`` or more that come again, and no repeated passage of
    over ``max_repeat_words``. A null text has no words.
    """
    compute = lambda texts: _measure(texts, min_repeat_words, max_repeat_words)
    return map_texts(docs, compute, _FIELDS, keep=keep, into=into, text=text)


def drop_repetitive(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts pass, with their columns unchanged."""
    extra = unused_name("repetition", docs.columns)
    judged = repetition_report(docs, keep=tuple(docs.columns), into=extra, text=text)
    return judged.where(F.col(f"`{extra}`.kept")).select(*[F.col(f"`{c}`") for c in docs.columns])
