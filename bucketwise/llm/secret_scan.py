"""Credentials in text: fixed patterns, and values that would be hard to guess.

Patterns find assignments, access keys and long hexadecimal strings. Beside
them, every value that stands in a credential context (``pwd: ...``,
``passphrase is ...``) is priced by the number of guesses an attacker would
need: dynamic programming finds the cheapest way to build the value from ordinary
words, dates, repeats, keyboard walks and single characters. Values above a
limit are secrets; placeholders such as ``changeme`` are cheap and stay.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping
from math import expm1, inf, log, log10

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketwise.llm.texts import map_texts, unused_name

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What comes before a value that someone may have meant to keep secret.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private)[_\x20-]?key|credentials?)"""
    r"""["']?\x20{0,3}([:=]|=>|\bis\b)\x20{0,3}["']?([^\s"'<>]+)""",
    re.ASCII | re.IGNORECASE,
)
_CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "key", "credential")
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "guess")
#: Values that take fewer guesses than ten to this power are no secrets.
MIN_LOG10_GUESSES = 10.0

#: A value of letters alone after "is" is mostly a word of a sentence, and takes more guesses to be a secret.
MIN_LOG10_GUESSES_IN_PROSE = 14.0

#: Words that often stand in passwords and placeholders, the most common first.
COMMON_WORDS = """
password pass admin user login welcome letmein secret test example changeme default master hello love monkey dragon
sunshine princess football baseball shadow superman batman michael jordan summer winter spring autumn monday friday
january march april june july august september october november december root guest demo sample dummy placeholder
your here insert value string none null true false key token api access private public data base server system access
money freedom whatever trust flower cookie cheese coffee computer internet google apple orange banana pepper ginger
black white green blue purple silver golden happy lucky angel tiger eagle falcon phoenix pokemon matrix ninja hunter
killer soccer hockey tennis master the and for with this that from must not please enter required optional
""".split()
_PLAIN = str.maketrans("0134578@$!", "oieastbasi")

_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_NEXT_KEYS = {pair for row in _ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)} | {
    pair for up, down in zip(_ROWS, _ROWS[1:4]) for a, b in zip(up[1:], down) for pair in (a + b, b + a)
}
_DATE = re.compile(r"(?:19|20)\d\d[-/.]?[01]?\d[-/.]?[0-3]?\d|[0-3]?\d[-/.]?[01]?\d[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")


def _character_cost(c: str) -> float:
    """Decimal logarithm of the size of the character's class."""
    return 1.0 if c.isdigit() else log10(26) if c.isascii() and c.isalpha() else log10(33) if c.isascii() else 3.0


def _cheapest_start(starts: list[tuple[float, int, float]], cost: float, start: int, end: int) -> int:
    """Add ``start`` to the starts of a run; the one with the least cost plus log10 of its distance to ``end``.

    The logarithms of two distances draw together as ``end`` moves on, so the
    later of two starts is cheaper at first or never. Each entry (cost, start,
    until) tells up to which end it is cheaper than the entry before it, and
    thus every start is weighed in constant time on average.
    """
    while starts and starts[-1][2] <= end:
        starts.pop()
    if not starts or cost + log10(end - start) < starts[-1][0] + log10(end - starts[-1][1]):
        until = inf
        while starts:
            other_cost, other, last = starts[-1]
            until = start + (start - other) / expm1((cost - other_cost) * log(10)) if cost > other_cost else inf
            if until < last:
                break
            starts.pop()
        starts.append((cost, start, until))
    return starts[-1][1]


class GuessCost:
    """What a value costs to guess, given ``words`` from the most common to the rarest."""

    def __init__(self, words: Iterable[str]):
        self.ranks = {w: i for i, w in enumerate(dict.fromkeys(words), 1)}
        self.longest = max(map(len, self.ranks), default=0)

    def log10_guesses(self, value: str) -> float:
        """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` needs."""
        n, low = len(value), value.replace("\u0130", "i").lower()  # the only letter whose lower case is longer
        plain = low.translate(_PLAIN)
        chars = [_character_cost(c) for c in value]
        best = [0.0] + [inf] * n
        repeated, repeats = [0] * 5, [[] for _ in range(5)]  # by period: characters that repeat, starts by remainder
        steps, walks = 0, []
        for i in range(n + 1):
            for p in range(1, min(i, 5)):
                repeated[p] = repeated[p] + 1 if value[i - 1] == value[i - 1 - p] else 0
                if repeated[p] >= 2 * p:
                    if repeated[p] == 2 * p:
                        repeats[p] = [[] for _ in range(p)]
                    start = i - 3 * p
                    once = sum(chars[start : start + p])
                    start = _cheapest_start(repeats[p][i % p], best[start] + once, start, i)
                    best[i] = min(best[i], best[start] + once + log10((i - start) // p))
            steps = steps + 1 if low[max(i - 2, 0) : i] in _NEXT_KEYS else 0
            if steps >= 2:
                if steps == 2:
                    walks = []
                start = _cheapest_start(walks, best[i - 3] - 0.3 * (i - 3), i - 3, i - 1)
                length = i - 1 - start
                best[i] = min(best[i], best[start] + log10(47 * length) + 0.3 * length)
            if i == n:
                break
            here = best[i]

            def offer(end: int, cost: float) -> None:
                if here + cost < best[end]:
                    best[end] = here + cost

            offer(i + 1, chars[i])
            for end in range(i + 3, min(n, i + self.longest) + 1):
                if rank := self.ranks.get(low[i:end]) or 2 * self.ranks.get(plain[i:end], 0):
                    offer(end, log10(2 * rank if value[i:end] != low[i:end] else rank + 1))
            if low[i].isdigit():
                for end in range(i + 4, min(n, i + 10) + 1):
                    if _DATE.fullmatch(low, i, end):
                        offer(end, log10(150) if end - i == 4 else log10(150 * 366))
        return best[n]


def words_of_vocabulary(ranks: Mapping[bytes, int]) -> list[str]:
    """Words of three letters or more from a byte-level BPE vocabulary, the earliest merged first.

    Merges are learned in order of frequency, so this is a frequency list of the vocabulary's languages.
    """
    whole = (t[1:].decode(errors="ignore").lower() for t in sorted(ranks, key=ranks.__getitem__) if t[:1] == b" ")
    return [w for w in dict.fromkeys(whole) if len(w) > 2 and w.isalpha()]


_COMMON = GuessCost(COMMON_WORDS)


def find_spans(
    text: str | None, cost: GuessCost = _COMMON, min_log10_guesses: float = MIN_LOG10_GUESSES
) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    spans = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in _CONTEXT_HINTS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        taken = sorted((s, e) for s, e, _ in spans)
        at = 0
        for m in CONTEXT.finditer(text):
            start, end = m.span(2)
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            prose = m[1].lower() == "is" and m[2].rstrip(".,;:!?)").isalpha()
            least = max(min_log10_guesses, MIN_LOG10_GUESSES_IN_PROSE if prose else 0)
            if (at == len(taken) or taken[at][0] >= end) and cost.log10_guesses(m[2]) >= least:
                spans.append((start, end, "guess"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str | None, cost: GuessCost = _COMMON, mark: str = "[SECRET]") -> str | None:
    """``text`` with every run of overlapping secrets replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in find_spans(text, cost):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _shared_cost(docs: DataFrame, words: Iterable[str]) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(GuessCost([*COMMON_WORDS, *words]))


def find_secrets(
    docs: DataFrame, words: Iterable[str] = (), *, keep: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """One row per document: secrets counted by kind, and their spans in code points.

    ``words`` are ordinary words, the most common first; without them long words
    in sentences about passwords count as secrets. A null or empty text has no
    secrets. Repeated rows stay, texts of any length are read whole, and an
    empty table gives an empty one. ``base_sha256`` is the digest of the spans
    that the fixed patterns found.
    """
    cost = _shared_cost(docs, words)

    def compute(texts: pa.Array) -> dict[str, object]:
        found = [find_spans(t, cost.value) for t in texts.to_pylist()]
        out = {f"n_{k}": [sum(s[2] == k for s in spans) for spans in found] for k in KINDS}
        base = [_joined([s for s in spans if s[2] != "guess"]) for spans in found]
        return out | {
            "base_sha256": [hashlib.sha256(b.encode()).hexdigest() for b in base],
            "spans": [_joined(spans) for spans in found],
        }

    counts = {f"n_{k}": pa.int64() for k in KINDS}
    result = map_texts(docs, compute, counts | {"base_sha256": pa.string(), "spans": pa.string()}, keep=keep, text=text)
    return result.select(*keep, "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_guess")


def redact_secrets(docs: DataFrame, words: Iterable[str] = (), *, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts replaced by a mark; all rows and columns stay.

    ``words`` as in ``find_secrets``. Null and empty texts stay as they are.
    """
    cost, new = _shared_cost(docs, words), unused_name("redacted", docs.columns)
    compute = lambda texts: {"text": [redact(t, cost.value) for t in texts.to_pylist()]}
    clean = map_texts(docs, compute, {"text": pa.string()}, keep=docs.columns, into=new, text=text)
    return clean.select(*[F.col(f"`{new}`.text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
