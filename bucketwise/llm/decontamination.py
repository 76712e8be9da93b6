"""Benchmark passages in text, found by a suffix automaton of the benchmark's items.

The automaton accepts every run of words in any item, each state standing for
runs with the same continuations. A document's words are streamed through it
once; at each word the state gives the longest run ending there that some item
also has. Runs of ``WINDOW_WORDS`` or more are contaminated, and so are whole
items that are shorter.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketwise.llm.texts import map_texts, plain_words, saved, unused_name

WINDOW_WORDS = 10
#: Documents with a larger share of contaminated words are dropped, not cut.
MAX_HIT_SHARE = 0.8
#: Words of items in one automaton; a larger benchmark takes several passes.
WORDS_PER_AUTOMATON = 100_000
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class SuffixAutomaton:
    """All runs of words in a list of (item id, words)."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[str, list[int]]] = []
        for item, words in items:
            states, state = [], 0
            for word in words:
                state = self._extend(state, word)
                states.append(state)
            ends.append((item, states))

        #: Shortest match length at which a state has something to report.
        self.alert = [1 << 60] * len(self.link)
        #: For states of window length or more, the state of their last ``window`` words.
        self.last_window = [0] * len(self.link)
        #: Items with that window; whole short items that end in a state, with their lengths.
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for s in by_length:
            if self.length[s] >= window:
                up = self.link[s]
                self.last_window[s] = self.last_window[up] if self.length[up] >= window else s
                self.alert[s] = window
        for item, states in ends:
            if len(states) < window:
                if states:
                    self.short.setdefault(states[-1], []).append((len(states), item))
            else:
                for s in states[window - 1 :]:
                    self.items.setdefault(self.last_window[s], set()).add(item)
        for s in by_length:
            whole = self.short.get(s, []) + self.short.get(self.link[s], [])
            if whole:
                self.short[s] = whole
                self.alert[s] = min(self.alert[s], *(n for n, _ in whole))

    def _new(self, next_states: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(next_states)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run that ends in ``last`` with ``word`` added."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, at = self._new({}, 0, self.length[last] + 1), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            fits = self.length[target] == self.length[at] + 1
            self.link[new] = target if fits else self._split(at, word, target)
        return new

    def _split(self, at: int, word: bytes, target: int) -> int:
        """Part the shorter runs of ``target``, those that continue ``at``, from the longer."""
        short = self._new(dict(self.next[target]), self.link[target], self.length[at] + 1)
        self.link[target] = short
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of contaminated words (end exclusive, in order, apart), and the items they come from."""
        following, link, length, alert = self.next, self.link, self.length, self.alert
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words):
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = following[state].get(word)
            if target is None:
                continue
            state, matched = target, matched + 1
            if matched >= alert[state]:
                start = i + 1
                if matched >= self.window:
                    start = i + 1 - matched
                    items |= self.items[self.last_window[state]]
                for n, item in self.short.get(state, ()):
                    if n <= matched:
                        start = min(start, i + 1 - n)
                        items.add(item)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, items


def _automata(benchmark: DataFrame, window: int) -> Iterator[tuple[Broadcast, bool]]:
    """Automata over all items with words, one after the other, and whether each is the last.

    Each has ``WORDS_PER_AUTOMATON`` words or one longer item.
    """
    context = benchmark.sparkSession.sparkContext
    part: list[tuple[str, list[bytes]]] = []
    size = 0
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = plain_words(text)
        if part and size + len(words) > WORDS_PER_AUTOMATON:
            yield context.broadcast(SuffixAutomaton(part, window)), False
            part, size = [], 0
        part.append((item, words))
        size += len(words)
    yield context.broadcast(SuffixAutomaton(part, window)), True


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given spans of words."""
    data = text.encode()
    places = [m.span() for m in _WORD.finditer(data)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


_FIELDS = {"n_words": pa.int64(), "bounds": pa.list_(pa.int64()), "items": pa.list_(pa.string())}


def _found_by(automaton: Broadcast) -> Callable[[pa.Array], dict[str, object]]:
    def compute(texts: pa.Array) -> dict[str, object]:
        out: dict[str, list] = {"n_words": [], "bounds": [], "items": []}
        for words in map(plain_words, texts.to_pylist()):
            spans, items = automaton.value.hits(words)
            out["n_words"].append(len(words))
            out["bounds"].append([bound for span in spans for bound in span])
            out["items"].append(sorted(items))
        return out

    return compute


def _scan(docs: DataFrame, benchmark: DataFrame, keep: list[str], into: str, window: int, text: str) -> DataFrame:
    """Kept columns and a struct of word count, spans as a flat list of bounds, and items.

    A benchmark too large for one automaton is scanned for part by part. Only
    the spans of each part are kept, and its automaton goes before the next is used.
    """
    automata = _automata(benchmark, window)
    automaton, last = next(automata)
    if last:
        return map_texts(docs, _found_by(automaton), _FIELDS, keep=keep, into=into, text=text)

    row = unused_name("row_number", docs.columns)
    whole = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    parts = []
    while True:
        found = map_texts(whole, _found_by(automaton), _FIELDS, keep=[row], into="found", text=text)
        # The first part also counts the words of documents without spans.
        parts.append(saved(found.where("size(found.items) > 0") if parts else found, "decontamination"))
        automaton.destroy()
        if last:
            break
        automaton, last = next(automata)
    together = lambda name: F.flatten(F.collect_list(f"found.{name}"))
    scans = reduce(DataFrame.unionByName, parts).groupBy(row).agg(
        F.struct(
            F.max("found.n_words").alias("n_words"),
            together("bounds").alias("bounds"),
            F.array_sort(F.array_distinct(together("items"))).alias("items"),
        ).alias(into)
    )
    return whole.join(scans, row).select(*[F.col(f"`{c}`") for c in keep], into)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) per row of ``docs``.

    ``benchmark`` has item_id and text. A word is hit if it lies in a run of
    ``window`` words, or in a whole shorter item, that the benchmark also has.
    Null texts have no words, and items without words match nothing.
    """
    scanned = _scan(docs.select("doc_id", "text"), benchmark, ["doc_id"], "scan", window, "text")
    found = scanned.select("doc_id", "scan.*")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, n_words, bounds, items = batch.columns
            merged = [_merged(list(zip(b[::2], b[1::2]))) for b in bounds.to_pylist()]
            hit = [sum(end - start for start, end in spans) for spans in merged]
            names = items.to_pylist()
            sha = [hashlib.sha256(",".join(ids).encode()).hexdigest() for ids in names]
            columns = [doc_ids, n_words, pa.array(hit, pa.int64()), pa.array(list(map(len, names)), pa.int64())]
            columns += [pa.array(sha, pa.string()), pa.array([h > 0 for h in hit], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    return found.mapInArrow(digest, schema)


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, max_hit_share: float = MAX_HIT_SHARE
) -> DataFrame:
    """``docs`` without the benchmark's passages, columns unchanged.

    Contaminated spans are cut from the texts. A document with more than
    ``max_hit_share`` of its words in such spans goes as a whole.
    """
    into = unused_name("scan", docs.columns)
    scanned = _scan(docs, benchmark, docs.columns, into, window, "text")
    spot = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, scans = batch.columns
            texts, stay = columns[spot].to_pylist(), [True] * batch.num_rows
            bounds = scans.field("bounds")
            for i, size in enumerate(bounds.value_lengths().to_pylist()):
                if size:
                    b = bounds[i].as_py()
                    spans = _merged(list(zip(b[::2], b[1::2])))
                    stay[i] = sum(e - s for s, e in spans) <= max_hit_share * scans.field("n_words")[i].as_py()
                    texts[i] = _cut(texts[i], spans)
            columns[spot] = pa.array(texts, type=pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1]).filter(pa.array(stay))

    ordered = scanned.select(*[F.col(f"`{c}`") for c in docs.columns], into)
    return ordered.mapInArrow(clean, docs.schema)
