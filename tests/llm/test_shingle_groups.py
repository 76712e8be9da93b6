"""Circulant MinHash groups against comparing all pairs of shingle sets."""

from __future__ import annotations

import random

import pytest

from bucketwise.llm import circulant_minhash
from tests.llm.samples import documents, odd_documents, random_words, rows


def _expected(texts: list, words: int = 5, percent: int = 85) -> list[int]:
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(texts))]


def _edited(draw: random.Random, words: list[str], edits: int) -> str:
    out = list(words)
    for _ in range(edits):
        out[draw.randrange(len(out))] = f"new{draw.randrange(10**6)}"
    return " ".join(out)


def test_families_of_edited_copies(spark):
    draw = random.Random(4)
    texts = [None, "", "a b", "A  b", "a b c", *[random_words(i, 9, "to be or not") for i in range(60)]]
    for family in range(8):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([30, 80, 150]))]
        texts += [_edited(draw, words, draw.randrange(7)) for _ in range(12)]
    found = rows(circulant_minhash.minhash_groups(documents(spark, texts)))
    found.sort(key=lambda r: r["doc_id"])
    assert [r["component_id"] for r in found] == _expected(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert [r["n_shingles"] for r in found[:5]] == [0, 0, 1, 1, 1]


def test_crowded_bands_lose_no_link(spark):
    """One large family: copies of one text with none to twelve edits each, and copies of edited copies."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(150)]
    texts = [_edited(draw, words, draw.randrange(13)) for _ in range(250)]
    texts += [_edited(draw, draw.choice(texts).split(), 2) for _ in range(80)]
    draw.shuffle(texts)
    found = {r["doc_id"]: r["component_id"] for r in rows(circulant_minhash.minhash_groups(documents(spark, texts)))}
    assert [found[i] for i in range(len(texts))] == _expected(texts)


def test_crowded_bands_with_the_same_edits_in_many_copies(spark):
    """Copies that lack, repeat or replace some of few passages: hardly any shingle is in one copy alone."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(300):
        out = list(words)
        for at in sorted(draw.sample(range(0, 200, 10), draw.randrange(9)), reverse=True):
            out[at : at + 3] = draw.choice([[], out[at : at + 3] * 2, ["other"]])
        texts.append(" ".join(out))
    found = {r["doc_id"]: r["component_id"] for r in rows(circulant_minhash.minhash_groups(documents(spark, texts)))}
    expected = _expected(texts)
    assert len(set(expected)) > 20
    assert [found[i] for i in range(len(texts))] == expected


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    found = rows(circulant_minhash.minhash_groups(docs))
    assert len(found) == docs.count()
    by_text = {(r["doc_id"], r["n_shingles"]): (r["component_id"], r["kept"]) for r in found}
    assert by_text[(0, 0)] == (0, True)
    assert by_text[(3, 1)] == (3, True)
    assert by_text[(None, 1)] == (None, True)
    assert circulant_minhash.minhash_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("share", [0.85, 0.5])
def test_coordinates_agree_as_often_as_sets_overlap(share):
    texts = [" ".join(f"{'x' if i < 3000 * share else side}{i}" for i in range(3000)) for side in "ab"]
    a, b = (circulant_minhash.shingle_set(t, 1) for t in texts)
    agree = (circulant_minhash.signature(a) == circulant_minhash.signature(b)).mean()
    assert agree == pytest.approx(share / (2 - share), abs=0.12)
