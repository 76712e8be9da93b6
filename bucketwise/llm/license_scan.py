"""Licence notices in text, found by votes on diagonals.

Every run of k words of a document is hashed and joined to the same runs in a
small table of licence phrases, notices and passages of whole licences. A match at document word d and
template word t votes for the diagonal d - t: a copied notice puts all its
votes on one diagonal, chance matches scatter. Neighbouring diagonals, which a
few added or missing words cause, are merged, and a span counts if enough of the
template's runs lie in it.
"""

from __future__ import annotations

from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bucketwise.llm.texts import map_texts, plain_words, unused_name

#: Phrases that name a licence; they count only where all their words stand in a row.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Opening words of well-known notices, and longer names; most of a notice's words suffice.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc"),
)
PHRASE_RUN, NOTICE_RUN = 2, 4
#: Whole licences are cut into passages of about so many words, so that a quoted part covers one.
PASSAGE_WORDS = 30
#: Diagonals this far apart belong to one copy of a notice.
DIAGONAL_GAP = 3
#: Share of a notice's runs that must be there.
MIN_COVERAGE = 0.6
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Stands in every document's list of hashes, so that one without a match keeps a row.
_EVERY_DOCUMENT = 0


def run_hashes(words: list[bytes], k: int) -> np.ndarray:
    """A 64-bit rolling hash of every run of ``k`` words."""
    single = np.array([xxh64_intdigest(w, k) for w in words], dtype=np.uint64)
    n = max(0, len(single) - k + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        out = out * _MULTIPLIER + single[i : i + n]
    return out.view(np.int64)


def licence_passages() -> list[tuple[str, str]]:
    """All words of the licences in ``licence_texts`` as (label, passage).

    Files are named label.version.txt. A passage that other licences have too
    gets all their labels, joined by commas in the order of ``NOTICES``.
    """
    rank = {label: i for i, (label, _) in reversed(list(enumerate(NOTICES)))}
    texts = [(f.name.split(".")[0], plain_words(f.read_text("utf-8"))) for f in files("bucketwise.llm").joinpath("licence_texts").iterdir()]
    runs: dict[str, set] = {}
    for label, words in texts:
        runs.setdefault(label, set()).update(run_hashes(words, NOTICE_RUN).tolist())
    out = set()
    for label, words in texts:
        n = -(-len(words) // PASSAGE_WORDS)
        for i in range(n):
            passage = words[len(words) * i // n : len(words) * (i + 1) // n]
            own = run_hashes(passage, NOTICE_RUN).tolist()
            owners = {x for x in runs if x == label or sum(h in runs[x] for h in own) >= MIN_COVERAGE * len(own)}
            out.add((",".join(sorted(owners, key=rank.__getitem__)), b" ".join(passage).decode()))
    return sorted(out)


def _template_rows() -> list[tuple]:
    rows = [(_EVERY_DOCUMENT, -1, "", False, 0, 1, 0)]
    for number, (label, phrase) in enumerate([*PHRASES, *NOTICES, *licence_passages()]):
        exact = number < len(PHRASES)
        k = PHRASE_RUN if exact else NOTICE_RUN
        hashes = run_hashes(phrase.encode().split(), k).tolist()
        rows += [(h, number, label, exact, k, len(hashes), at) for at, h in enumerate(hashes)]
    return rows


_TEMPLATE_SCHEMA = "hash long, template int, label string, exact boolean, k int, runs int, template_word int"


def find_licenses(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """One row per document with its licence labels and where its licence phrases stand.

    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and
    ``last_word`` are their smallest and largest first words, counted from 0.
    ``labels`` adds those of ``NOTICES`` and of quoted parts of whole licences; a
    part that several licences share counts for the first of them, unless the
    document has something else of one of them. ``score`` is the largest share of a
    template found. Null and empty texts have no words; repeated rows stay.
    """

    def compute(texts: pa.Array) -> dict[str, object]:
        counts, hashes = [], []
        for words in map(plain_words, texts.to_pylist()):
            counts.append(len(words))
            hashes.append(np.concatenate([[_EVERY_DOCUMENT], run_hashes(words, PHRASE_RUN), run_hashes(words, NOTICE_RUN)]))
        sizes = np.cumsum([0, *map(len, hashes)])
        flat = pa.array(np.concatenate(hashes).astype(np.int64, copy=False))
        return {"n_words": counts, "hashes": pa.ListArray.from_arrays(pa.array(sizes, type=pa.int32()), flat)}

    spark = docs.sparkSession
    row = unused_name("row_number", ["doc_id"])
    numbered = docs.select("doc_id", F.col(text).alias("text"), F.monotonically_increasing_id().alias(row))
    runs = map_texts(numbered, compute, {"n_words": pa.int64(), "hashes": pa.list_(pa.int64())}, keep=["doc_id", row])
    each = runs.select("doc_id", row, "n_words", F.posexplode("hashes").alias("at", "hash"))
    templates = F.broadcast(spark.createDataFrame(_template_rows(), _TEMPLATE_SCHEMA))  # some 22,000 rows

    # The list holds one mark, then the phrase runs, then the notice runs.
    phrase_runs = F.greatest(F.col("n_words") - PHRASE_RUN + 1, F.lit(0))
    word = F.col("at") - 1 - F.when(F.col("k") == NOTICE_RUN, phrase_runs).otherwise(0)
    document = ["doc_id", row, "n_words"]
    template = ["template", "label", "exact", "runs"]
    votes = each.join(templates, "hash").withColumn("diagonal", word - F.col("template_word"))
    diagonals = votes.groupBy(*document, *template, "diagonal").agg(F.count("*").alias("votes"))

    by_template = Window.partitionBy(row, "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(by_template)
    apart = F.col("exact") | gap.isNull() | (gap > DIAGONAL_GAP)
    numbered_copies = diagonals.withColumn("copy", F.sum(apart.cast("int")).over(by_template))
    copies = numbered_copies.groupBy(*document, *template, "copy").agg(
        F.sum("votes").alias("votes"), F.min("diagonal").alias("first")
    )
    coverage = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    found = F.when(F.col("exact"), coverage == 1).otherwise(coverage >= MIN_COVERAGE) & (F.col("template") >= 0)
    base = found & F.col("exact")
    by_label = F.collect_set(F.when(found, F.col("label")))
    result = copies.groupBy(*document).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(base, F.col("label"))))).alias("base_labels"),
        by_label.alias("labels"),
        F.coalesce(F.max(F.when(found, coverage)), F.lit(0.0)).alias("score"),
    )
    sure = F.filter("labels", lambda x: ~x.contains(","))
    shared = F.filter("labels", lambda x: x.contains(",") & ~F.arrays_overlap(F.split(x, ","), sure))
    first = F.transform(shared, lambda x: F.substring_index(x, ",", 1))
    return result.withColumn("labels", F.concat_ws(",", F.array_sort(F.array_union(sure, first)))).drop(row)
