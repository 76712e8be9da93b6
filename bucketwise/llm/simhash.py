"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint holds, for each of 64 bits, the majority over the hashes of the
text's word shingles. To find fingerprints that differ in few bits without
comparing all pairs, each is cut into two 32-bit segments, and a table is kept
for each segment. Two fingerprints at two bits or fewer differ in one bit at
most within at least one segment, so every value within one bit of a segment is
looked up in that segment's table, and the full distance of what is found is
then checked.

Families of lightly edited copies can fill one table entry with thousands of
fingerprints. In such crowded entries the other segment joins the key, again
with its neighbours at one bit, so that only true neighbours meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bucketwise.llm.connected import components
from bucketwise.llm.texts import map_texts, saved, unused_name

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints in a table entry from which on the other segment joins the key.
CROWDED = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 for a text without words."""
    words = text.encode().lower().split() if text else []  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part : part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, keep: list[str], into: str | None = None) -> DataFrame:
    compute = lambda texts: {"fingerprint": [fingerprint(t, shingle_words) for t in texts.to_pylist()]}
    return map_texts(docs, compute, {"fingerprint": pa.int64()}, keep=keep, into=into)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """(a, b) for all pairs of the distinct fingerprints in ``prints`` that differ in 1 to ``max_bits`` bits.

    ``prints`` has one column of distinct 64-bit integers. A pair may come in
    either order, and in both.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("two segments with one flipped bit each cover distances up to 2")
    one_bit = F.array(*[F.lit(1 << i).cast("long") for i in range(32)])
    within_one = lambda segment: F.concat(F.array(segment), F.transform(one_bit, lambda m: segment.bitwiseXOR(m)))
    low, high = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fp", 32)
    table = prints.toDF("fp").select(
        "fp",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("segment"), low.alias("value"), high.alias("rest")),
                F.struct(F.lit(1).alias("segment"), high.alias("value"), low.alias("rest")),
            )
        ),
    )
    entries = table.groupBy("segment", "value").agg(F.count("*").alias("n"))

    # Of two values one bit apart, the one with the bit unset looks the other up.
    flips = F.concat(F.array(F.lit(0).cast("long")), F.filter(one_bit, lambda m: F.col("value").bitwiseAND(m) == 0))
    lookups = table.withColumn("flip", F.explode(flips)).withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
    hits = lookups.join(entries, ["segment", "value"]).where("flip != 0 or n > 1")

    plain = F.array(F.lit(-1).cast("long"))
    near: Column = F.when(F.col("n") <= crowded, plain)
    hits = hits.withColumn("near", F.explode(near.when(F.col("flip") == 0, within_one(F.col("rest"))).otherwise(F.array("rest"))))
    found = table.join(entries, ["segment", "value"]).withColumn("near", F.explode(near.otherwise(within_one(F.col("rest")))))
    pairs = hits.select("segment", "value", "near", F.col("fp").alias("a")).join(
        found.select("segment", "value", "near", F.col("fp").alias("b")), ["segment", "value", "near"]
    )
    return pairs.where("a != b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b").distinct()


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, root): the group of each fingerprint that has a near one."""
    distinct = saved(prints.select("fingerprint").distinct(), "fingerprints")
    return components(near_links(distinct, max_bits)).toDF("fingerprint", "root")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in ``max_bits`` bits or fewer. Texts without words, nulls included,
    share fingerprint 0. A null doc_id never names a group unless the group
    has no other.
    """
    prints = saved(fingerprints(docs, shingle_words, ["doc_id"]), "simhash")
    by_print = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = by_print.join(_groups(prints, max_bits), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    names = saved(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-names")
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: that of the smallest doc_id.

    Of repeated rows one stays, and so does one text without words. Columns are
    unchanged. Texts are shuffled only if the rows to drop are too many to broadcast.
    """
    extra, row = unused_name("simhash", docs.columns), unused_name("row_number", docs.columns)
    whole = saved(
        fingerprints(docs, shingle_words, docs.columns, into=extra).withColumn(row, F.monotonically_increasing_id()), "simhash"
    )
    prints = whole.select(F.col(f"`{extra}`.fingerprint").alias("fingerprint"), F.col("doc_id"), F.col(row).alias("row"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    # One row per fingerprint first: a large group of copies then counts once per task.
    first = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    rooted = first.join(_groups(prints, max_bits), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    stay = rooted.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.row").alias("row"))
    drop = saved(prints.join(stay, "row", "left_anti").select(F.col("row").alias(row)), "near-duplicates")
    return whole.join(drop, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
