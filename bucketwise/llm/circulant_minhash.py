"""Near-duplicate texts by circulant MinHash, banding and exact Jaccard similarity.

MinHash needs the least value of a text's shingles under many permutations. Here
two are enough: the first scatters the shingles over a circle of 2^32 places, the
second ranks the places, and each further coordinate of the signature turns the
circle by one place before ranking. Texts that agree in all coordinates of some
band are candidates, and whole shingle sets decide on each link.

Neither copies nor families of edited copies are compared pair by pair:

1. Equal sets count as one.
2. Every set is compared with the most central one among those that share a band
   with it. Most of a family is one group after that.
3. Only sets of different groups are compared further. In crowded bands an index
   of each set's rarest shingles finds those that can still be similar.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bucketwise.llm.connected import components
from bucketwise.llm.texts import map_texts, saved

SHINGLE_WORDS = 5
#: Least size of the intersection of two linked sets, in hundredths of their union.
MIN_PERCENT = 85
#: 32 bands of five coordinates: two sets at 85% share none with a probability of 7 in 10^9.
BANDS, ROWS = 32, 5
#: Sets in one band entry up to which all of different groups are compared.
CROWDED = 32
#: Up to so many sets, 40 bytes each, are broadcast to find their texts; with more, texts are shuffled once.
MOST_BROADCAST = 1_000_000

#: Neighbours on the circle are this far apart as numbers; being odd, it reaches every place.
_STEP = np.uint32(0x21F0AAAD)
_TURNS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None] * _STEP
_BAND_FACTORS = np.random.default_rng(1).integers(0, 1 << 63, size=(BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = np.random.default_rng(2).integers(0, 1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _ranks(places: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit numbers whose upper bits depend on all bits of a place."""
    mixed = places >> np.uint32(15)
    mixed ^= places
    mixed *= np.uint32(0x735A2D97)
    return mixed


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the text's different word shingles."""
    words = text.encode().lower().split() if text else []  # bytes: only A-Z and ASCII white space count
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(shingle_words, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total += hashes[i : i + len(total)] * _WORD_FACTORS[i]
    total = np.sort(total ^ (total >> np.uint64(32)))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least rank of the shingles for each turn of the circle."""
    places = _ranks((shingles >> np.uint64(32)).astype(np.uint32)) * _STEP
    least = np.full(len(_TURNS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(places), 256):
        np.minimum(least, _ranks(places[at : at + 256] + _TURNS).min(axis=1), out=least)
    return least


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit number for each band of the signature."""
    keys = (signature(shingles).reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_hash, n, digest, bands, row) for every row of ``texts``."""

    def compute(column: pa.Array) -> dict[str, object]:
        sets = [shingle_set(t, shingle_words) for t in column.to_pylist()]
        return {"n": list(map(len, sets)), "digest": list(map(_digest, sets)), "bands": [band_keys(s) if len(s) else [] for s in sets]}

    fields = {"n": pa.int64(), "digest": pa.binary(), "bands": pa.list_(pa.int64())}
    return map_texts(texts, compute, fields, keep=["doc_id", "text_hash"]).withColumn("row", F.monotonically_increasing_id())


def _whole_sets(texts: DataFrame, signatures: DataFrame, rows: DataFrame, shingle_words: int) -> DataFrame:
    """(row, shingles) for ``rows``, computed again from their texts: few of all, so they are not kept before."""
    wanted = saved(signatures.join(rows, "row", "left_semi").select("doc_id", "text_hash", "digest", "row"), "set-rows")
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & texts["text_hash"].eqNullSafe(wanted["text_hash"])
    found = texts.join(wanted, same).select("row", "digest", "text")

    def compute(column: pa.Array) -> dict[str, object]:
        sets = [shingle_set(t, shingle_words) for t in column.to_pylist()]
        return {"found": list(map(_digest, sets)), "shingles": [s.view(np.int64) for s in sets]}

    fields = {"found": pa.binary(), "shingles": pa.list_(pa.int64())}
    return map_texts(found, compute, fields, keep=["row", "digest"]).where("digest = found").select("row", "shingles")


def _shared_bands(signatures: DataFrame, copies: DataFrame) -> DataFrame:
    """(band, members, row, n) for all different sets that share a band entry with another."""
    entries = signatures.join(copies, "row", "left_semi").select("row", "n", F.explode("bands").alias("band"))
    shared = saved(entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "band-sizes")
    return saved(entries.join(shared, "band"), "bands")


def _candidates(entries: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """(band, row, n, single, bound) for the band entries' sets that can be similar to another.

    ``single`` counts the shingles that no other set in a crowded entry has; a
    set in none comes after those that are, with all its shingles. ``bound`` is
    the same within crowded entries and 0 elsewhere, where other sets may have
    these shingles.
    """
    crowded = saved(entries.where(F.col("members") > CROWDED).select("row").distinct(), "crowded")
    each = shingles.join(crowded, "row", "left_semi").select("row", F.explode("shingles").alias("shingle"))
    found_once = each.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("row").alias("row")).where("sets = 1")
    per_set = found_once.groupBy("row").agg(F.count("*").alias("single"))
    counted = crowded.join(per_set, "row", "left").select("row", F.coalesce("single", F.lit(0)).alias("single"))
    known = entries.join(counted, "row", "left").select(
        "band", "row", "n", F.coalesce("single", "n").alias("single"),
        F.when(F.col("members") > CROWDED, F.col("single")).otherwise(0).alias("bound"),
    )
    return saved(known.where((F.col("n") - F.col("bound")) * 100 >= F.col("n") * percent), "candidates")


def _may_link(n: Column, bound: Column, other_n: Column, other_bound: Column, percent: int) -> Column:
    """Whether two sets can be similar enough, if all but their single shingles agree."""
    common = F.least(n - bound, other_n - other_bound)
    return common * (100 + percent) >= (n + other_n) * percent


def _compared(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """``pairs`` of rows (a, b) with ``linked``, from the whole sets of both."""
    both = pairs.join(shingles.toDF("a", "of_a"), "a").join(shingles.toDF("b", "of_b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    sizes = F.size("of_a") + F.size("of_b")
    return both.select("a", "b", (common * (100 + percent) >= sizes * percent).alias("linked"))


def _pairs_by_rare_shingles(sets: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """(a, b): all sets of different groups, ``a`` among those ``apart``, that can be similar enough.

    With every set in the same order, rarest shingles first, two similar sets
    meet early in both: what comes before the first shingle they share belongs
    to one of them alone. So the first few shingles of each set find all its
    partners, and their places rule out nearly all others.
    """
    each = shingles.join(sets, "row").select("row", "n", "root", "apart", F.explode("shingles").alias("shingle"))
    found = saved(each.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "shingle-counts")
    # Shingles of one set alone come first and find nobody: it is enough to count them.
    shared = each.join(found, "shingle").groupBy("row", "n", "root", "apart").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("rarest")
    )
    placed = shared.select("row", "n", "root", "apart", (F.col("n") - F.size("rarest")).alias("alone"), F.posexplode("rarest"))
    first = placed.select("row", "n", "root", "apart", F.col("col.shingle").alias("shingle"), (F.col("alone") + F.col("pos")).alias("before"))
    first = saved(first.where((F.col("n") - F.col("before")) * 100 >= F.col("n") * percent), "rare-shingles")
    a, b, col = first.where("apart").alias("a"), first.alias("b"), F.col
    near = _may_link(col("a.n"), col("a.before"), col("b.n"), col("b.before"), percent)
    return a.join(b, (col("a.shingle") == col("b.shingle")) & (col("a.root") != col("b.root")) & near).select(
        col("a.row").alias("a"), col("b.row").alias("b")
    )


def _links(candidates: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect all sets which links between candidates connect."""
    col = F.col
    hubs = saved(candidates.groupBy("band").agg(F.min(F.struct("single", "row", "n", "bound")).alias("hub")), "hubs")
    near = candidates.join(hubs, "band").where("hub.row != row")
    near = near.where(_may_link(col("n"), col("bound"), col("hub.n"), col("hub.bound"), percent))
    nearest = near.groupBy("row").agg(F.min("hub").alias("hub"))
    ordered = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    tried = saved(_compared(nearest.select(*ordered(col("row"), col("hub.row"))).distinct(), shingles, percent), "tried")
    links = tried.where("linked").select("a", "b")

    roots = components(links).toDF("row", "root")
    grouped = saved(candidates.join(roots, "row", "left").withColumn("root", F.coalesce("root", "row")), "grouped")
    mixed = saved(
        grouped.groupBy("band")
        .agg(F.count("*").alias("members"), F.min(F.struct("single", "row", "root")).alias("hub"), F.min("root").alias("low"), F.max("root").alias("high"))
        .where("low != high")
        .select("band", "members", F.col("hub.root").alias("hub_root")),
        "mixed",
    )
    left = saved(grouped.join(mixed, "band").select("band", "members", "row", "n", "root", (F.col("root") != F.col("hub_root")).alias("apart")), "left")
    few = left.where(col("members") <= CROWDED)
    a, b = few.where("apart").alias("a"), few.alias("b")
    pairs = a.join(b, (col("a.band") == col("b.band")) & (col("a.root") != col("b.root")) & _may_link(
        col("a.n"), F.lit(0), col("b.n"), F.lit(0), percent
    )).select("a.row", "b.row")
    crowd = left.where(col("members") > CROWDED).groupBy("row", "n", "root").agg(F.max("apart").alias("apart"))
    pairs = pairs.toDF("a", "b").union(_pairs_by_rare_shingles(saved(crowd, "crowd"), shingles, percent))
    untried = pairs.select(*ordered(col("a"), col("b"))).distinct().join(tried, ["a", "b"], "left_anti")
    return links.union(_compared(untried, shingles, percent).where("linked").select("a", "b"))


def minhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT, *, text: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``docs``.

    Two texts are linked if their sets of word shingles share at least
    ``percent`` hundredths of their union; ``component_id`` is the smallest
    doc_id reachable over links. A text with fewer words than a shingle is one
    shingle. Null, empty and blank texts have none and are linked with nothing.
    Repeated rows are copies of each other. A null doc_id names only groups
    without any other id. Texts of any length are compared whole; further
    columns of ``docs`` play no part. An empty table gives an empty one.
    """
    texts = docs.select("doc_id", F.col(f"`{text}`").cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    sets = saved(_signatures(texts, shingle_words), "signatures")
    copies = saved(
        sets.where("n > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("doc_id").alias("first")), "distinct-sets"
    )
    entries = _shared_bands(sets, copies)
    shingles = saved(_whole_sets(texts, sets, entries.select("row").distinct(), shingle_words), "shingle-sets")
    candidates = _candidates(entries, shingles, percent)
    roots = components(_links(candidates, shingles, percent)).toDF("row", "root")
    rooted = copies.join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    names = saved(rooted.join(least, "root").select("digest", "component_id"), "set-names")
    named = sets.select("doc_id", "n", "digest").join(names, "digest", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    found = named.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
