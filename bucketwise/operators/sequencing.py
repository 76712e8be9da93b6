"""The previous row and running totals of the same key in time order, safe for very hot keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_key(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``prev_<tiebreak>`` and ``prev_<ts>``: the row before, within ``key``, in (ts, tiebreak) order.

    A window over a whole key would sort a hot key's rows in one task. Here
    rows are windowed per (key, time bucket); a bucket's first row takes the
    last row of the key's previous non-empty bucket, found by a second window
    over the last row of each (key, bucket). That second window holds at most
    one row per bucket of a key's time span, whatever the key's row count.
    """
    # Never null, so rows without a time stay in the result (in their own bucket).
    bucket = F.coalesce(F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)), F.lit(-(2**62)))
    tagged = df.withColumn("_bucket", bucket)
    last_key = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("k"))

    inside = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    windowed = tagged.select(
        "*",
        F.lag(last_key).over(inside).alias("_prev"),
        F.lead(F.lit(1)).over(inside).isNull().alias("_is_last"),
    )

    # The last row of each (key, bucket), then the last row of the bucket before it.
    lasts = windowed.where(F.col("_is_last")).select(key, "_bucket", last_key.alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    before = lasts.select(key, "_bucket", F.lag("_last").over(across).alias("_before"))

    # Every (key, bucket) of ``windowed`` has exactly one row in ``before``.
    joined = windowed.join(before, [key, "_bucket"], "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    return joined.select(
        *df.columns,
        prev["k"].alias(f"prev_{tiebreak}"),
        prev["t"].alias(f"prev_{ts}"),
    )


def running_totals(
    df: DataFrame,
    key: str,
    ts: str,
    sums: Mapping[str, Column],
    tiebreak: str | None = None,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Add, for each name in ``sums``, the total of its expression over the key's rows so far.

    With ``tiebreak`` these are the rows up to this one in (ts, tiebreak) order,
    else those with an earlier ``ts``. As above, rows are windowed per (key,
    time bucket), and the totals of earlier buckets are added to them. Rows
    with a null key belong together, and so do those without a time, which come first.

    A null-safe comparison of the keys would shuffle all rows again for the
    join, so a null key is replaced by a value and marked in ``_known``.
    """
    micros, first = F.unix_micros(F.col(ts)), F.lit(-(2**62))
    tagged = df.withColumns({
        "_key": F.coalesce(F.col(key), F.lit(0).cast(df.schema[key].dataType)),
        "_known": F.col(key).isNotNull(),
        "_bucket": F.coalesce(F.floor(micros / F.lit(bucket_seconds * 1_000_000)), first),
        "_at": F.coalesce(micros, first),
    })
    inside = Window.partitionBy("_key", "_known", "_bucket")
    if tiebreak:
        so_far = inside.orderBy("_at", tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        so_far = inside.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    windowed = tagged.select("*", *[F.sum(value).over(so_far).alias(f"_in_{name}") for name, value in sums.items()])

    per_bucket = tagged.groupBy("_key", "_known", "_bucket").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    earlier = Window.partitionBy("_key", "_known").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(
        "_key", "_known", "_bucket", *[F.sum(name).over(earlier).alias(f"_before_{name}") for name in sums]
    )
    joined = windowed.join(before, ["_key", "_known", "_bucket"])
    nothing = F.lit(0)
    totals = [(F.coalesce(f"_in_{n}", nothing) + F.coalesce(f"_before_{n}", nothing)).alias(n) for n in sums]
    key_again = F.when(F.col("_known"), F.col("_key")).alias(key)
    return joined.select(*[key_again if c == key else c for c in df.columns], *totals)
