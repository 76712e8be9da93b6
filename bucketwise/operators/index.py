"""Dense row numbers 0..n-1 without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketwise.operators.reuse import checkpoint_table

_LOCAL_BITS = (1 << 33) - 1


def dense_index(df: DataFrame, order: Sequence[str] | None = None, name: str = "idx") -> DataFrame:
    """Add ``name``: the row's 0-based position in ``order`` (all columns by default).

    A range-partitioned sort puts the rows in order across tasks; within a
    task ``monotonically_increasing_id`` counts rows in order, and a table of
    per-partition counts (one row per partition) turns that into a global
    position. The tagged rows are checkpointed to reliable storage first. Rows equal in ``order`` but different elsewhere get positions in
    no fixed order, so ``order`` should make rows unique or cover all columns.
    """
    order = list(order or df.columns)
    # Tag rows once and keep that copy, so counts and positions come from the
    # same evaluation of the sort.
    ranked = checkpoint_table(
        df.orderBy(*order).select(
            *df.columns,
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return ranked.join(F.broadcast(offsets), "_pid").select(
        *df.columns,
        (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOCAL_BITS))).cast("long").alias(name),
    )


def hashed_index(df: DataFrame, key: str, name: str = "idx", groups: int = 4096) -> DataFrame:
    """Number the distinct values of ``key`` from 0, in an order of hashes: (key, ``name``).

    Values fall into ``groups`` by hash and are numbered within each; the groups'
    sizes, one row each, give where a group begins. Nothing is sorted as a whole
    and nothing is kept, as the numbers depend on the values alone.
    """
    group = F.pmod(F.xxhash64(key), F.lit(groups))
    values = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_group", group)
    sizes = values.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(key)) - 1
    return values.withColumn("_place", place).join(F.broadcast(starts), "_group").select(
        key, (F.col("_start") + F.col("_place")).cast("long").alias(name)
    )


def values_at(column: DataFrame, places: Sequence[int]) -> list:
    """The values at 0-based ``places`` of a one-column table in sorted order, exactly.

    Equal values are counted first and only distinct ones are sorted, across
    tasks, so a value that most rows share is one row. Only the values asked
    for reach the driver.
    """
    if not places:
        return []
    (name,) = column.columns
    counted = checkpoint_table(
        column.groupBy(name).agg(F.count(F.lit(1)).alias("n")).orderBy(name).select(
            F.col(name).alias("value"), "n", F.spark_partition_id().alias("part")
        )
    )
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier_parts), F.lit(0)).alias("before")
    )
    up_to = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    spans = counted.join(F.broadcast(parts), "part").select(
        "value", (F.col("before") + F.sum("n").over(up_to)).alias("end"), "n"
    )
    wanted = F.explode(F.array(*[F.lit(p) for p in places]))
    found = spans.select("value", "end", "n", wanted.alias("place")).where(
        (F.col("place") < F.col("end")) & (F.col("place") >= F.col("end") - F.col("n"))
    )
    at = {r["place"]: r["value"] for r in found.collect()}
    return [at[p] for p in places]
