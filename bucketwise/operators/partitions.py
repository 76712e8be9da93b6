"""Hash partitioning by key and views of how rows fall into partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_by_key(df: DataFrame, key: str = "state", partitions: int = 20) -> DataFrame:
    """Hash rows into ``partitions`` by ``key``; adds the holding ``partition_id``.

    Equal keys (null included) share a partition. The id is that of the
    hash exchange, which an explicit partition count keeps from being
    coalesced by adaptive execution.
    """
    return df.repartition(partitions, key).withColumn(
        "partition_id", F.spark_partition_id().cast("int")
    )


def _all_partitions(df: DataFrame, partitions: int) -> DataFrame:
    spark = df.sparkSession
    return spark.range(partitions).select(F.col("id").cast("int").alias("partition_id"))


def partition_profile(df: DataFrame, key: str = "state", partitions: int = 50) -> DataFrame:
    """Row count of each of ``partitions`` hash partitions by ``key``, empty ones as 0.

    Rows are counted per key first, and only the counts are hashed, so a key
    with very many rows costs one row per task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("key_rows"))
    counts = (
        repartition_by_key(per_key, key, partitions)
        .groupBy("partition_id")
        .agg(F.sum("key_rows").alias("rows"))
    )
    return (
        _all_partitions(df, partitions)
        .join(F.broadcast(counts), "partition_id", "left")
        .select("partition_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    )


def partition_contents(df: DataFrame, key: str = "state", partitions: int = 20) -> DataFrame:
    """One row per hash partition: ``partition_id`` and its rows as ``block_ids``.

    Each list holds a whole partition, so this suits dimension-sized tables
    (such as daily counts per state); its size is that of one partition.
    """
    tagged = repartition_by_key(df, key, partitions)
    rows = F.struct(*[F.col(c) for c in df.columns])
    lists = tagged.groupBy("partition_id").agg(F.collect_list(rows).alias("block_ids"))
    empty = F.array().cast(lists.schema["block_ids"].dataType)
    return (
        _all_partitions(df, partitions)
        .join(lists, "partition_id", "left")
        .select("partition_id", F.coalesce(F.col("block_ids"), empty).alias("block_ids"))
    )


def partition_contents_chunked(
    df: DataFrame, key: str = "state", partitions: int = 20, max_rows: int = 10_000
) -> DataFrame:
    """Each hash partition's rows as lists of at most ``max_rows``: ``partition_id, chunk, block_ids``.

    The bounded form of :func:`partition_contents` for tables of any size.
    A row's chunk is its position within its partition divided by
    ``max_rows``; the position comes from ``monotonically_increasing_id`` in
    the stage right after the hash exchange, so lists are built per task and
    never exceed ``max_rows`` rows. Empty partitions appear once, with an
    empty list and chunk 0.
    """
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    tagged = df.repartition(partitions, key).select(
        F.spark_partition_id().cast("int").alias("partition_id"),
        F.floor(local / F.lit(max_rows)).cast("int").alias("chunk"),
        F.struct(*[F.col(c) for c in df.columns]).alias("row"),
    )
    lists = tagged.groupBy("partition_id", "chunk").agg(F.collect_list("row").alias("block_ids"))
    empty = F.array().cast(lists.schema["block_ids"].dataType)
    seen = lists.select("partition_id").distinct()
    missing = _all_partitions(df, partitions).join(seen, "partition_id", "left_anti").select(
        "partition_id", F.lit(0).alias("chunk"), empty.alias("block_ids")
    )
    return lists.unionByName(missing)
