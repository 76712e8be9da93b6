"""Compute once, serve several consumers; cut lineage to reliable storage."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from bucketwise.storage import fresh_folder, work_root


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Write ``df`` eagerly to the checkpoint folder and continue from that copy.

    The returned table reads only the checkpoint files; its lineage to the
    source is cut, so losing an executor never recomputes the source.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def parquet_copy(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the work folder and read back.

    A join with totals or distinct rows reads them where they were shuffled, and
    adaptive execution cannot split a hot key there. With a copy it can.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_and_keep(df: DataFrame) -> tuple[int, DataFrame]:
    """Serve ``df`` to two consumers from one computation.

    ``df`` is persisted (memory, spilling to disk), counted (first consumer)
    and written to the checkpoint folder (second consumer, the returned
    table); the persisted copy is released afterwards.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = kept.count()
        out = checkpoint_table(kept)
    finally:
        kept.unpersist()
    return n, out
