"""Keyed totals and top-k.

Every total is a plain ``groupBy().agg()``: Spark computes partial sums inside
each map task before the shuffle, so a key that holds a third of all rows
sends one partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketwise.functions.retail import line_amount


def agg_sum_by_key(
    df: DataFrame, key: str = "state", value: str = "births", out: str = "total_births"
) -> DataFrame:
    """Sum of ``value`` per distinct ``key`` (null key is one group; all-null sums are null)."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def agg_sum_prepartitioned(
    df: DataFrame,
    key: str = "state",
    value: str = "births",
    out: str = "total_births",
    partitions: int = 50,
) -> DataFrame:
    """``agg_sum_by_key`` after hashing the raw rows into ``partitions`` by ``key``.

    The aggregate reuses that hash partitioning, so the plan has exactly one
    exchange; unlike the plain total it ships raw rows, not partial sums.
    """
    return agg_sum_by_key(df.repartition(partitions, key), key, value, out)


def invoice_rollup(lines: DataFrame) -> DataFrame:
    """Per (InvoiceNo, CustomerID, InvoiceDate): total quantity and quantity times price."""
    return lines.groupBy("InvoiceNo", "CustomerID", "InvoiceDate").agg(
        F.sum(F.col("Quantity").cast("bigint")).alias("Quantity"),
        F.sum(line_amount(F.col("Quantity"), F.col("ItemPrice"))).alias("Amount"),
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of k
    rows per task, never a full sort; the rank window then sees only k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)
