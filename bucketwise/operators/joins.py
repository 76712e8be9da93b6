"""Inner equi-joins on a key, plain and over bucketed catalog tables.

All joins use the ``USING`` form: the key appears once, first, followed by the
left columns and then the right ones. Unmatched and null keys drop out and
repeated keys multiply. Plain joins are left to Catalyst: sort-merge, or
broadcast when a side is known to be small. Adaptive execution splits a hot key
of a single join, but not where a second join on the same key follows, and
bucketed joins have no shuffle to split. The joins of three tables therefore
take hot keys apart themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketwise.sources.catalog import bucket_spec

# Customer and address rows of hot customers, a few hundred bytes each.
MAX_BROADCAST_ROWS = 100_000
#: Rows from which on a key may be joined apart from the others.
HOT_ROWS = 1_000_000


def _canonical_key(df: DataFrame, key: str) -> str:
    for c in df.columns:
        if c.lower() == key.lower():
            return c
    raise ValueError(f"no column {key!r} in {df.columns}")


def join_on_key(left: DataFrame, right: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Inner join on ``key``; a key spelled in another case still resolves."""
    name = _canonical_key(left, key)
    r = right.withColumnRenamed(_canonical_key(right, key), name)
    return left.join(r, name, "inner")


def join_customer_address(
    customers: DataFrame, addresses: DataFrame, key: str = "CustomerID"
) -> DataFrame:
    """Customers with their addresses: key, customer columns, address columns."""
    return join_on_key(customers, addresses, key)


def join_invoice_customer_address(
    invoices: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    key: str = "CustomerID",
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Invoices joined to customers, then to addresses.

    Customers with more than ``hot_rows`` invoices, and more than an average
    shuffle partition holds, are joined apart: their few rows are broadcast,
    and their invoices are not shuffled.
    """
    join = lambda i, c, a: join_on_key(join_on_key(i, c, key), a, key)
    return _hot_keys_apart(join, invoices, [customers, addresses], key, hot_rows)


def _hot_keys_apart(
    join: Callable[..., DataFrame], rows: DataFrame, details: list[DataFrame], key: str, hot_rows: int
) -> DataFrame:
    """``join(rows, *details)`` in two parts if ``rows`` has hot keys."""
    hot = _hot_keys(rows, key, hot_rows, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if not hot:
        return join(rows, *details)
    is_hot = F.col(key).isin(hot)
    few = [broadcast_if_small(d.where(is_hot), MAX_BROADCAST_ROWS) for d in details]
    even = join(rows.where(~is_hot), *[d.where(~is_hot) for d in details])
    return even.unionByName(join(rows.where(is_hot), *few))


def join_bucketed(
    spark: SparkSession, left_table: str, right_table: str, key: str = "CustomerID"
) -> DataFrame:
    """Join two catalog tables bucketed on ``key`` without shuffling either side.

    The merge hint keeps Catalyst from broadcasting a small side, which would
    ignore the bucket layout; with equal bucket counts the sort-merge join
    reads bucket i of both tables in task i.
    """
    left = spark.table(left_table)
    right = spark.table(right_table).hint("merge")
    return join_on_key(left, right, key)


def join_bucketed_three_way(
    spark: SparkSession,
    customers_table: str,
    addresses_table: str,
    invoices_table: str,
    key: str = "CustomerID",
    keep: bool = True,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Customers and addresses (co-bucketed), kept for reuse, then joined with invoices.

    With ``keep`` the customer-address join is persisted (memory, spilling to
    disk) so that several consumers share it; release it with
    ``spark.catalog.clearCache()`` (or ``keep=False`` when it is read once).

    A bucket is read by one task, so customers with more than ``hot_rows``
    invoices, and more than an average bucket holds, are joined apart, by
    broadcasting their few rows.
    """
    pair = join_bucketed(spark, customers_table, addresses_table, key)
    if keep:
        pair = pair.persist()
    invoices = spark.table(invoices_table)
    hot = _hot_keys(invoices, key, hot_rows, bucket_spec(spark, invoices_table)[0])
    if not hot:
        return join_on_key(pair, invoices.hint("merge"), key)
    is_hot = F.col(key).isin(hot)
    even = join_on_key(pair.where(~is_hot), invoices.where(~is_hot).hint("merge"), key)
    details = broadcast_if_small(pair.where(is_hot), MAX_BROADCAST_ROWS)
    return even.unionByName(join_on_key(details, invoices.where(is_hot), key))


def _hot_keys(df: DataFrame, key: str, least: int, parts: int) -> list:
    """Keys with more than ``least`` rows and more than the average of ``parts``: fewer than there are parts."""
    rows = df.count()
    if rows <= least:
        return []
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    limit = max(least, rows / max(parts, 1))
    return [r[key] for r in counts.where(F.col("n") > limit).collect()]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df
