"""Multi-step jobs: bucketed order joins, births reports, checkpoints, staged
recovery, the number pipeline, CSV ingest and dataset generation.

Jobs take DataFrames and folders; they write only under the folders they are
given and return the job's main result as a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketwise import schemas
from bucketwise.operators import partitions as parts
from bucketwise.operators.aggregates import agg_sum_by_key, agg_sum_prepartitioned, invoice_rollup
from bucketwise.operators.joins import join_bucketed_three_way, join_customer_address, join_invoice_customer_address
from bucketwise.operators.reuse import checkpoint_table, count_and_keep
from bucketwise.operators.rows import filter_chained
from bucketwise.operators.sequence import filter_multiple_of, map_scale, source_sequence
from bucketwise.operators import synth
from bucketwise.sinks import export_dataset
from bucketwise.sources.catalog import save_bucketed
from bucketwise.sources.files import read_csv
from bucketwise.sources.landing import kind_summary, parse_landing, typed_rows
from bucketwise.storage import claim, replace_mode, restore_or_build, save_snapshot, unique_table_name


# --- orders ---------------------------------------------------------------------------


@dataclass
class BucketedOrders:
    customers: str
    addresses: str
    invoices: str


def store_orders_bucketed(
    customers: DataFrame,
    addresses: DataFrame,
    invoices: DataFrame,
    folder: str,
    buckets: tuple[int, int, int] = (20, 20, 50),
    key: str = "CustomerID",
) -> BucketedOrders:
    """Write the three tables as catalog tables bucketed on ``key``.

    The defaults mirror the original layout (20, 20 and 50 buckets). Equal
    counts for all three would make the invoice join shuffle-free as well;
    at large scale choose counts so that one bucket stays near 128-512 MB.
    """
    names = BucketedOrders(
        unique_table_name("customers_bucketed"),
        unique_table_name("addresses_bucketed"),
        unique_table_name("invoices_bucketed"),
    )
    root = folder.rstrip("/")
    save_bucketed(customers, names.customers, key, buckets[0], f"{root}/customers")
    save_bucketed(addresses, names.addresses, key, buckets[1], f"{root}/addresses")
    save_bucketed(invoices, names.invoices, key, buckets[2], f"{root}/invoices")
    return names


def orders_bucketed_join_job(
    spark: SparkSession,
    customers: DataFrame,
    addresses: DataFrame,
    invoices: DataFrame,
    folder: str,
    buckets: tuple[int, int, int] = (20, 20, 50),
) -> DataFrame:
    """Bucket the three tables, read them back by name and join: every invoice with its customer and address.

    The customer-address join streams straight into the invoice join; it is
    read once, so it is not cached.
    """
    names = store_orders_bucketed(customers, addresses, invoices, folder, buckets)
    return join_bucketed_three_way(spark, names.customers, names.addresses, names.invoices, keep=False)


def load_retail_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six retail tables from CSV folders ``folder/<kind>``, bound by header name, with declared types.

    Fields may hold line breaks. A value that does not fit its type fails the read.
    """
    tables = {}
    for kind in schemas.RETAIL_KINDS:
        fields = read_csv(spark, f"{folder.rstrip('/')}/{kind}", multiline=True)
        tables[kind] = fields.select(
            *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schemas.kind_schema(kind).fields]
        )
    return tables


def csv_orders_join_job(spark: SparkSession, csv_folder: str, folder: str) -> DataFrame:
    """From six CSV folders to every invoice with its customer and address, through bucketed tables."""
    tables = load_retail_csv(spark, csv_folder)
    return orders_bucketed_join_job(spark, tables["customers"], tables["addresses"], tables["invoices"], folder)


def orders_equal_bucket_join(
    spark: SparkSession,
    customers: DataFrame,
    addresses: DataFrame,
    invoices: DataFrame,
    folder: str,
    buckets: int = 50,
) -> DataFrame:
    """The three-way order join over tables all bucketed into the same count.

    With equal counts both joins read bucket i of every table in task i, so
    the plan has no exchange at all; nothing is cached.
    """
    names = store_orders_bucketed(customers, addresses, invoices, folder, (buckets, buckets, buckets))
    return join_bucketed_three_way(spark, names.customers, names.addresses, names.invoices, keep=False)


def orders_unbucketed_join(customers: DataFrame, addresses: DataFrame, invoices: DataFrame) -> DataFrame:
    """The three-way order join straight from plain tables, the point of comparison for bucketing."""
    key, *details = join_customer_address(customers, addresses).columns
    joined = join_invoice_customer_address(invoices, customers, addresses)
    return joined.select(key, *details, *[c for c in invoices.columns if c.lower() != key.lower()])


def cache_reuse(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """The customer-address join computed once, counted, and returned from a saved copy."""
    _, rows = count_and_keep(join_customer_address(customers, addresses))
    return rows


# --- births ---------------------------------------------------------------------------


def births_report_job(births: DataFrame, report_folder: str, partitions: int = 50) -> DataFrame:
    """Totals per state over all rows hashed into ``partitions``; side reports written to the folder.

    Side reports: rows of state 'OH' above 500 births, and the row count of
    each hash partition (empty ones included).
    """
    root = report_folder.rstrip("/")
    for name, df in (
        ("oh_above_500", filter_chained(births)),
        ("partition_profile", parts.partition_profile(births, "state", partitions)),
    ):
        path = f"{root}/{name}"
        df.write.mode(replace_mode(path)).parquet(path)
        claim(path)
    return agg_sum_prepartitioned(births, partitions=partitions)


def births_checkpoint_job(births: DataFrame, folder: str, version: str = "v1", partitions: int = 20) -> DataFrame:
    """Save births, rebuild from the saved files alone, list partition contents, total per state."""
    spark = births.sparkSession
    path = save_snapshot(births, folder, version)
    rebuilt = spark.read.parquet(path)
    contents_path = f"{folder.rstrip('/')}/{version}-partition-contents"
    parts.partition_contents(rebuilt, "state", partitions).write.mode(replace_mode(contents_path)).parquet(contents_path)
    claim(contents_path)
    return agg_sum_by_key(rebuilt)


def births_staged_recovery_job(
    spark: SparkSession, births_source, folder: str, version: str
) -> DataFrame:
    """Stage one saves a committed, versioned snapshot of births; stage two restores it in a new session.

    ``births_source`` is a callable returning the births table; it is called
    only when no committed snapshot of ``version`` exists.
    """
    restore_or_build(spark, folder, version, births_source)
    later = spark.newSession()
    return restore_or_build(later, folder, version, births_source)


def staged_resume(spark: SparkSession, lines_source, folder: str, version: str) -> DataFrame:
    """Stage one: per-invoice line roll-up, snapshotted; stage two: totals per customer from the snapshot."""
    rollup = restore_or_build(spark, folder, version, lambda: invoice_rollup(lines_source()))
    return rollup.groupBy("CustomerID").agg(
        F.countDistinct("InvoiceNo").cast("bigint").alias("invoices"),
        F.sum("Quantity").cast("bigint").alias("quantity"),
        F.sum("Amount").alias("amount"),
    )


def number_sequence_job(spark: SparkSession, n: int) -> DataFrame:
    """1..n doubled once, counted and filtered to multiples of four from the same kept copy."""
    doubled = map_scale(source_sequence(spark, n)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        doubled.count()
        out = checkpoint_table(filter_multiple_of(doubled))
    finally:
        doubled.unpersist()
    return out


# --- ingest ---------------------------------------------------------------------------


def retail_csv_ingest_job(lines: DataFrame, out_folder: str) -> DataFrame:
    """Load every retail CSV drop and write one typed Parquet table per kind.

    Lines are parsed once into a staging table partitioned by kind; each
    typed table then reads only its own partition. Returns kept and dropped
    line counts per kind.
    """
    spark = lines.sparkSession
    kinds = {k: schemas.kind_schema(k) for k in schemas.RETAIL_KINDS}
    root = out_folder.rstrip("/")
    staging = f"{root}/_staging"
    checked = parse_landing(lines, kinds)
    checked.write.mode(replace_mode(staging)).partitionBy("kind").parquet(staging)
    claim(staging)
    parsed = spark.read.schema(checked.schema).parquet(staging)
    for kind, schema in kinds.items():
        path = f"{root}/{schemas.KIND_TABLE[kind]}"
        typed_rows(parsed, kind, schema).write.mode(replace_mode(path)).parquet(path)
        claim(path)
    summary = kind_summary(parsed)
    all_kinds = spark.createDataFrame([(k,) for k in kinds], "kind string")
    return all_kinds.join(summary, "kind", "left").select(
        "kind",
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint").alias("dropped"),
    )


# --- generation -----------------------------------------------------------------------


def retail_dataset_generate_job(
    spark: SparkSession, n: int, m: int, k: int, seed: int, out_folder: str, partitions: int | None = None
) -> DataFrame:
    """Generate related customers, addresses, products, stock, invoices and lines; export as CSV.

    Customers and products carry their dense index from ``spark.range``, so
    invoices and lines pick parents by an equi-join on that index.
    """
    cust = synth.gen_customers(spark, n, seed, partitions)
    prod = synth.gen_products(spark, m, seed, partitions)
    customers, addresses = synth.split_customers(cust)
    products, inventory = synth.split_products(prod)
    lines, invoices = synth.gen_orders(
        spark,
        cust.select("cust_idx", "CustomerID"),
        prod.select("prod_idx", "ProductID", "Price"),
        k,
        seed,
        partitions,
        customer_index="cust_idx",
        product_index="prod_idx",
    )
    tables = {
        "customers": customers,
        "addresses": addresses,
        "products": products,
        "inventory": inventory,
        "invoices": invoices,
        "orders": lines,
    }
    return export_dataset(tables, out_folder)


CUSTOMER_TOTALS_FROM_ROLLUP_SQL = """
WITH r AS (
    SELECT InvoiceNo, CustomerID, InvoiceDate, sum(Quantity) AS q, sum(Quantity * ItemPrice) AS a
    FROM order_lines GROUP BY InvoiceNo, CustomerID, InvoiceDate
)
SELECT CustomerID, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS invoices,
       CAST(sum(q) AS BIGINT) AS quantity, sum(a) AS amount
FROM r GROUP BY CustomerID
"""
