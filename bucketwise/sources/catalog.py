"""Catalog tables bucketed on a join key.

Two tables hashed into the same number of buckets on the join key join
without an exchange: each task reads bucket i of both sides. The layout is
recorded in the catalog, so such tables are read by name, not by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketwise.storage import unique_table_name


def save_bucketed(
    df: DataFrame,
    table: str,
    key: str,
    buckets: int,
    path: str,
    sort: bool = False,
) -> str:
    """Store ``df`` as catalog table ``table`` at ``path``, hashed on ``key``.

    Rows are first hashed into ``buckets`` partitions with the same hash the
    bucket writer uses, so every task writes exactly one bucket file. With
    ``sort`` each bucket is also sorted by the key.

    ``path`` must be new or empty. An earlier external table of that name is
    replaced only once the new one is complete; a write that fails leaves it
    as it was. Its files are kept, so a daily job gives each day its own path.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table) and not _is_unmanaged(spark, table):
        raise ValueError(f"{table} is a managed table; refusing to drop its data")
    new = unique_table_name(table)
    writer = df.repartition(buckets, key).write.option("path", path).bucketBy(buckets, key)
    if sort:
        writer = writer.sortBy(key)
    writer.saveAsTable(new)
    # Dropping an external table forgets its layout but keeps its files.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    return table


def _is_unmanaged(spark: SparkSession, table: str) -> bool:
    kind = spark.catalog.getTable(table).tableType
    return str(kind).upper() == "EXTERNAL"


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table by name, keeping its bucket layout."""
    return spark.table(table)


def bucket_spec(spark: SparkSession, table: str) -> tuple[int, list[str], list[str]]:
    """(bucket count, bucket columns, sort columns) recorded for ``table``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    info = {r["col_name"]: r["data_type"] for r in rows}
    n = int(info.get("Num Buckets", "0") or 0)

    def cols(name: str) -> list[str]:
        raw = info.get(name, "") or ""
        return [c.strip(" `") for c in raw.strip("[]").split(",") if c.strip(" `")]

    return n, cols("Bucket Columns"), cols("Sort Columns")
