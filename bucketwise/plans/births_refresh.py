"""Birth totals per state that are kept up to date with newly landed files.

Each update writes the new totals and the names of the files counted, and then
commits one record naming both. A run that stops before leaves the former
totals in use; old births and old files are never read again. Run one update at
a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketwise import schemas
from bucketwise.sources.landing import lines_of_kind, load_kind
from bucketwise.streaming.batches import commit_batch, read_appended

TOTALS = schemas.schema_of("state STRING, records BIGINT, total_births BIGINT")
_FILES = schemas.schema_of("file_name STRING")
_UPDATES = schemas.schema_of("number BIGINT, totals STRING, files STRING")


def _count(births: DataFrame) -> DataFrame:
    total = F.sum(F.col("births").cast("bigint")).alias("total_births")
    return births.groupBy("state").agg(F.count(F.lit(1)).alias("records"), total)


def _commit(totals: DataFrame, files: DataFrame, root: str, number: int) -> None:
    paths = [f"{root}/{name}/{uuid.uuid4().hex[:12]}" for name in ("totals", "files")]
    totals.write.parquet(paths[0])
    files.write.parquet(paths[1])
    commit_batch(totals.sparkSession.createDataFrame([(number, *paths)], _UPDATES).coalesce(1), f"{root}/updates", number)


def save_births_totals(births: DataFrame, root: str) -> None:
    """Count ``births`` and save the totals under ``root``, which must hold none yet."""
    spark, root = births.sparkSession, root.rstrip("/")
    if read_appended(spark, f"{root}/updates", _UPDATES).count():
        raise ValueError(f"{root} holds totals already")
    _commit(_count(births), spark.createDataFrame([], _FILES), root, 0)


def saved_births_totals(spark: SparkSession, root: str) -> DataFrame:
    """(state, records, total_births) as saved last."""
    root = root.rstrip("/")
    updates = read_appended(spark, f"{root}/updates", _UPDATES).orderBy("number").collect()
    if not updates:
        raise ValueError(f"{root} holds no totals")
    return spark.read.schema(TOTALS).parquet(updates[-1]["totals"])


def refresh_births_totals(lines: DataFrame, root: str) -> DataFrame:
    """Add the well-formed birth lines of files not counted before; the totals after that.

    ``lines`` are landing lines. A file counts once, under its name.
    """
    spark, root = lines.sparkSession, root.rstrip("/")
    saved = saved_births_totals(spark, root)
    updates = read_appended(spark, f"{root}/updates", _UPDATES).orderBy("number").collect()
    counted = spark.read.schema(_FILES).parquet(*[u["files"] for u in updates])
    births = lines_of_kind(lines, "birthdays")
    new = births.select("file_name").distinct().join(counted, "file_name", "left_anti").persist()
    try:
        if new.isEmpty():
            return saved
        added = _count(load_kind(births.join(new, "file_name", "left_semi"), "birthdays"))
        both = saved.unionByName(added).groupBy("state")
        totals = both.agg(F.sum("records").alias("records"), F.sum("total_births").alias("total_births"))
        _commit(totals, new, root, updates[-1]["number"] + 1)
    finally:
        new.unpersist()
    return saved_births_totals(spark, root)
