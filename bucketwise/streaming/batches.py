"""Committed per-batch outputs for ``foreachBatch`` sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketwise.storage import COMMIT_SCHEMA, committed_snapshot, save_snapshot


def batch_version(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def commit_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows once; a replay of a committed batch is a no-op."""
    version = batch_version(batch_id)
    if committed_snapshot(df.sparkSession, folder, version) is None:
        save_snapshot(df, folder, version)


def read_batch(spark: SparkSession, folder: str, batch_id: int, schema) -> DataFrame:
    """The rows committed for one micro-batch, which must exist."""
    path = committed_snapshot(spark, folder, batch_version(batch_id))
    if path is None:
        raise ValueError(f"{folder} holds nothing for batch {batch_id}; output and checkpoint folder belong together")
    return spark.read.schema(schema).parquet(path)


def _commits(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{folder.rstrip('/')}/batch-*/commits")
    except AnalysisException:
        return None


def _first_attempts(commits: DataFrame) -> list[str]:
    rows = (
        commits.groupBy("version")
        .agg(F.min(F.struct("committed_at", "attempt", "path")).alias("first"))
        .select("version", F.col("first.path").alias("path"))
        .orderBy("version")
        .collect()
    )
    return [r["path"] for r in rows]


def read_appended(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All committed batches of an append-style output, as one table."""
    commits = _commits(spark, folder)
    paths = _first_attempts(commits) if commits is not None else []
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The newest committed batch of a complete-mode output (the full current result)."""
    commits = _commits(spark, folder)
    paths = _first_attempts(commits) if commits is not None else []
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths[-1])
