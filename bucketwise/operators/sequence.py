"""Distributed integer sequences: the number pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_sequence(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """The integers 1..n as a one-column table ``value`` (none for n = 0)."""
    if n < 0:
        raise ValueError("n must be >= 0")
    rng = spark.range(1, n + 1, 1, partitions) if partitions else spark.range(1, n + 1)
    return rng.select(F.col("id").alias("value"))


def map_scale(df: DataFrame, factor: int = 2, column: str = "value") -> DataFrame:
    """Multiply every value by ``factor``."""
    return df.withColumn(column, F.col(column) * F.lit(factor))


def filter_multiple_of(df: DataFrame, divisor: int = 4, column: str = "value") -> DataFrame:
    """Values divisible by ``divisor``."""
    return df.where(F.col(column) % F.lit(divisor) == 0)


# The same sequences in SQL, with n the row count of births.
SEQUENCE_TO_BIRTHS_COUNT_SQL = """
SELECT CAST(unnest(range(1, (SELECT count(*) + 1 FROM births))) AS BIGINT) AS value
"""
DOUBLED_SEQUENCE_SQL = """
SELECT CAST(2 * unnest(range(1, (SELECT count(*) + 1 FROM births))) AS BIGINT) AS value
"""
DOUBLED_MULTIPLES_OF_FOUR_SQL = """
SELECT value FROM (
    SELECT CAST(2 * unnest(range(1, (SELECT count(*) + 1 FROM births))) AS BIGINT) AS value
) t WHERE value % 4 = 0
"""
