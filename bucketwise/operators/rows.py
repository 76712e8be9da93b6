"""Row-level operators: projection, filters, conditional repair, limit and seeded shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keep only the named columns, in that order."""
    return df.select(*cols)


def filter_threshold(df: DataFrame, column: str = "births", threshold: int = 100) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``threshold``; null never passes."""
    return df.where(F.col(column) > F.lit(threshold))


def filter_equals(df: DataFrame, column: str = "state", value: str = "OH") -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive, no trimming)."""
    return df.where(F.col(column) == F.lit(value))


def filter_chained(
    df: DataFrame,
    column: str = "state",
    value: str = "OH",
    measure: str = "births",
    threshold: int = 500,
) -> DataFrame:
    """``filter_equals`` narrowed by ``filter_threshold``; Catalyst merges both into one scan filter."""
    return filter_threshold(filter_equals(df, column, value), measure, threshold)


def repair_conditional(
    df: DataFrame,
    column: str = "state",
    value: str = "OH",
    measure: str = "births",
    below: int = 450,
    add: int = 2,
) -> DataFrame:
    """Among rows of ``column == value``, add ``add`` to ``measure`` when it is under ``below``."""
    m = F.col(measure)
    repaired = F.when(m < F.lit(below), m + F.lit(add)).otherwise(m).cast(df.schema[measure].dataType)
    return filter_equals(df, column, value).withColumn(measure, repaired)


def limit_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows (fewer if the table is smaller), in no defined order."""
    return df.limit(n)


def shuffle_rows(df: DataFrame, seed: int) -> DataFrame:
    """Every row in a seeded pseudo-random order that does not depend on partitioning.

    The order key is a hash of the seed and the whole row; equal rows are
    interchangeable, so ties among them need no further rule. The sort is a
    range-partitioned distributed sort.
    """
    cols = [F.col(c) for c in df.columns]
    return df.orderBy(F.xxhash64(F.lit(int(seed)), *cols), *cols)
