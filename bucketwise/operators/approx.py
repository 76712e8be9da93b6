"""Approximate and sampled answers that merge from per-task partial results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketwise.functions import draws as D


def approx_distinct_by(df: DataFrame, group: Column, value: str, rsd: float = 0.01, name: str = "distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per group (relative std. error ``rsd``).

    Each task builds a sketch per group and only sketches are shuffled.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(name))


def approx_quantiles_by(
    df: DataFrame, group: str, value: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Greenwald-Khanna quantile estimates per group; rank error about 1/accuracy."""
    probs = list(quantiles.values())
    est = F.percentile_approx(value, probs, accuracy)
    return df.groupBy(group).agg(est.alias("_q")).select(
        group, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]
    )


def frequent_items(df: DataFrame, key: str, min_share: float = 0.01, name: str = "est_rows") -> DataFrame:
    """Keys on at least ``min_share`` of the rows, with their row counts.

    Counting is a partially aggregated ``groupBy``: each task ships one count
    per key it saw, so a key on a third of the rows costs no more than any
    other. The total comes from a separate cheap count.
    """
    total = df.count()
    threshold = min_share * total
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.where(F.col(name) >= F.lit(threshold))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Keep each distinct ``key`` independently with probability ``fraction``.

    The draw is a hash of seed and key, so the sample is the same at any
    partition count and all copies of a key are kept or dropped together.
    """
    return df.where(D.draw_uniform(seed, "sample", F.col(key)) < F.lit(fraction))
