"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketwise.llm.texts import saved


def _point_to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them instead of to the node.

    Upward, the larger neighbours move; otherwise each node's smaller ones do.
    A node with very many neighbours costs one partial minimum per task. The
    minima are kept before they are joined, so that such a node's links can be
    split over tasks.
    """
    if upward:
        edges = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    else:
        edges = edges.toDF("node", "other")
    least = saved(edges.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m")), "least")
    moved = edges.join(least, "node")
    if upward:
        moved = moved.where("other > node").select("other", "m")
    else:
        moved = moved.select("other", "m").union(least.select("node", "m"))
    return moved.toDF("high", "low").where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that a link of the two-column table ``links`` names.

    ``root`` is the smallest node reachable. Links are rewired in alternating
    passes until each node points straight at its root; the number of passes
    grows with the logarithm of a component's size. Each pass is kept on
    shared storage, and only two sums reach the driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = saved(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links"
    )
    before = None
    while True:
        edges = saved(_point_to_smallest(_point_to_smallest(edges, upward=True), upward=False), "links")
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == before:
            break
        before = digest
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select("low", "low").distinct()
    )
