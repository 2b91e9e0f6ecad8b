"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import prepare


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of the links ``(a, b)``.

    Each round ties the larger neighbours of a node, then the smaller ones, to
    the smallest node around (large-star and small-star).  The links end as
    stars after a number of rounds that grows with the logarithm of their
    count; each round is written down before the next.
    """
    prepare(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .where("high > low").distinct().checkpoint())
    state = _state(edges)
    while True:
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("next")))
        least = around.groupBy("node").agg(F.min("next").alias("least"))
        large = (around.join(least, "node").where("next > node")
                 .select(F.col("next").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = small.unionByName(least.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("high", "low")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(F.shiftright(mark, 20))).head())
