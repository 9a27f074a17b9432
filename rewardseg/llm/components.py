"""Connected components of a link table, as DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.settings import materialize


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """One step: tie the neighbours of each node to the smallest among them.

    ``larger``: only neighbours greater than the node move; else only those that
    are smaller, and the node itself. Both keep components as they are.
    """
    both = links if not larger else links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = both.groupBy("high").agg(F.min("low").alias("least"))
    # Saved, so that the links of a hub can be split among tasks. Spark doesn't split
    # a join to an aggregation of the same rows.
    nearest = materialize(nearest.withColumn("least", F.least("high", "least")), "nearest")
    moved = both.join(nearest, "high")
    if larger:
        moved = moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            nearest.select("high", F.col("least").alias("low"))
        )
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that links lead to) for each linked node.

    ``links`` has two columns of one orderable type. Links with a NULL end, and
    from a node to itself, are ignored; repeated ones count once. Steps repeat
    until nothing changes, which takes about log(n) rounds; each is saved in the
    shared checkpoint folder, so a lost executor costs one step.
    """
    one, other = links.columns
    links = links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).where(
        F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col(one) != F.col(other))
    )
    links = materialize(links.distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        before = state
        for larger in (True, False):
            links = materialize(_stars(links, larger), "links")
