"""Reports over flags and segmentations: totals, counts, distributions, comparisons.

All reports are aggregations whose output is bounded by the number of
segments (or segment pairs), never by the number of users; nothing but the
final few rows reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.functions.statistics import PRIORITY


def segment_totals(flags: DataFrame, order: tuple[str, ...] = PRIORITY) -> DataFrame:
    """One row: ``total_<flag>`` for each flag in ``order``, then ``total_users``."""
    return flags.agg(
        *[F.count_if(F.col(n) == 1).alias(f"total_{n}") for n in order],
        F.count("user_id").alias("total_users"),
    )


def segment_counts(segmentation: DataFrame) -> DataFrame:
    """Users per assigned segment, largest first and ties by name; NULL labels dropped."""
    return (
        segmentation.where(F.col("assigned_segment").isNotNull())
        .groupBy("assigned_segment")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("assigned_segment"))
    )


def segment_distribution(segmentation: DataFrame, order: tuple[str, ...] = PRIORITY) -> DataFrame:
    """Exactly one row per segment in ``order``: rank, users (0 when empty), cohort total.

    A single global aggregation counts every segment and the total at once, so
    empty segments need no join to appear.
    """
    wide = segmentation.agg(
        *[F.count_if(F.col("assigned_segment") == name).alias(f"seg{i}") for i, name in enumerate(order)],
        F.count(F.lit(1)).alias("total_users"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("rank"),
                F.lit(name).alias("assigned_segment"),
                F.col(f"seg{i}").alias("users"),
                F.col("total_users").alias("total_users"),
            )
            for i, name in enumerate(order)
        ]
    )
    return wide.select(F.inline(rows)).orderBy("rank")


def preview(df: DataFrame, n: int = 5, key: str = "user_id") -> DataFrame:
    """The first ``n`` rows by ``key`` ascending (a distributed top-n, not a full sort)."""
    return df.orderBy(F.asc_nulls_last(key)).limit(n)


def order_by_user(df: DataFrame) -> DataFrame:
    """Sort by ``user_id`` ascending, NULLs last; for final output only."""
    return df.orderBy(F.asc_nulls_last("user_id"))


def segment_feature_means(segmentation: DataFrame, features: DataFrame) -> DataFrame:
    """Per segment: member count and the mean of each feature's non-NULL values.

    ``features`` holds one row per user; both inputs are keyed by ``user_id``.
    """
    names = [c for c in features.columns if c != "user_id"]
    joined = segmentation.join(features, "user_id", "left")
    return (
        joined.where(F.col("assigned_segment").isNotNull())
        .groupBy("assigned_segment")
        .agg(F.count(F.lit(1)).alias("users"), *[F.avg(n).alias(f"mean_{n}") for n in names])
    )


def align_segmentations(
    left: DataFrame,
    right: DataFrame,
    suffixes: tuple[str, str] = ("_kmeans", "_fuzzy"),
) -> DataFrame:
    """Inner join of two segmentations on ``user_id`` with suffixed label columns.

    NULL user ids match nothing and rows with a NULL label are dropped.
    """
    a = left.where(F.col("assigned_segment").isNotNull()).select(
        "user_id", F.col("assigned_segment").alias("segment" + suffixes[0])
    )
    b = right.where(F.col("assigned_segment").isNotNull()).select(
        "user_id", F.col("assigned_segment").alias("segment" + suffixes[1])
    )
    return a.join(b, "user_id", "inner")


def segment_contingency(aligned: DataFrame, a: str = "segment_kmeans", b: str = "segment_fuzzy") -> DataFrame:
    """Long-form count of users for each observed label pair, sorted by both labels."""
    return aligned.groupBy(a, b).agg(F.count(F.lit(1)).alias("count")).orderBy(a, b)
