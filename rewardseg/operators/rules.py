"""Rule-based reward segmentation.

Five 0/1 eligibility flags are computed per cohort user from additive
statistics of the detail rows (one aggregation), then each user gets the first
flag equal to 1 in a fixed priority order, cheapest reward first. Users who
qualify for nothing get the free checked bag. Flags may overlap; the
assignment is a plain first match, not a weighted or fuzzy membership.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.functions.statistics import (
    DEFAULT_SEGMENT,
    FLAG_COLUMNS,
    PRIORITY,
    REWARD_FLIGHT_COLUMNS,
    REWARD_HOTEL_COLUMNS,
    first_eligible,
    reward_flags,
    reward_statistics,
)
from rewardseg.operators.cohort import COPIES, cohort_detail
from rewardseg.settings import DEFAULT_MIN_SESSIONS, DEFAULT_SINCE, DEFAULT_THRESHOLD
from rewardseg.sources.tables import Tables


def flags_from_statistics(stats: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``user_id`` and the five flags from a table of reward statistics."""
    flags = reward_flags(threshold)
    return stats.select("user_id", *[flags[n].alias(n) for n in FLAG_COLUMNS])


def segment_flags_from_detail(
    detail: DataFrame, threshold: float = DEFAULT_THRESHOLD, weight: str | None = None
) -> DataFrame:
    """One row per user of ``detail`` with the five flags, in :data:`FLAG_COLUMNS` order.

    ``weight`` names a column giving how many detail rows each row stands for.
    """
    stats = detail.groupBy("user_id").agg(*reward_statistics(weight=weight))
    return flags_from_statistics(stats, threshold)


def segment_flags(
    tables: Tables,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """The five reward flags of every active cohort user.

    The flags need only counts and sums, so copied trip rows are counted by
    weight and never repeated (see :func:`rewardseg.operators.cohort.attach_trips`).
    """
    return segment_flags_from_detail(reward_detail(tables, since, min_sessions), threshold, weight=COPIES)


def reward_detail(
    tables: Tables,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Cohort detail rows with only the columns the flags read, weighted in :data:`COPIES`."""
    return cohort_detail(
        tables,
        since,
        min_sessions,
        cohort,
        flight_columns=REWARD_FLIGHT_COLUMNS,
        hotel_columns=REWARD_HOTEL_COLUMNS,
        user_columns=("home_airport_lat", "home_airport_lon"),
        weight=COPIES,
    )


def single_flag(
    detail: DataFrame, name: str, threshold: float = DEFAULT_THRESHOLD, weight: str | None = None
) -> DataFrame:
    """``user_id`` and one reward flag; Catalyst prunes the statistics it does not need."""
    if name not in FLAG_COLUMNS:
        raise ValueError(f"unknown reward flag {name!r}")
    return segment_flags_from_detail(detail, threshold, weight).select("user_id", name)


def flag_checked_bag(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """1 for users whose checked bags sum to 0 (NULL as 0), so also without flights."""
    return single_flag(detail, "free_checked_bag_segment", weight=weight)


def flag_hotel_meal(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """1 for users whose hotel discount amounts sum to 0 (NULL as 0)."""
    return single_flag(detail, "free_hotel_meal_segment", weight=weight)


def flag_cancellation(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """1 for users with any cancellation session since the cutoff."""
    return single_flag(detail, "no_cancellation_fees_segment", weight=weight)


def flag_discounts(
    detail: DataFrame, threshold: float = DEFAULT_THRESHOLD, weight: str | None = None
) -> DataFrame:
    """1 for users whose bargain hunter index is strictly above ``threshold``."""
    return single_flag(detail, "exclusive_discounts_segment", threshold, weight)


def flag_hotel_night(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """1 for users who booked some flight and no hotel at all."""
    return single_flag(detail, "one_night_hotel_free_with_flight_segment", weight=weight)


def assign_by_priority(
    flags: DataFrame,
    order: tuple[str, ...] = PRIORITY,
    default: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Add ``assigned_segment``: the first flag in ``order`` equal to 1, else ``default``."""
    return flags.withColumn("assigned_segment", first_eligible(order, default))


def as_segmentation(df: DataFrame, label: str = "assigned_segment") -> DataFrame:
    """Project to the segmentation layout ``(user_id, assigned_segment)``."""
    return df.select(F.col("user_id"), F.col(label).alias("assigned_segment"))


def rule_segmentation_from_flags(
    flags: DataFrame, order: tuple[str, ...] = PRIORITY, default: str = DEFAULT_SEGMENT
) -> DataFrame:
    return as_segmentation(assign_by_priority(flags, order, default))


def rule_segmentation(
    tables: Tables,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    threshold: float = DEFAULT_THRESHOLD,
    order: tuple[str, ...] = PRIORITY,
    default: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """One reward segment per active cohort user, as one lazy plan from the raw tables."""
    return rule_segmentation_from_flags(segment_flags(tables, since, min_sessions, threshold), order, default)


def flag_count() -> F.Column:
    total = F.lit(0)
    for name in FLAG_COLUMNS:
        total = total + F.col(name)
    return total


def multi_flag_users(flags: DataFrame) -> DataFrame:
    """Users eligible for more than one reward, with their flags and ``flag_count``."""
    return flags.select("user_id", *FLAG_COLUMNS, flag_count().cast("int").alias("flag_count")).where(
        F.col("flag_count") > 1
    )


def flag_overlap_counts(flags: DataFrame) -> DataFrame:
    """For each ordered pair of flags (25, equal pairs included): users holding both.

    One global aggregation computes all pair counts in a single pass; the wide
    row is then unpivoted. Zero counts appear.
    """
    pairs = list(product(FLAG_COLUMNS, FLAG_COLUMNS))
    sums = [
        F.count_if((F.col(a) == 1) & (F.col(b) == 1)).alias(f"pair{i}") for i, (a, b) in enumerate(pairs)
    ]
    wide = flags.agg(*sums)
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("flag_a"), F.lit(b).alias("flag_b"), F.col(f"pair{i}").alias("users"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return wide.select(F.inline(rows))
