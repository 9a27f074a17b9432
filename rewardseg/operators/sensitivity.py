"""How reward segments change with the settings that define them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardseg.functions.statistics import PRIORITY, first_eligible, reward_flags, reward_statistics
from rewardseg.operators.cohort import COPIES, active_cohort, cutoff, sessions_since
from rewardseg.operators.history import running_statistics
from rewardseg.operators.rules import reward_detail
from rewardseg.settings import DEFAULT_MIN_SESSIONS, DEFAULT_SINCE, DEFAULT_THRESHOLD, as_date
from rewardseg.sources.tables import Tables

CUTOFFS = ("2022-10-04", "2023-01-04", "2023-04-04")
MINIMUMS = (5, 8, 12)
THRESHOLDS = ("0.0001", "0.001", "0.01")
_THRESHOLD = "decimal(5,4)"


def segmentation_sensitivity(
    tables: Tables,
    cutoffs: Sequence[str | dt.date] = CUTOFFS,
    minimums: Sequence[int] = MINIMUMS,
    thresholds: Sequence[str] = THRESHOLDS,
) -> DataFrame:
    """Users of each segment under every combination of settings, and how many keep their segment.

    ``unchanged`` counts users with the same segment under the standard
    settings. Sessions are read and joined once, for the earliest cutoff and the
    smallest minimum: their counts and sums are added up from the newest period
    back to each cutoff, and a user takes part in every setting it has enough
    sessions for.
    """
    standard = as_date(DEFAULT_SINCE), DEFAULT_MIN_SESSIONS, Decimal(str(DEFAULT_THRESHOLD))
    asked = {as_date(date) for date in cutoffs}, set(minimums), {Decimal(value) for value in thresholds}
    dates, counts_needed, limits = (sorted(values | {value}) for values, value in zip(asked, standard, strict=True))

    period = F.lit(None).cast("date")
    for date in dates:
        period = F.when(F.col("session_start") >= cutoff(date), F.lit(date)).otherwise(period)
    period = period.alias("since")
    members = active_cohort(tables.sessions, dates[0], counts_needed[0])
    counts = sessions_since(tables.sessions.select("user_id", "session_start"), dates[0]).groupBy("user_id", period)
    counts = counts.agg(F.count(F.lit(1)).alias("session_count"))
    sums = reward_detail(tables, dates[0], counts_needed[0]).groupBy("user_id", period).agg(*reward_statistics(weight=COPIES))
    running = running_statistics(members, counts, sums, "since", dates, newest_first=True)

    choices = F.explode(F.array(*[F.lit(limit).cast(_THRESHOLD) for limit in limits])).alias("threshold")
    users = running.where(F.col("session_count") >= counts_needed[0]).select("*", choices)
    flags = [flag.alias(name) for name, flag in reward_flags(F.col("threshold")).items()]
    users = users.select("user_id", "since", "threshold", "session_count", *flags).withColumn("assigned_segment", first_eligible())
    is_standard = (F.col("since") == F.lit(standard[0])) & (F.col("session_count") >= standard[1]) & (F.col("threshold") == F.lit(standard[2]))
    usual = F.max(F.when(is_standard, F.col("assigned_segment"))).over(Window.partitionBy("user_id"))
    users = users.withColumn("usual_segment", usual)
    reached = F.filter(F.array(*map(F.lit, counts_needed)), lambda minimum: minimum <= F.col("session_count"))
    keys = ["since", "min_sessions", "threshold", "assigned_segment"]
    found = users.select("*", F.explode(reached).alias("min_sessions")).groupBy(keys).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("assigned_segment") == F.col("usual_segment")).alias("unchanged")
    )
    grid = tables.sessions.sparkSession.createDataFrame(
        list(product(*map(sorted, asked), PRIORITY)),
        f"since date, min_sessions int, threshold {_THRESHOLD}, assigned_segment string",
    )
    return grid.join(found, keys, "left").fillna(0, ["users", "unchanged"])
