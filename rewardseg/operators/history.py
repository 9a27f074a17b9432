"""Reward segments as they stood on past dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardseg.functions.statistics import REWARD_STATISTICS, first_eligible, reward_flags, reward_statistics
from rewardseg.operators.cohort import COPIES, active_cohort, cutoff, sessions_since
from rewardseg.operators.rules import reward_detail
from rewardseg.settings import DEFAULT_MIN_SESSIONS, DEFAULT_SINCE, DEFAULT_THRESHOLD, as_date
from rewardseg.sources.tables import Tables

# The first day of each month since the first full one after the standard cutoff.
SNAPSHOTS = tuple(f"2023-{month:02}-01" for month in range(2, 9))


def first_snapshot(dates: Sequence[dt.date]) -> Column:
    """The first of the sorted ``dates`` that lies after a session's start."""
    column = F.lit(None).cast("date")
    for date in reversed(dates):
        column = F.when(F.col("session_start") < cutoff(date), F.lit(date)).otherwise(column)
    return column


def running_statistics(
    members: DataFrame, counts: DataFrame, sums: DataFrame, period: str, dates: Sequence[dt.date], newest_first: bool = False
) -> DataFrame:
    """Session counts and reward statistics per member and date, added up over all periods so far.

    ``counts`` and ``sums`` have a row for each user and date in the column
    ``period`` with any session. Periods are added from the first date on, or
    from the last one.
    """
    grid = members.select("user_id", F.explode(F.array(*map(F.lit, dates))).alias(period))
    periods = grid.join(counts, ["user_id", period], "left").join(sums, ["user_id", period], "left")
    order = F.desc(period) if newest_first else F.asc(period)
    so_far = Window.partitionBy("user_id").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.select("user_id", period, *[F.sum(name).over(so_far).alias(name) for name in ("session_count", *REWARD_STATISTICS)])


def segment_history(
    tables: Tables,
    snapshots: Sequence[str | dt.date] = SNAPSHOTS,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Each cohort user's segment at each snapshot, and the one at the snapshot before.

    A snapshot sees sessions from ``since`` to before its date, and the other
    tables as they are. Sessions are read and joined once: what the reward rules
    need are counts and sums, so those of each period are added up over all
    periods before a snapshot. Users never leave the cohort, as their sessions
    only become more; ``previous_segment`` is NULL when they enter it.
    """
    dates = sorted({as_date(date) for date in snapshots})
    seen = replace(tables, sessions=tables.sessions.where(F.col("session_start") < cutoff(dates[-1])))
    snapshot = first_snapshot(dates).alias("snapshot_date")
    members = active_cohort(seen.sessions, since, min_sessions)
    counts = sessions_since(seen.sessions.select("user_id", "session_start"), since).groupBy("user_id", snapshot)
    counts = counts.agg(F.count(F.lit(1)).alias("session_count"))
    sums = reward_detail(seen, since, min_sessions).groupBy("user_id", snapshot).agg(*reward_statistics(weight=COPIES))

    running = running_statistics(members, counts, sums, "snapshot_date", dates).where(F.col("session_count") >= min_sessions)
    flags = running.select("user_id", "snapshot_date", *[flag.alias(name) for name, flag in reward_flags(threshold).items()])
    assigned = flags.select("snapshot_date", "user_id", first_eligible().alias("assigned_segment"))
    by_date = Window.partitionBy("user_id").orderBy("snapshot_date")
    return assigned.withColumn("previous_segment", F.lag("assigned_segment").over(by_date))
