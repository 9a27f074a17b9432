"""Plan shape of the relational jobs: pushed-down cutoff, pruned scans, no
Python evaluation, no cartesian products, and copied trip rows merged before
the join; plus a skew case whose results are checked against the reference SQL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from rewardseg.plans import batch
from rewardseg.plans.reference_sql import reference_queries
from rewardseg.sources.tables import expected_schema
from tests.conftest import data_dir
from tests.oracle import Result, assert_same_rows, duckdb_rows

RELATIONAL_JOBS = [
    "rule_segments",
    "segment_flags",
    "user_profile",
    "cohort_detail",
    "segment_totals",
    "segment_distribution",
    "flag_overlap_counts",
    "route_distance_great_circle",
    "distance_sql_functions",
    "table_summary",
]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL_JOBS)
def test_no_python_or_cartesian_operators(spark, name):
    plan = executed_plan(getattr(batch, name)(spark, data_dir("sf0.01")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def _scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]


def test_cutoff_pushed_into_scan_and_columns_pruned(spark):
    df = batch.rule_segments(spark, data_dir("sf0.01"))
    df.collect()
    text = df._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(session_start," in text
    physical = df._jdf.queryExecution().executedPlan().toString()
    flights_scan = [line for line in physical.splitlines() if "flights.parquet" in line]
    assert flights_scan, "flights scan not found"
    for line in flights_scan:
        assert "trip_airline" not in line and "departure_time" not in line
    users_scan = [line for line in physical.splitlines() if "users.parquet" in line]
    for line in users_scan:
        assert "home_city" not in line and "birthdate" not in line


def test_copies_merged_before_trip_join(spark):
    # Detail rows are returned one by one, so merged copies are repeated after the join.
    plan = executed_plan(batch.cohort_detail(spark, data_dir("sf0.01")))
    assert "__copy" in plan
    # Statistics count merged copies by weight.
    for job in (batch.user_profile, batch.flight_stats, batch.segment_flags):
        plan = executed_plan(job(spark, data_dir("sf0.01")))
        assert plan.count("HashAggregate") >= 4  # cohort, flights copies, hotels copies, per-user statistics
        assert "__copy#" not in plan


def _write(spark, folder: Path, name: str, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))


def test_hot_keys(spark, scratch):
    """One user holds a third of all sessions, one trip's copied flights rows are
    a third of all flights rows, and most sessions have no trip."""
    # all rows made up for the test
    folder = Path(scratch) / "hot"
    day = dt.datetime(2023, 2, 1, 12, 0, 0)
    sessions, flights, hotels, users = [], [], [], []
    sid = 0
    for user in range(1, 61):
        users.append((user, dt.date(1980, 5, 5), "M", True, False, "C", "Town", "AAA", 10.0 + user, 20.0,
                      dt.date(2022, 3, 3)))
        for i in range(9):
            sid += 1
            trip = 5000 + sid if i % 4 == 0 else None
            sessions.append((sid, user, trip, day + dt.timedelta(hours=i), day + dt.timedelta(hours=i, minutes=3),
                             i % 3 == 0, i % 5 == 0, Decimal("0.10") if i % 3 == 0 else None,
                             Decimal("0.20") if i % 5 == 0 else None, trip is not None, trip is not None and i % 8 == 0,
                             3, False))
            if trip is not None:
                flights.append((trip, 1, True, i % 3, 30.0, 40.0 + user, Decimal("250.00"), "AAA", "Dest", "BBB",
                                day, None, "Air"))
                hotels.append((trip, 1, Decimal("90.00"), "H - T", 1, day, day))
    hot_user = 999
    users.append((hot_user, None, None, None, None, None, None, None, 1.0, 2.0, None))
    hot_trip = 777
    for i in range(len(sessions) // 2):
        sid += 1
        sessions.append((sid, hot_user, hot_trip if i % 50 == 0 else None, day, None, True, False,
                         Decimal("0.05"), None, i % 50 == 0, False, 9000, i % 97 == 0))
    flights += [(hot_trip, 2, False, 1, 5.0, 6.0, Decimal("120.00"), "X", "Y", "Z", day, None, "Air")] * (
        len(flights) // 2
    )
    _write(spark, folder, "sessions", sessions, expected_schema("sessions"))
    _write(spark, folder, "users", users, expected_schema("users"))
    _write(spark, folder, "flights", flights, expected_schema("flights"))
    _write(spark, folder, "hotels", hotels, expected_schema("hotels"))
    for name in (
        "segment_flags",
        "rule_segmentation",
        "user_profile",
        "session_stats",
        "flight_stats",
        "discount_proportions",
        "discount_savings",
        "mean_session_time",
        "savings_per_km",
        "bargain_index",
        "flag_discounts",
    ):
        expected = duckdb_rows(str(folder), reference_queries()[name])
        actual = getattr(batch, name if name != "rule_segmentation" else "rule_segments")(spark, str(folder))
        assert_same_rows(actual, expected)


def test_cohort_detail_scans_sessions_once_per_branch(spark):
    # With broadcasts and runtime re-planning off, the static plan is the one a
    # large cluster starts from: sessions are read for the cohort count and for
    # the two trip branches, and no branch is spent on NULL users, which the
    # cohort semi-join has already removed.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = batch.cohort_detail(spark, data_dir("sf0.01"))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "sessions.parquet" in line]
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert 1 <= len(scans) <= 3, scans


def _tasks_with_rows(spark, df, column: str, value) -> int:
    """How many tasks of a plan's last stage hold rows with ``column`` equal to ``value``."""
    from pyspark.sql import functions as F

    return df.where(F.col(column) == value).select(F.spark_partition_id().alias("task")).distinct().count()


def _hot_tables(spark):
    """Made-up tables: user 1 has 40 % of all sessions, and trip 7 very many copied flights and hotels rows."""
    from tests.test_cases import Builder

    b = Builder()
    for user in range(1, 60):
        b.user(user)
        b.idle(user, 9)
    b.idle(1, 350)
    trip = b.trip()
    b.session(2, trip=trip, fb=True, hb=True, hd=True, hda=0.10, fd=True, fda=0.20)
    b.session(3, trip=b.trip(), fb=True)
    b.flights += [b.flights[0]] * 299 + [(*b.flights[0][:3], 4, *b.flights[0][4:])] * 100
    b.hotels += [b.hotels[0]] * 49
    return b.tables(spark), trip


def test_sessions_of_a_large_user_are_spread_over_tasks(spark, monkeypatch):
    from rewardseg.operators import cohort, rules

    tables, _ = _hot_tables(spark)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    results = []
    for size in (10_000, 40):
        monkeypatch.setattr(cohort, "PIECE_SESSIONS", size)
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            members = cohort.join_users(tables.sessions, cohort.active_cohort(tables.sessions))
            tasks = _tasks_with_rows(spark, members, "user_id", 1)
            assert tasks == 1 if size == 10_000 else tasks > 3
            detail = cohort.cohort_detail(tables)
            results.append([
                sorted(map(str, detail.collect())),
                sorted(map(str, cohort.cohort_sessions(tables.sessions).collect())),
                sorted(map(str, rules.segment_flags(tables).collect())),
            ])
        finally:
            for key in settings:
                spark.conf.unset(key)
    assert results[0] == results[1]
    assert len(results[0][1]) == tables.sessions.count()


def test_many_copies_of_a_trip_are_spread_over_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from rewardseg.operators import cohort

    tables, trip = _hot_tables(spark)
    copies = cohort.sessions_with_trips(tables).where(F.col("trip_id") == trip)
    assert copies.groupBy("checked_bags").count().orderBy("checked_bags").collect() == [(1, 300 * 50), (4, 100 * 50)]
    whole = sorted(map(str, copies.collect()))
    for size in (1000, 7):
        monkeypatch.setattr(cohort, "REPEATED_AT_ONCE", size)
        spread = cohort.sessions_with_trips(tables).where(F.col("trip_id") == trip)
        assert sorted(map(str, spread.collect())) == whole
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _tasks_with_rows(spark, spread, "trip_id", trip) > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_deviations_of_weighted_rows(spark):
    """The statistics of counted copies equal those of repeated rows, for hardly varying large numbers too."""
    from pyspark.sql import functions as F

    from rewardseg.functions.statistics import sample_deviation
    from rewardseg.operators.cohort import COPIES, cohort_detail
    from rewardseg.operators.profile import profile_from_detail

    tables, _ = _hot_tables(spark)
    repeated = profile_from_detail(cohort_detail(tables), users=tables.users)
    counted = profile_from_detail(cohort_detail(tables, weight=COPIES), users=tables.users, weight=COPIES)
    assert repeated.schema.simpleString() == counted.schema.simpleString()
    assert_same_rows(counted, Result(repeated.columns, repeated.collect()))

    rows = spark.sql("SELECT CAST(x AS DECIMAL(12,2)) x, n FROM VALUES (9999999999.98, 3L), (9999999999.99, 2L), (NULL, 9L) t(x, n)")
    assert rows.agg(sample_deviation(F.col("x"), 2, "n")).first()[0] == pytest.approx((0.3**0.5) / 100, rel=1e-12)
    assert rows.where("n = 3").agg(sample_deviation(F.col("x"), 2, "n")).first()[0] == 0.0
    assert rows.where("x IS NULL").agg(sample_deviation(F.col("x"), 2, "n")).first()[0] is None
    # Sums of squares beyond 38 digits.
    huge = spark.sql("SELECT CAST(x AS DECIMAL(12,2)) x, 4000000000000L n FROM VALUES (1000000000), (3000000000) t(x)")
    assert huge.agg(sample_deviation(F.col("x"), 2, "n")).first()[0] == pytest.approx(1e9, rel=1e-6)
