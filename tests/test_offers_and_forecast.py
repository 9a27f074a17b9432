"""Offers, demographics, setting sensitivity and forecast on cases worked by hand and by their laws.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rewardseg.operators import demographics, destinations, forecast
from rewardseg.plans import batch, programme
from rewardseg.sources.tables import expected_schema, load_tables
from tests.conftest import data_dir
from tests.test_cases import Builder


def flights_to(b: Builder, user, *airports, cancelled=False):
    for airport in airports:
        trip = b.trip(hotel=False)
        b.flights[-1] = (*b.flights[-1][:9], airport, *b.flights[-1][10:])
        b.session(user, trip=trip, fb=True)
        if cancelled:
            b.session(None, trip=trip, cancel=True)


def test_offers_by_hand(spark):
    b = Builder()
    for user in (1, 2, 3, 4):
        b.user(user)
        b.idle(user, 8)
    flights_to(b, 1, "X", "X")
    flights_to(b, 1, "Y", cancelled=True)
    flights_to(b, 2, "X", "Y", "AAA")  # AAA is everyone's home airport
    flights_to(b, 3, "X", "Z")
    flights_to(b, 9, "Y", "W")  # has too few sessions to get offers
    tables = b.tables(spark)
    cohort = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id long")
    found = {(r.user_id, r.rank): (r.destination_airport, r.score) for r in destinations.destination_offers(tables, cohort).collect()}
    assert found == {
        (1, 1): ("Z", round(1 / 3**0.5, 9)),
        (1, 2): ("Y", round(1 / 6**0.5, 9)),
        (2, 1): ("W", round(1 / 2**0.5, 9)),
        (2, 2): ("Z", round(1 / 3**0.5, 9)),
        (3, 1): ("Y", round(1 / 6**0.5, 9)),
    }


def test_offers_are_scored_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(destinations, "TASK_SIMILARITIES", 4)
    b = Builder()
    for user in range(20):
        b.user(user)
        flights_to(b, user, "X", f"Y{user % 3}")
    cohort = spark.range(20).withColumnRenamed("id", "user_id")
    offers = destinations.destination_offers(b.tables(spark), cohort).withColumn("task", F.spark_partition_id()).collect()
    tasks = {}
    for row in offers:
        tasks.setdefault(row.task, set()).add(row.user_id)
    assert len(offers) == 40 and sum(map(len, tasks.values())) == 20
    assert len(tasks) > 5


def test_offers_are_scored_where_their_users_are(spark, monkeypatch):
    """Scores aren't shuffled, even if Spark broadcasts nothing by itself; too many pairs change the plan, not the offers."""
    monkeypatch.setattr(destinations, "TASK_SIMILARITIES", 4)
    b = Builder()
    for user in range(20):
        b.user(user)
        flights_to(b, user, "X", f"Y{user % 3}")
    b.users.append(b.users[0])
    cohort = spark.range(20).withColumnRenamed("id", "user_id")
    tables, found = b.tables(spark), []
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for pairs in (destinations.BROADCAST_PAIRS, 0):
            monkeypatch.setattr(destinations, "BROADCAST_PAIRS", pairs)
            found.append(destinations.destination_offers(tables, cohort).withColumn("task", F.spark_partition_id()).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len({row.task for row in found[0]}) > 5
    assert sorted(row[:4] for row in found[0]) == sorted(row[:4] for row in found[1])


def test_demographics_by_hand(spark):
    def user(key, gender, country, born=dt.date(1990, 9, 2)):
        return key, born, gender, None, True, country, "City", "AAA", 0.0, 0.0, dt.date(2021, 9, 1)

    users = spark.createDataFrame([user(1, " f", "usa "), user(2, "F", "  "), user(3, "m", None, None)], expected_schema("users"))
    segments = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "b")], "user_id long, assigned_segment string")
    rows = demographics.segment_demographics(segments, users).collect()
    found = {(r.attribute, r.value, r.assigned_segment): (r.users, r.share, pytest.approx(r.lift)) for r in rows}
    assert found[("gender", "F", "a")] == (1, 1.0, 2.0)
    assert found[("gender", "unknown", "b")] == (1, 1 / 3, 4 / 3)
    assert found[("age_band", "30", "a")] == (1, 1.0, 2.0)
    assert found[("member_years", "2", "b")] == (2, 2 / 3, 8 / 9)
    assert found[("home_country", "usa", "a")] == (1, 1.0, 4.0)
    assert found[("home_country", "unknown", "b")] == (3, 1.0, 4 / 3)
    assert found[("married", "unknown", "b")] == (3, 1.0, 1.0)


def test_sensitivity_laws(spark):
    rows = programme.segmentation_sensitivity(spark, data_dir("sf0.01")).collect()
    users = {(str(r.since), r.min_sessions, float(r.threshold), r.assigned_segment): r.users for r in rows}
    assert len(users) == 135
    standard = [r for r in rows if (str(r.since), r.min_sessions, float(r.threshold)) == ("2023-01-04", 8, 0.0001)]
    assert all(r.users == r.unchanged for r in standard)
    counts = {r.assigned_segment: r["count"] for r in batch.segment_counts(spark, data_dir("sf0.01")).collect()}
    assert {r.assigned_segment: r.users for r in standard if r.users} == counts
    for (since, minimum, threshold, segment), n in users.items():
        assert all(n >= users[since, more, threshold, segment] for more in (5, 8, 12) if more > minimum)
        if segment == "exclusive_discounts_segment":
            assert all(n >= users[since, minimum, higher, segment] for higher in (0.0001, 0.001, 0.01) if higher > threshold)


def test_forecast_ranks_users_and_ignores_the_future(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    found = {r.user_id: r for r in forecast.booking_forecast(tables).collect()}
    booked, other = ([r.score for r in found.values() if r.booked == value] for value in (1, 0))
    better = sum((a > b) + (a == b) / 2 for a in booked for b in other)
    assert better >= 0.6 * len(booked) * len(other)
    assert abs(sum(r.score for r in found.values()) - len(booked)) <= 0.1 * len(found)
    past = replace(tables, sessions=tables.sessions.where("session_start < TIMESTAMP_NTZ '2023-07-01 00:00:00'"))
    again = {r.user_id: r for r in forecast.booking_forecast(past).collect()}
    assert again.keys() == found.keys()
    assert all(r.booked == 0 and r.score == pytest.approx(found[user].score, abs=1e-9) for user, r in again.items())


def test_forecast_without_past_bookings(spark):
    b = Builder()
    b.idle(1, 8)
    for start in (dt.datetime(2023, 7, 1), dt.datetime(2023, 7, 29)):
        b.session(1, start=start, trip=b.trip())
    b.idle(2, 7)
    tables = b.tables(spark)
    assert [tuple(r) for r in forecast.booking_forecast(tables).collect()] == [(1, 1 / 5, 1)]  # one user on three past dates
    none = replace(tables, sessions=tables.sessions.where(F.lit(False)))
    assert forecast.booking_forecast(none).collect() == []
