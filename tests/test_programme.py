"""The programme jobs against reference SQL, by their laws, and on cases worked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from rewardseg.operators import history, revenue, rules
from rewardseg.operators.audit import failing_rows, surplus_rows
from rewardseg.plans import  programme
from rewardseg.plans.programme_sql import programme_queries
from rewardseg.sources.tables import load_tables
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows
from tests.test_cases import DAY, Builder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(programme_queries()))
def test_job_matches_reference_sql(spark, name, scale):
    expected = duckdb_rows(data_dir(scale), programme_queries()[name])
    actual = getattr(programme, name)(spark, data_dir(scale))
    assert_same_rows(actual, expected, ordered=name in ("customer_segments", "segment_revenue"))


def test_customer_segments_replace_earlier_output(spark, scratch):
    path = str(Path(scratch) / "customers")
    rows = [programme.customer_segments(spark, data_dir("sf0.001"), path).collect() for _ in range(2)]
    assert rows[0] == rows[1] == spark.read.parquet(path).orderBy("user_id").collect()
    assert [r.user_id for r in rows[0]] == sorted(r.user_id for r in rows[0])


def test_last_snapshot_equals_current_segments(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    found = history.segment_history(tables).collect()
    last = {r.user_id: r.assigned_segment for r in found if r.snapshot_date == dt.date(2023, 8, 1)}
    assert last == {r.user_id: r.assigned_segment for r in rules.rule_segmentation(tables).collect()}
    entered = {}
    for row in sorted(found, key=lambda r: (r.user_id, r.snapshot_date)):
        assert row.previous_segment == entered.get(row.user_id)
        entered[row.user_id] = row.assigned_segment


def test_history_of_one_user(spark):
    """Made-up user: enters in March, books a hotel without discount in April, cancels it in June."""
    b = Builder()
    b.user(1)
    b.idle(1, 7)
    b.session(1, start=dt.datetime(2023, 2, 1))
    trip = b.trip(hotel=True)
    b.session(1, start=dt.datetime(2023, 3, 31, 23, 59), trip=trip, fb=True, hb=True, hd=True, hda=0.1)
    b.session(1, start=dt.datetime(2023, 5, 31), trip=trip, fb=True, hb=True, cancel=True)
    found = history.segment_history(b.tables(spark)).orderBy("snapshot_date").collect()
    bag, fees = "free_checked_bag_segment", "no_cancellation_fees_segment"
    assert [(r.snapshot_date.month, r.assigned_segment, r.previous_segment) for r in found] == [
        (3, bag, None), (4, bag, bag), (5, bag, bag), (6, fees, bag), (7, fees, fees), (8, fees, fees),
    ]


def test_revenue_by_hand(spark):
    """Made-up bookings: one copied, one cancelled by another user, one before the cutoff, one of an unknown trip."""
    b = Builder()
    for user in (1, 2):
        b.user(user)
        b.idle(user, 8)
    kept, gone, early = b.trip(), b.trip(hotel=False), b.trip()
    b.hotels.append((kept, 2, Decimal("10.01"), "Second - City", 3, DAY, DAY))
    b.hotels.append((kept, 2, Decimal("10.01"), "Second - City", 0, DAY, DAY))
    b.session(1, trip=kept, fda=0.25, hda=0.5)
    b.sessions.append(b.sessions[-1])
    b.session(1, trip=gone, fb=True)
    b.session(2, trip=gone, cancel=True, start=dt.datetime(2022, 12, 1))
    b.session(1, trip=early, start=dt.datetime(2023, 1, 3))
    b.session(1, trip=99)
    b.session(None, trip=early)
    tables = b.tables(spark)
    ledger = revenue.bookings(tables)
    assert ledger.count() == 4
    row = ledger.where(F.col("trip_id") == kept).first()
    assert (row.flight_usd, row.hotel_usd) == (Decimal("75.0000"), Decimal("110.0300"))
    assert ledger.where(F.col("trip_id") == gone).first().cancelled_at == dt.datetime(2022, 12, 1)
    segments = spark.createDataFrame([(1, "exclusive_discounts_segment"), (2, "free_hotel_meal_segment")], "user_id long, assigned_segment string")
    found = [tuple(r)[2:] for r in revenue.segment_revenue(ledger, segments).collect()]
    assert found == [(0, 0, 0, 0.0, 0.0), (1, 0, 0, 0.0, 0.0), (0, 0, 0, 0.0, 0.0), (1, 2, 1, 75.0, 110.03), (0, 0, 0, 0.0, 0.0)]


def test_audit_saves_what_it_counts(spark, scratch):
    for folder in ("odd", "empty"):
        tables_dir = data_dir("odd")
        if folder == "empty":
            tables_dir = str(Path(scratch) / folder)
            for name, df in load_tables(spark, data_dir("odd")).items():
                df.limit(0).write.parquet(f"{tables_dir}/{name}.parquet")
        path = Path(scratch) / f"audit-{folder}"
        found = programme.raw_data_audit(spark, tables_dir, str(path)).collect()
        assert len(found) == 14
        for row in found:
            saved = path / row.table_name / f"check_name={row.check_name}"
            assert row.failed_rows == (spark.read.parquet(str(saved)).count() if saved.exists() else 0)


def test_audit_of_rows_without_ids(spark):
    """Made-up rows: some have no id, some an id that no other table knows, and one session and one flight come twice."""
    b = Builder()
    b.user(1)
    trip, unused = b.trip(), b.trip(hotel=False)
    for user, named in ((1, trip), (1, None), (None, None), (2, 99)):
        b.session(user, trip=named)
    b.sessions.append(b.sessions[0])
    b.flights += [b.flights[0], (None, *b.flights[0][1:]), (None, *b.flights[0][1:])]
    b.hotels.append((None, *b.hotels[0][1:]))
    found = failing_rows(b.tables(spark))
    assert sorted((r.check_name, r.user_id, r.trip_id) for r in found["sessions"].collect() if r.check_name != "discount_mismatch") == [
        ("missing_user", None, None), ("repeated_session", 1, trip), ("unknown_trip", 2, 99), ("unknown_user", 2, 99),
    ]
    assert sorted((r.check_name, str(r.trip_id)) for r in found["flights"].collect()) == [
        ("repeated_trip", str(trip)), ("unused_trip", str(unused)), ("unused_trip", "None"), ("unused_trip", "None"),
    ]
    assert [(r.check_name, r.trip_id) for r in found["hotels"].collect()] == [("unused_trip", None)]


def test_audit_finds_all_failing_rows_in_one_pass(spark):
    """What is left to do reads the failing rows alone, not the raw tables again."""
    found = failing_rows(load_tables(spark, data_dir("odd")))
    for name in ("sessions", "flights", "hotels"):
        assert not [path for path in found[name].inputFiles() if f"/{name}.parquet" in path]


def test_surplus_rows(spark):
    rows = [(1, "a")] * 5 + [(1, "b")] * 2 + [(2, None), (2, None), (3, "a"), (None, "a"), (None, "a")]
    found = sorted(map(str, surplus_rows(spark.createDataFrame(rows, "key long, value string"), "key").collect()))
    assert found == sorted(map(str, spark.createDataFrame([(1, "a")] * 4 + [(1, "b")] * 2 + [(2, None)], "key long, value string").collect()))
