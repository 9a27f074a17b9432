"""Hand-worked cases for the cohort, reward rules, distances, dates, features,
k-means rounds, silhouette and segmentation comparison.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rewardseg.functions.geo import FORMULAS, distance, register_distance_functions
from rewardseg.operators import features, reports, rules
from rewardseg.operators.cohort import active_cohort, cohort_detail
from rewardseg.operators.profile import user_age, user_profile, user_tenure
from rewardseg.sources.tables import Tables, expected_schema

DAY = dt.datetime(2023, 1, 5, 10, 0, 0)


class Builder:
    """Builds the four tables: each user has 8 idle sessions on 2023-01-05
    unless sessions are replaced; a flight costs 100, has 1 bag and goes from
    (0, 0) to (0, 1)."""

    def __init__(self):
        self.sessions, self.users, self.flights, self.hotels = [], [], [], []
        self._sid = 0
        self._trip = 1000

    def session(self, user, start=DAY, trip=None, fd=False, fda=None, hd=False, hda=None, fb=False, hb=False,
                cancel=False):
        self._sid += 1
        self.sessions.append(
            (self._sid, user, trip, start, start + dt.timedelta(seconds=60), fd, hd,
             None if fda is None else Decimal(str(fda)), None if hda is None else Decimal(str(hda)),
             fb, hb, 5, cancel)
        )

    def user(self, user, lat=0.0, lon=0.0):
        self.users.append((user, dt.date(1990, 1, 1), "F", False, True, "C", "City", "AAA", lat, lon,
                           dt.date(2022, 1, 1)))

    def trip(self, flight=True, hotel=True, bags=1, dest=(0.0, 1.0)):
        self._trip += 1
        if flight:
            self.flights.append((self._trip, 1, True, bags, dest[0], dest[1], Decimal("100.00"), "AAA", "Dest",
                                 "BBB", DAY, None, "Air"))
        if hotel:
            self.hotels.append((self._trip, 1, Decimal("80.00"), "Hotel - City", 2, DAY, DAY))
        return self._trip

    def idle(self, user, n):
        for _ in range(n):
            self.session(user)

    def tables(self, spark) -> Tables:
        return Tables(
            sessions=spark.createDataFrame(self.sessions, expected_schema("sessions")),
            users=spark.createDataFrame(self.users, expected_schema("users")),
            flights=spark.createDataFrame(self.flights, expected_schema("flights")),
            hotels=spark.createDataFrame(self.hotels, expected_schema("hotels")),
        )


def rule_cases(spark) -> Tables:
    b = Builder()
    # 1: one of 8 sessions just before the cutoff -> only 7 count
    b.user(1)
    b.idle(1, 7)
    b.session(1, start=dt.datetime(2023, 1, 3, 23, 59, 59))
    # 2: one of 8 exactly at the cutoff
    b.user(2)
    b.idle(2, 7)
    b.session(2, start=dt.datetime(2023, 1, 4, 0, 0, 0))
    # 3: one flight-and-hotel booking
    b.user(3)
    b.idle(3, 7)
    b.session(3, trip=b.trip(), fb=True, hb=True)
    # 4: as 3 with hotel discount 0.10
    b.user(4)
    b.idle(4, 7)
    b.session(4, trip=b.trip(), fb=True, hb=True, hd=True, hda=0.10)
    # 5: as 4 with a cancellation session
    b.user(5)
    b.idle(5, 6)
    t = b.trip()
    b.session(5, trip=t, fb=True, hb=True, hd=True, hda=0.10)
    b.session(5, trip=t, fb=True, hb=True, cancel=True)
    # 6: as 4 with flight discount 0.20
    b.user(6)
    b.idle(6, 7)
    b.session(6, trip=b.trip(), fb=True, hb=True, hd=True, hda=0.10, fd=True, fda=0.20)
    # 7: as 4 but no hotel booked
    b.user(7)
    b.idle(7, 7)
    b.session(7, trip=b.trip(hotel=False), fb=True, hb=False, hd=True, hda=0.10)
    # 8: as 6 flying to (0, 0)
    b.user(8)
    b.idle(8, 7)
    b.session(8, trip=b.trip(dest=(0.0, 0.0)), fb=True, hb=True, hd=True, hda=0.10, fd=True, fda=0.20)
    # 9: as 6 without a users row
    b.idle(9, 7)
    b.session(9, trip=b.trip(), fb=True, hb=True, hd=True, hda=0.10, fd=True, fda=0.20)
    # 10: as 6 with flight discount 0.01
    b.user(10)
    b.idle(10, 7)
    b.session(10, trip=b.trip(), fb=True, hb=True, hd=True, hda=0.10, fd=True, fda=0.01)
    # 11: flight only, 0 bags, flight discount 0.20, then a cancellation
    b.user(11)
    b.idle(11, 6)
    t = b.trip(hotel=False, bags=0)
    b.session(11, trip=t, fb=True, fd=True, fda=0.20)
    b.session(11, trip=t, fb=True, cancel=True)
    # NULL user: idle
    b.idle(None, 9)
    return b.tables(spark)


EXPECTED_FLAGS = {  # user: flags in priority order (bag, meal, cancel, discounts, night), segment
    2: ((1, 1, 0, 0, 0), "free_checked_bag_segment"),
    3: ((0, 1, 0, 0, 0), "free_hotel_meal_segment"),
    4: ((0, 0, 0, 0, 0), "free_checked_bag_segment"),
    5: ((0, 0, 1, 0, 0), "no_cancellation_fees_segment"),
    6: ((0, 0, 0, 1, 0), "exclusive_discounts_segment"),
    7: ((0, 0, 0, 0, 1), "one_night_hotel_free_with_flight_segment"),
    8: ((0, 0, 0, 0, 0), "free_checked_bag_segment"),
    9: ((0, 0, 0, 0, 0), "free_checked_bag_segment"),
    10: ((0, 0, 0, 0, 0), "free_checked_bag_segment"),
    11: ((1, 1, 1, 1, 1), "free_checked_bag_segment"),
}


def test_cohort_boundaries(spark):
    t = rule_cases(spark)
    members = {r.user_id: r.session_count for r in active_cohort(t.sessions).collect()}
    assert set(members) == set(range(2, 12))
    assert all(n == 8 for n in members.values())


def test_rule_flags_and_segments(spark):
    t = rule_cases(spark)
    flags = {r.user_id: r for r in rules.segment_flags(t).collect()}
    segments = {r.user_id: r.assigned_segment for r in rules.rule_segmentation(t).collect()}
    assert set(flags) == set(EXPECTED_FLAGS)
    for user, (expected, segment) in EXPECTED_FLAGS.items():
        row = flags[user]
        got = (
            row.free_checked_bag_segment,
            row.free_hotel_meal_segment,
            row.no_cancellation_fees_segment,
            row.exclusive_discounts_segment,
            row.one_night_hotel_free_with_flight_segment,
        )
        assert got == expected, user
        assert segments[user] == segment, user


def test_profile_values(spark):
    t = rule_cases(spark)
    profile = {r.user_id: r for r in user_profile(t).collect()}
    assert profile[2].total_base_fare_usd is None and profile[2].avg_checked_bags is None
    assert profile[3].std_base_fare_usd is None
    assert profile[5].total_base_fare_usd == Decimal("200.00")
    assert math.isclose(profile[6].bargain_hunter_index, 0.0044968073, rel_tol=1e-7)
    assert profile[8].bargain_hunter_index is None
    assert profile[9].bargain_hunter_index is None and profile[9].birthdate is None and profile[9].age is None
    assert math.isclose(profile[10].bargain_hunter_index, 0.0000112420, rel_tol=1e-5)
    assert math.isclose(profile[11].bargain_hunter_index, 0.0022484036, rel_tol=1e-7)
    assert len(user_profile(t).columns) == 61


def test_detail_keeps_copies(spark):
    t = rule_cases(spark)
    repeated = Tables(t.sessions, t.users, t.flights.unionByName(t.flights), t.hotels)
    base = cohort_detail(t).count()
    doubled = cohort_detail(repeated)
    # every session with a flight row now yields two rows
    with_flight = cohort_detail(t).where(F.col("seats").isNotNull()).count()
    assert doubled.count() == base + with_flight


ROUTES = [  # lat1, lon1, lat2, lon2, planar, great circle, equatorial, oblate-scaled
    (33.9416, -118.4085, 40.6413, -73.7781, 4183.8608, 3974.3362, 4188.6142, 20183401.0),
    (40.6413, -73.7781, 33.9416, -118.4085, 3838.6651, 3974.3362, 3842.9697, 17513504.7),
    (10.0, 20.0, 10.0, 20.0, 0.0, 0.0, 0.0, 0.0),
    (0.0, 0.0, 0.0, 1.0, 111.19, 111.1949, 111.3195, 710011.0),
    (45.0, 0.0, 46.0, 0.0, 111.19, 111.1949, 111.3195, 501215.5),
    (0.0, 179.0, 0.0, -179.0, 39806.02, 222.3899, 39852.3777, 254183924.8),
    (0.0, 0.0, 0.0, 180.0, 20014.2, 20015.0868, 20037.5083, 127801973.3),
    (None, 0.0, 0.0, 1.0, None, None, None, None),
]


def test_route_distances(spark):
    df = spark.createDataFrame([r[:4] for r in ROUTES], "lat1 double, lon1 double, lat2 double, lon2 double")
    out = df.select(*[distance(f, "lat1", "lon1", "lat2", "lon2").alias(f) for f in FORMULAS]).collect()
    for row, expected in zip(out, ROUTES):
        for f, want in zip(FORMULAS, expected[4:]):
            got = row[f]
            if want is None:
                assert got is None
            else:
                assert math.isclose(got, want, rel_tol=1e-7, abs_tol=1e-4), (f, expected, got)


def test_distance_sql_functions_inline_and_aggregate(spark):
    register_distance_functions(spark)
    df = spark.createDataFrame([r[:4] for r in ROUTES[:2]], "lat1 double, lon1 double, lat2 double, lon2 double")
    df.createOrReplaceTempView("test_routes")
    row = spark.sql(
        "SELECT sum(haversine_distance(lat1, lon1, lat2, lon2)) AS planar,"
        " max(haversine_distance_oblate(lat1, lon1, lat2, lon2)) AS oblate FROM test_routes"
    ).first()
    assert math.isclose(row.planar, 4183.8608 + 3838.6651, rel_tol=1e-7)
    assert math.isclose(row.oblate, 20183401.0, rel_tol=1e-7)
    plan = spark.sql("SELECT haversine_distance(lat1, lon1, lat2, lon2) FROM test_routes")._jdf.queryExecution()
    assert "PythonUDF" not in plan.executedPlan().toString()


DATES = [
    (dt.date(2023, 1, 31), dt.date(2023, 2, 28), 0, 0),
    (dt.date(2020, 2, 29), dt.date(2023, 2, 28), 2, 35),
    (dt.date(1990, 9, 1), dt.date(2023, 9, 1), 33, 396),
    (dt.date(1990, 9, 2), dt.date(2023, 9, 1), 32, 395),
]


@pytest.mark.parametrize("start, as_of, years, months", DATES)
def test_completed_years_and_months(spark, start, as_of, years, months):
    users = spark.createDataFrame([(1, start, start)], "user_id bigint, birthdate date, sign_up_date date")
    assert user_age(users, as_of).first().age == years
    assert user_tenure(users, as_of).first().sign_up_since_months == months


def test_impute_mean(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "user_id bigint, x int")
    out = {r.user_id: r.x for r in features.impute_mean(df, ("x",)).collect()}
    assert out == {1: 1.0, 2: 2.0, 3: 1.5}


def test_impute_all_null_names_feature(spark):
    df = spark.createDataFrame([(1, None, 1.0)], "user_id bigint, x double, y double")
    with pytest.raises(features.AllNullFeature, match="x"):
        features.impute_mean(df, ("x", "y"))


def test_standardize(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, None, 7.0), (3, 3.0, 7.0)], "user_id bigint, x double, c double")
    out = {r.user_id: (r.x, r.c) for r in features.standardize(df, ("x", "c")).collect()}
    assert math.isclose(out[1][0], -1.224745, rel_tol=1e-6)
    assert out[2][0] == 0.0
    assert math.isclose(out[3][0], 1.224745, rel_tol=1e-6)
    assert {v[1] for v in out.values()} == {0.0}


def test_segmentation_comparison(spark):
    left = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, "B")], "user_id bigint, assigned_segment string")
    right = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (5, "y")], "user_id bigint, assigned_segment string")
    aligned = reports.align_segmentations(left, right)
    rows = [tuple(r) for r in reports.segment_contingency(aligned).collect()]
    assert rows == [("A", "x", 2), ("B", "y", 1)]


def test_segment_distribution_reports_empty_segments(spark):
    seg = spark.createDataFrame([(1, "free_checked_bag_segment"), (2, "free_checked_bag_segment")],
                                "user_id bigint, assigned_segment string")
    rows = [tuple(r) for r in reports.segment_distribution(seg).collect()]
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0][2:] == (2, 2) and all(r[2] == 0 and r[3] == 2 for r in rows[1:])


def test_distance_functions_in_aggregates_over_routes(spark):
    from rewardseg.operators.routes import routes
    from rewardseg.sources.tables import load_tables
    from tests.conftest import data_dir

    register_distance_functions(spark)
    routes(load_tables(spark, data_dir("odd"))).createOrReplaceTempView("odd_routes")
    row = spark.sql(
        "SELECT count(haversine_distance(lat1, lon1, lat2, lon2)) AS n,"
        " max(haversine_distance_oblate(lat1, lon1, lat2, lon2)) AS m,"
        " count(*) AS total FROM odd_routes"
    ).first()
    assert 0 < row.n <= row.total and row.m > 0


def test_release_scratch_removes_only_its_own_folders(spark, scratch):
    from pathlib import Path

    from rewardseg.settings import materialize, release_scratch

    own = Path(scratch) / "given"
    spark.range(3).write.parquet(str(own))
    saved = materialize(spark.range(5), "scratch_test")
    assert saved.count() == 5
    saved_path = Path(saved.inputFiles()[0].removeprefix("file:")).parent
    assert release_scratch(spark) >= 1
    assert not saved_path.exists()
    assert own.exists()
