"""Properties: distance formulas against NumPy on generated coordinates, the
great-circle distance's symmetry, and relational jobs that give the same rows
however their inputs are partitioned."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rewardseg.functions.geo import distance
from rewardseg.operators import rules
from rewardseg.operators.profile import user_profile
from rewardseg.sources.tables import Tables, load_tables
from tests.conftest import data_dir
from tests.oracle import Result, assert_same_rows

latitudes = st.floats(min_value=-89.9, max_value=89.9, allow_nan=False)
longitudes = st.floats(min_value=-180.0, max_value=180.0, allow_nan=False)
routes = st.lists(st.tuples(latitudes, longitudes, latitudes, longitudes), min_size=1, max_size=40)


def numpy_distances(r: np.ndarray) -> dict[str, np.ndarray]:
    lat1, lon1, lat2, lon2 = r.T
    p1, p2, l1, l2 = np.radians(lat1), np.radians(lat2), np.radians(lon1), np.radians(lon2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
    h = np.minimum(h, 1.0)
    theta = np.sqrt((p2 - p1) ** 2 + ((l2 - l1) * np.cos(p1)) ** 2)
    a, b = 6378.137, 6356.7523
    ac, bs = a * np.cos(p1), b * np.sin(p1)
    radius = np.sqrt((ac**4 + bs**4) / (ac**2 + bs**2))
    return {
        "planar": 111.19 * np.sqrt((lat2 - lat1) ** 2 + ((lon2 - lon1) * np.cos(lat1 / 57.3)) ** 2),
        "great_circle": 2 * 6371.0 * np.arctan2(np.sqrt(h), np.sqrt(1 - h)),
        "equatorial": a * theta,
        "oblate_scaled": a * theta * radius,
    }


@settings(max_examples=8, deadline=None)
@given(routes)
def test_distances_match_numpy_and_great_circle_is_symmetric(spark, batch):
    df = spark.createDataFrame(batch, "lat1 double, lon1 double, lat2 double, lon2 double")
    names = ("planar", "great_circle", "equatorial", "oblate_scaled")
    rows = df.select(
        *[distance(n, "lat1", "lon1", "lat2", "lon2").alias(n) for n in names],
        distance("great_circle", "lat2", "lon2", "lat1", "lon1").alias("reversed"),
    ).collect()
    expected = numpy_distances(np.array(batch, dtype=np.float64))
    for i, row in enumerate(rows):
        for n in names:
            assert math.isclose(row[n], expected[n][i], rel_tol=1e-9, abs_tol=1e-6), (n, batch[i])
        assert math.isclose(row["great_circle"], row["reversed"], rel_tol=1e-9, abs_tol=1e-6)


def _as_result(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])


def _repartitioned(tables: Tables, parts: int) -> Tables:
    return Tables(*(getattr(tables, name).repartition(parts) for name in ("sessions", "users", "flights", "hotels")))


def test_results_do_not_depend_on_partitioning(spark):
    tables = load_tables(spark, data_dir("odd"))
    flags = _as_result(rules.segment_flags(tables))
    profile = _as_result(user_profile(tables))
    for parts in (1, 7):
        shuffled = _repartitioned(tables, parts)
        assert_same_rows(rules.segment_flags(shuffled), flags)
        assert_same_rows(user_profile(shuffled), profile)


def test_weighted_rows_equal_repeated_rows(spark):
    from pyspark.sql import functions as F

    from rewardseg.functions.statistics import REWARD_STATISTICS, reward_statistics
    from rewardseg.operators.cohort import cohort_detail
    from rewardseg.operators.rules import COPIES

    tables = load_tables(spark, data_dir("odd"))
    repeated = cohort_detail(tables).groupBy("user_id").agg(*reward_statistics())
    weighted = cohort_detail(tables, weight=COPIES).groupBy("user_id").agg(*reward_statistics(weight=COPIES))
    as_double = [F.col(n).cast("double").alias(n) for n in REWARD_STATISTICS]
    assert_same_rows(weighted.select("user_id", *as_double), _as_result(repeated.select("user_id", *as_double)))
