"""Every job with reference SQL returns the same rows as that SQL in DuckDB.

Run on a regular table folder and on the small folder of odd rows (NULLs,
repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from rewardseg.plans import batch, clustering, streams
from rewardseg.plans.reference_sql import reference_queries
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows

ORDERED = {"segment_counts", "segment_distribution", "segmentation_preview"}


def job(name: str):
    for module in (batch, clustering, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, name, scale):
    tables_dir = data_dir(scale)
    expected = duckdb_rows(tables_dir, reference_queries()[name])
    actual = job(name)(spark, tables_dir)
    assert_same_rows(actual, expected, ordered=name in ORDERED)
