"""Customer segmentation for a travel-booking site, built on Spark DataFrames.

From raw web sessions, users, flight and hotel bookings the library selects an
active cohort, builds per-customer behaviour profiles, computes route distances
and discount sensitivity, assigns reward segments by prioritised rules or by
k-means clustering, and reports on and compares the results.

Layout:

* ``rewardseg.sources``   -- table loading and schema checks, catalog listings,
  CSV and JDBC input and output.
* ``rewardseg.functions`` -- Column expressions: distances, calendar arithmetic,
  per-user statistics.
* ``rewardseg.operators`` -- DataFrame-to-DataFrame building blocks: cohort and
  detail joins, profiles, reward rules, reports, features, clustering.
* ``rewardseg.plans``     -- end-to-end jobs that read a folder of tables.
* ``rewardseg.streaming`` -- incremental versions of the cohort and segment jobs.
"""

from rewardseg.settings import (
    DEFAULT_AS_OF,
    DEFAULT_MIN_SESSIONS,
    DEFAULT_SINCE,
    DEFAULT_THRESHOLD,
)

__all__ = ["DEFAULT_AS_OF", "DEFAULT_MIN_SESSIONS", "DEFAULT_SINCE", "DEFAULT_THRESHOLD"]
