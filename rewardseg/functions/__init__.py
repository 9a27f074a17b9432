"""Column expressions: route distances, calendar arithmetic and per-user statistics."""

from rewardseg.functions.dates import completed_months, completed_years, date_literal, seconds_between
from rewardseg.functions.geo import (
    FORMULAS,
    SQL_FUNCTIONS,
    distance,
    distance_sql,
    equatorial_km,
    great_circle_km,
    oblate_scaled,
    planar_km,
    register_distance_functions,
)
from rewardseg.functions.statistics import (
    DEFAULT_SEGMENT,
    FLAG_COLUMNS,
    PRIORITY,
    REWARD_STATISTICS,
    first_eligible,
    reward_flags,
    reward_metrics,
    reward_statistics,
)

__all__ = [
    "DEFAULT_SEGMENT",
    "FLAG_COLUMNS",
    "FORMULAS",
    "PRIORITY",
    "REWARD_STATISTICS",
    "SQL_FUNCTIONS",
    "completed_months",
    "completed_years",
    "date_literal",
    "distance",
    "distance_sql",
    "equatorial_km",
    "first_eligible",
    "great_circle_km",
    "oblate_scaled",
    "planar_km",
    "register_distance_functions",
    "reward_flags",
    "reward_metrics",
    "reward_statistics",
    "seconds_between",
]
