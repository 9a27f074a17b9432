"""End-to-end batch jobs over a folder of raw tables.

Each job takes a SparkSession and the folder holding ``sessions.parquet``,
``users.parquet``, ``flights.parquet`` and ``hotels.parquet``, and returns a
lazy DataFrame (jobs that must write files do so and return what they read
back). Parameters default to the standard segmentation settings: cutoff
2023-01-04, at least 8 sessions, threshold 0.0001, ages on 2023-09-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardseg.operators import cohort as cohort_ops
from rewardseg.operators import profile as profile_ops
from rewardseg.operators import reports
from rewardseg.operators import routes as route_ops
from rewardseg.operators import rules
from rewardseg.settings import DEFAULT_AS_OF, DEFAULT_MIN_SESSIONS, DEFAULT_SINCE, scratch_path
from rewardseg.sources import files, tables


def _tables(spark: SparkSession, tables_dir: str) -> tables.Tables:
    return tables.load_tables(spark, tables_dir)


def _detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort detail rows with the trip columns any per-user metric reads, copies as weights."""
    return profile_ops.profile_detail(_tables(spark, tables_dir), DEFAULT_SINCE, DEFAULT_MIN_SESSIONS, rules.COPIES)


def _reward_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort detail rows with the columns the reward flags read, copies as weights."""
    return rules.reward_detail(_tables(spark, tables_dir), DEFAULT_SINCE, DEFAULT_MIN_SESSIONS)


# ----------------------------------------------------------- tables, catalog


def load_tables_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the four tables against their expected schemas and count their rows."""
    return tables.load_tables_checked(spark, tables_dir)


def table_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored column of the four tables with its position and type."""
    return tables.table_columns(_tables(spark, tables_dir))


def table_column_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per table listing its columns, saved as the view ``table_columns``."""
    return tables.table_column_lists(_tables(spark, tables_dir))


def table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, and per column type and non-null count, of the four tables."""
    return tables.table_summary(_tables(spark, tables_dir))


# ------------------------------------------------------ row-level operations


def sessions_since_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions starting on or after the cutoff, copies kept."""
    return cohort_ops.sessions_since(_tables(spark, tables_dir).sessions, DEFAULT_SINCE)


def active_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least 8 sessions since the cutoff, with their session count."""
    return cohort_ops.active_cohort(_tables(spark, tables_dir).sessions, DEFAULT_SINCE, DEFAULT_MIN_SESSIONS)


def cohort_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sessions, of any date, of active cohort users."""
    return cohort_ops.cohort_sessions(_tables(spark, tables_dir).sessions, DEFAULT_SINCE, DEFAULT_MIN_SESSIONS)


def sessions_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session with its user's attributes (NULL for unknown users)."""
    return cohort_ops.sessions_with_users(_tables(spark, tables_dir))


def sessions_with_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session with its trip's flights and hotels rows."""
    return cohort_ops.sessions_with_trips(_tables(spark, tables_dir))


def cohort_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort sessions since the cutoff with all user, flight and hotel columns."""
    return cohort_ops.cohort_detail(_tables(spark, tables_dir), DEFAULT_SINCE, DEFAULT_MIN_SESSIONS)


def session_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session's length in fractional seconds."""
    return profile_ops.session_seconds(_tables(spark, tables_dir).sessions)


def user_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's age in completed years on 2023-09-01."""
    return profile_ops.user_age(_tables(spark, tables_dir).users, DEFAULT_AS_OF)


def user_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's membership length in completed months on 2023-09-01."""
    return profile_ops.user_tenure(_tables(spark, tables_dir).users, DEFAULT_AS_OF)


def user_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's yes/no attributes as 0/1."""
    return profile_ops.user_indicators(_tables(spark, tables_dir).users)


# ---------------------------------------------------------- user profiles


def session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.session_stats(_detail(spark, tables_dir), weight=rules.COPIES)


def flight_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.flight_stats(_detail(spark, tables_dir), weight=rules.COPIES)


def hotel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.hotel_stats(_detail(spark, tables_dir), weight=rules.COPIES)


def user_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.cohort_user_demographics(
        _tables(spark, tables_dir), DEFAULT_SINCE, DEFAULT_MIN_SESSIONS, DEFAULT_AS_OF
    )


def discount_proportions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.discount_proportions(_reward_detail(spark, tables_dir), weight=rules.COPIES)


def discount_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.discount_savings(_detail(spark, tables_dir), weight=rules.COPIES)


def savings_per_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.savings_per_km(_reward_detail(spark, tables_dir), weight=rules.COPIES)


def mean_session_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.mean_session_time(_reward_detail(spark, tables_dir), weight=rules.COPIES)


def bargain_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.bargain_index(_reward_detail(spark, tables_dir), weight=rules.COPIES)


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 61 profile columns of every active cohort user."""
    return profile_ops.user_profile(_tables(spark, tables_dir), DEFAULT_SINCE, DEFAULT_MIN_SESSIONS, DEFAULT_AS_OF)


# ------------------------------------------------------------ reward rules


def flag_checked_bag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flag_checked_bag(_reward_detail(spark, tables_dir), weight=rules.COPIES)


def flag_hotel_meal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flag_hotel_meal(_reward_detail(spark, tables_dir), weight=rules.COPIES)


def flag_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flag_cancellation(_reward_detail(spark, tables_dir), weight=rules.COPIES)


def flag_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flag_discounts(_reward_detail(spark, tables_dir), weight=rules.COPIES)


def flag_hotel_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flag_hotel_night(_reward_detail(spark, tables_dir), weight=rules.COPIES)


def segment_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five reward flags of every active cohort user."""
    return rules.segment_flags(_tables(spark, tables_dir))


def multi_flag_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.multi_flag_users(segment_flags(spark, tables_dir))


def flag_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flag_overlap_counts(segment_flags(spark, tables_dir))


def segment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_totals(segment_flags(spark, tables_dir))


def rule_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reward segment per active cohort user (not written anywhere)."""
    return rules.rule_segmentation(_tables(spark, tables_dir))


def rule_segmentation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Assign every active cohort user one reward segment and save it as CSV.

    The CSV folder (header ``user_id,assigned_segment``) replaces earlier output
    at ``output``, by default a new folder under the checkpoint folder; the
    returned DataFrame reads the saved rows back.
    """
    path = output or scratch_path(spark, "rule_segmentation")
    files.write_segmentation(rule_segments(spark, tables_dir), path)
    return files.read_segmentation(spark, path)


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_counts(rule_segments(spark, tables_dir))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_distribution(rule_segments(spark, tables_dir))


def segmentation_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview(rule_segments(spark, tables_dir), 5)


def segmentation_csv_roundtrip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the rule segmentation as CSV and read it back with its schema."""
    return rule_segmentation(spark, tables_dir, output)


# ------------------------------------------------------------------ routes


def _routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_ops.routes(_tables(spark, tables_dir))


def route_distance_planar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_ops.route_distance_planar(_routes(spark, tables_dir))


def route_distance_great_circle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_ops.route_distance_great_circle(_routes(spark, tables_dir))


def route_distance_equatorial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_ops.route_distance_equatorial(_routes(spark, tables_dir))


def route_distance_oblate_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_ops.route_distance_oblate_scaled(_routes(spark, tables_dir))


def distance_sql_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the distance SQL functions and call them over all routes."""
    return route_ops.distances_in_sql(_routes(spark, tables_dir))
