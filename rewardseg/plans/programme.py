"""Jobs for running the rewards programme: customer table, history, revenue, offers, forecast and data audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardseg.functions.statistics import FLAG_COLUMNS, first_eligible, reward_flags
from rewardseg.operators import (
    audit,
    clustering,
    cohort,
    demographics,
    destinations,
    features,
    forecast,
    history,
    reports,
    revenue,
    rules,
    sensitivity,
)
from rewardseg.settings import materialize, scratch_path
from rewardseg.sources.tables import load_tables


def _saved(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` as Parquet, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def customer_segments(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Active users with reward flags, clustering features and both segment labels, by ``user_id``.

    Flags and features come from one aggregation, and clusters are added as a
    column, so the raw tables are joined once. The table is saved at
    ``output``, by default a new folder under the checkpoint folder.
    """
    metrics = features.reward_and_feature_metrics(rules.reward_detail(load_tables(spark, tables_dir)))
    flags = reward_flags()
    values = [F.col(name).cast("double").alias(name) for name in features.FEATURES]
    users = metrics.select("user_id", *[flags[name].alias(name) for name in FLAG_COLUMNS], *values)
    users = materialize(users, "customers")
    z = {name: value.alias(f"z_{name}") for name, value in features.scaled(features.scaling(users)).items()}
    scored = materialize(users.select("*", *z.values()), "standardized_customers")
    names = [f"z_{name}" for name in features.FEATURES]
    _, centres = clustering.kmeans_fixed_start(scored, names, 5, rounds=10, decimals=9)
    table = scored.select(
        "user_id",
        *FLAG_COLUMNS,
        first_eligible().alias("assigned_segment"),
        *features.FEATURES,
        clustering.nearest_centre(names, centres, 9).alias("cluster"),
    )
    return reports.order_by_user(_saved(reports.order_by_user(table), output or scratch_path(spark, "customer_segments")))


def segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cohort user's reward segment on the first of each month, with the one before."""
    return history.segment_history(load_tables(spark, tables_dir))


def booking_ledger(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One row per booking with its discounted value and any cancellation, saved at ``output``."""
    money = {name: F.col(name).cast("double") for name in ("flight_usd", "hotel_usd")}
    ledger = revenue.bookings(load_tables(spark, tables_dir)).withColumns(money)
    return _saved(ledger, output or scratch_path(spark, "booking_ledger"))


def segment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, cancellations and discounted revenue of each reward segment since the cutoff."""
    tables = load_tables(spark, tables_dir)
    return revenue.segment_revenue(revenue.bookings(tables), rules.rule_segmentation(tables))


def segment_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, gender, family, country and membership length of each reward segment's users."""
    tables = load_tables(spark, tables_dir)
    return demographics.segment_demographics(rules.rule_segmentation(tables), tables.users)


def destination_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three new destinations that fit each active user's past flights best."""
    tables = load_tables(spark, tables_dir)
    return destinations.destination_offers(tables, cohort.active_cohort(tables.sessions))


def segmentation_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment sizes under other cutoffs, session minimums and discount thresholds."""
    return sensitivity.segmentation_sensitivity(load_tables(spark, tables_dir))


def booking_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active user's chance of a booking in the next four weeks, and whether one followed."""
    return forecast.booking_forecast(load_tables(spark, tables_dir))


def raw_data_audit(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count the raw rows that fail each check.

    Failing rows are saved in a folder per table and check under ``output``, by
    default a new folder under the checkpoint folder.
    """
    tables = load_tables(spark, tables_dir)
    path = output or scratch_path(spark, "failing_rows")
    saved = {}
    for name, rows in audit.failing_rows(tables).items():
        rows.write.mode("overwrite").partitionBy("check_name").parquet(f"{path}/{name}")
        schema = rows.schema  # a table without failures leaves no file to read it from
        saved[name] = spark.read.schema(schema).parquet(f"{path}/{name}")
    return audit.audit_counts(tables, saved)
