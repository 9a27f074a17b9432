"""Routes flown from each traveller's home airport, with distances.

A route is a distinct ``(trip_id, user_id)`` pair of a non-cancellation session
whose trip has a flights row; sessions without a user make no route. The start
point is the user's home airport (NULL without a ``users`` row), the end point
the flight destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.functions.geo import FORMULAS, distance, register_distance_functions
from rewardseg.sources.tables import Tables

ROUTE_COLUMNS = ("trip_id", "user_id", "lat1", "lon1", "lat2", "lon2")


def routes(tables: Tables) -> DataFrame:
    """One row per distinct (trip, user) pair with home and destination coordinates.

    Repeated flights rows of a trip are copies, so destinations are taken once
    per trip. Each side is deduplicated before its join (partial aggregation
    merges copies before the shuffle), keeping every exchange proportional to
    distinct keys.
    """
    both = F.col("trip_id").isNotNull() & F.col("user_id").isNotNull()
    trips = tables.sessions.where(~F.col("cancellation") & both).select("trip_id", "user_id").distinct()
    destinations = tables.flights.select(
        "trip_id",
        F.col("destination_airport_lat").alias("lat2"),
        F.col("destination_airport_lon").alias("lon2"),
    ).distinct()
    homes = tables.users.select(
        "user_id", F.col("home_airport_lat").alias("lat1"), F.col("home_airport_lon").alias("lon1")
    )
    return trips.join(destinations, "trip_id").join(homes, "user_id", "left").select(*ROUTE_COLUMNS)


def with_distance(routes_df: DataFrame, formula: str, name: str = "distance") -> DataFrame:
    """Add the distance by ``formula`` (see :mod:`rewardseg.functions.geo`)."""
    if formula not in FORMULAS:
        raise ValueError(f"unknown distance formula {formula!r}")
    return routes_df.withColumn(name, distance(formula, "lat1", "lon1", "lat2", "lon2"))


def route_distance_planar(routes_df: DataFrame) -> DataFrame:
    return with_distance(routes_df, "planar")


def route_distance_great_circle(routes_df: DataFrame) -> DataFrame:
    return with_distance(routes_df, "great_circle")


def route_distance_equatorial(routes_df: DataFrame) -> DataFrame:
    return with_distance(routes_df, "equatorial")


def route_distance_oblate_scaled(routes_df: DataFrame) -> DataFrame:
    return with_distance(routes_df, "oblate_scaled")


def distances_in_sql(routes_df: DataFrame, view_name: str = "routes") -> DataFrame:
    """Planar and oblate-scaled distances through the registered SQL functions."""
    spark = routes_df.sparkSession
    register_distance_functions(spark)
    routes_df.createOrReplaceTempView(view_name)
    return spark.sql(
        "SELECT trip_id, user_id,"
        " haversine_distance(lat1, lon1, lat2, lon2) AS planar,"
        " haversine_distance_oblate(lat1, lon1, lat2, lon2) AS oblate"
        f" FROM {view_name}"
    )
