"""Bookings and their discounted value, as a ledger and by reward segment.

A booking is a session with a trip that is found in flights or hotels, and isn't
itself a cancellation. Copies of a session are one booking. Amounts are exact
decimals until the end, so sums don't depend on the order of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.functions.statistics import PRIORITY
from rewardseg.operators.cohort import cutoff
from rewardseg.settings import DEFAULT_SINCE
from rewardseg.sources.tables import Tables

_MONEY = "decimal(28,2)"


def trip_values(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per trip: destination, fare, and the price of its hotel stays before discounts.

    Copied flights count once. A trip's distinct hotels rows all count, except
    those with an unknown factor or fewer than one night.
    """
    flight = flights.groupBy("trip_id").agg(F.min(F.struct("destination_airport", "base_fare_usd")).alias("flight"))
    price = F.when(F.col("nights") >= 1, F.col("hotel_per_room_usd") * F.col("rooms") * F.col("nights"))
    hotel = hotels.distinct().groupBy("trip_id").agg(F.sum(price).cast(_MONEY).alias("stays_usd"))
    trips = flight.join(hotel, "trip_id", "full")
    return trips.select("trip_id", "flight.destination_airport", F.col("flight.base_fare_usd").alias("fare_usd"), "stays_usd")


def bookings(tables: Tables) -> DataFrame:
    """One row per booking of any date, with exact discounted values and any cancellation.

    The booking session's discounts apply whatever its discount flags; a NULL
    one is none. ``cancelled_at`` is the start of the first session, of any
    user, that cancels the trip. Cancelled bookings keep their values.
    """
    with_trip = tables.sessions.where("trip_id IS NOT NULL")
    booked = with_trip.where("NOT cancellation").select(
        "session_id", "user_id", "trip_id", F.col("session_start").alias("booked_at"), "flight_discount_amount", "hotel_discount_amount"
    )
    cancelled = with_trip.where("cancellation").groupBy("trip_id").agg(F.min("session_start").alias("cancelled_at"))
    trips = trip_values(tables.flights, tables.hotels).join(cancelled, "trip_id", "left")

    def discounted(value: str, discount: str):
        return (F.col(value) * (1 - F.coalesce(F.col(discount), F.lit(0)).cast("decimal(4,2)"))).cast("decimal(32,4)")

    return booked.dropDuplicates(["session_id"]).join(trips, "trip_id").select(
        "session_id",
        "user_id",
        "trip_id",
        "booked_at",
        "cancelled_at",
        "destination_airport",
        discounted("fare_usd", "flight_discount_amount").alias("flight_usd"),
        discounted("stays_usd", "hotel_discount_amount").alias("hotel_usd"),
    )


def segment_revenue(
    ledger: DataFrame,
    segmentation: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
    order: tuple[str, ...] = PRIORITY,
) -> DataFrame:
    """One row per segment in ``order``: users, bookings since the cutoff, and revenue of those not cancelled.

    Bookings are added up per user first, so both sides of the join have one
    row for each user.
    """
    kept = F.col("cancelled_at").isNull()
    per_user = ledger.where((F.col("booked_at") >= cutoff(since)) & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count("cancelled_at").alias("cancelled_bookings"),
        F.sum(F.when(kept, F.col("flight_usd"))).alias("flight_revenue_usd"),
        F.sum(F.when(kept, F.col("hotel_usd"))).alias("hotel_revenue_usd"),
    )
    names = ("bookings", "cancelled_bookings", "flight_revenue_usd", "hotel_revenue_usd")
    found = segmentation.join(per_user, "user_id", "left").groupBy("assigned_segment")
    found = found.agg(F.count(F.lit(1)).alias("users"), *[F.sum(name).alias(name) for name in names])
    segments = segmentation.sparkSession.createDataFrame(list(enumerate(order, 1)), "rank int, assigned_segment string")

    def filled(name: str):
        return F.coalesce(F.col(name).cast("double" if name.endswith("usd") else "bigint"), F.lit(0)).alias(name)

    joined = segments.join(found, "assigned_segment", "left")
    return joined.select("rank", "assigned_segment", *map(filled, ("users", *names))).orderBy("rank")
