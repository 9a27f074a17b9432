"""The chance that an active user books a trip in the next weeks, learned from past dates."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardseg.operators.cohort import cutoff
from rewardseg.settings import DEFAULT_MIN_SESSIONS, DEFAULT_SINCE, as_date, materialize
from rewardseg.sources.tables import Tables

FORECAST_DATE = "2023-07-01"
HORIZON_DAYS = 28
# The model learns from so many earlier dates, a horizon apart.
PAST_DATES = 3
FEATURES = ("sessions", "bookings", "booked_share", "recent_sessions", "recent_bookings", "days_since_session", "days_since_booking", "clicks")


def visits(tables: Tables) -> DataFrame:
    """Sessions of known users, and once more each that is a booking, marked ``booking``.

    A booking has a trip found in flights or hotels and is no cancellation. Only
    sessions with a trip are shuffled to find them.
    """
    sessions = tables.sessions.where("user_id IS NOT NULL").select("user_id", "trip_id", "session_start", "page_clicks", "cancellation")
    trips = tables.flights.select("trip_id").union(tables.hotels.select("trip_id"))
    booked = sessions.where("trip_id IS NOT NULL AND NOT cancellation").join(trips, "trip_id", "left_semi")
    columns = ("user_id", "session_start", "page_clicks")
    return sessions.select(*columns, F.lit(False).alias("booking")).union(booked.select(*columns, F.lit(True)))


def user_state(date: dt.date, since: str | dt.date, horizon: int) -> Column:
    """Aggregates over a user's visits: what was known before ``date``, and whether a booking followed."""
    start, booking = F.col("session_start"), F.col("booking")
    before, recent = start < cutoff(date), start >= cutoff(date - dt.timedelta(horizon))
    counted = before & (start >= cutoff(since))
    followed = (start >= cutoff(date)) & (start < cutoff(date + dt.timedelta(horizon)))

    def days_since(condition: Column) -> Column:
        days = F.datediff(F.lit(date), F.max(F.when(condition, start)).cast("date"))
        return F.log1p(F.coalesce(days, F.lit(365)).cast("double"))

    def number(condition: Column) -> Column:
        return F.log1p(F.count_if(condition).cast("double"))

    values = {
        "sessions": number(counted & ~booking),
        "bookings": number(before & booking),
        "booked_share": F.coalesce(F.try_divide(F.count_if(before & booking), F.count_if(before & ~booking)), F.lit(0.0)),
        "recent_sessions": number(before & recent & ~booking),
        "recent_bookings": number(before & recent & booking),
        "days_since_session": days_since(before),
        "days_since_booking": days_since(before & booking),
        "clicks": F.log1p(F.coalesce(F.avg(F.when(before & ~booking, F.col("page_clicks"))), F.lit(0.0))),
    }
    return F.struct(
        F.lit(date).alias("date"),
        F.count_if(counted & ~booking).alias("session_count"),
        F.count_if(followed & booking).cast("boolean").cast("int").alias("booked"),
        *[values[name].alias(name) for name in FEATURES],
    )


def booking_forecast(
    tables: Tables,
    date: str | dt.date = FORECAST_DATE,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    horizon: int = HORIZON_DAYS,
    past_dates: int = PAST_DATES,
) -> DataFrame:
    """Per user active before ``date``: the estimated chance of a booking within ``horizon`` days.

    ``booked`` tells whether one followed. The model is a logistic regression on
    users active before earlier dates; the horizon of the last of these ends at
    ``date``, so nothing later has a part in a score. All dates are taken from
    one aggregation. If past users all booked or none did (or there are none),
    everyone gets the same score, (bookers + 1) / (users + 2).
    """
    today = as_date(date)
    dates = [today - dt.timedelta(horizon * back) for back in range(past_dates + 1)]
    states = visits(tables).groupBy("user_id").agg(F.array(*[user_state(day, since, horizon) for day in dates]).alias("states"))
    active = states.select("user_id", F.inline("states")).where(F.col("session_count") >= min_sessions)
    users = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(materialize(active, "user-states"))
    past, now = users.where(F.col("date") < F.lit(today)), users.where(F.col("date") == F.lit(today))

    seen = past.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("booked"), F.lit(0)).alias("bookers")).first()
    if seen.bookers in (0, seen.users):
        score = F.lit((seen.bookers + 1) / (seen.users + 2))
    else:
        model = LogisticRegression(labelCol="booked", regParam=0.01).fit(past)
        now, score = model.transform(now), vector_to_array("probability")[1]
    return now.select("user_id", score.alias("score"), "booked")
