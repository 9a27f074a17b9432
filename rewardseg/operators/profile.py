"""Per-user behaviour profiles over cohort detail rows, and per-row user and session facts.

Every per-user operator here is one ``groupBy("user_id").agg(...)`` over detail
rows (see :func:`rewardseg.operators.cohort.cohort_detail`). Aggregates count
joined rows, not trips: a trip in a booking and in its cancellation session, or
a trip with repeated flights or hotels rows, counts once per joined row.
Aggregates skip NULL inputs and are NULL when a user has no non-NULL value;
sample standard deviations need two values.

:func:`user_profile` computes all 61 profile columns in a single aggregation;
when a caller selects only some of them, Catalyst prunes the others (and the
joins and columns they need) from the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardseg.functions.dates import completed_months, completed_years, date_literal, seconds_between
from rewardseg.functions.statistics import (
    FLAG_COLUMNS,
    count_true,
    decimal_mean,
    flight_savings,
    hotel_savings,
    reward_flags,
    reward_metrics,
    reward_statistics,
    row_weight,
    sample_deviation,
)
from rewardseg.operators.cohort import COPIES, active_cohort, cohort_detail
from rewardseg.settings import DEFAULT_AS_OF, DEFAULT_MIN_SESSIONS, DEFAULT_SINCE, DEFAULT_THRESHOLD
from rewardseg.sources.tables import Tables


# Flights and hotels columns the profile aggregates read.
PROFILE_FLIGHT_COLUMNS = (
    "seats",
    "return_flight_booked",
    "checked_bags",
    "destination_airport_lat",
    "destination_airport_lon",
    "base_fare_usd",
)
PROFILE_HOTEL_COLUMNS = ("rooms", "hotel_per_room_usd")


# Users columns the per-row metrics read (the home airport, for route km).
PROFILE_USER_COLUMNS = ("home_airport_lat", "home_airport_lon")


def profile_detail(
    tables: Tables,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    weight: str | None = None,
) -> DataFrame:
    """Cohort detail rows with only the users and trip columns the per-row metrics read.

    With ``weight`` copied trip rows are not repeated but counted in that column.
    """
    return cohort_detail(
        tables,
        since,
        min_sessions,
        flight_columns=PROFILE_FLIGHT_COLUMNS,
        hotel_columns=PROFILE_HOTEL_COLUMNS,
        user_columns=PROFILE_USER_COLUMNS,
        weight=weight,
    )


def _per_user(detail: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return detail.groupBy("user_id").agg(*[e.alias(n) for n, e in exprs.items()])


def session_stat_exprs(weight: str | None = None) -> dict[str, Column]:
    """Flag counts, mean discounts and page-click statistics of the sessions."""
    return {
        "num_flight_discount": count_true("flight_discount", weight),
        "num_hotel_discount": count_true("hotel_discount", weight),
        "avg_flight_discount_amount": decimal_mean(F.col("flight_discount_amount"), weight),
        "avg_hotel_discount_amount": decimal_mean(F.col("hotel_discount_amount"), weight),
        "num_flight_booked": count_true("flight_booked", weight),
        "num_hotel_booked": count_true("hotel_booked", weight),
        "avg_page_clicks": decimal_mean(F.col("page_clicks"), weight),
        "min_page_clicks": F.min("page_clicks"),
        "max_page_clicks": F.max("page_clicks"),
        "std_page_clicks": sample_deviation(F.col("page_clicks"), 0, weight),
        "num_cancellation": count_true("cancellation", weight),
    }


def flight_stat_exprs(weight: str | None = None) -> dict[str, Column]:
    """Seats, return flights, checked bags and fares of the joined flights rows."""
    w = row_weight(weight)
    return {
        "total_seats": F.sum(F.col("seats") * w),
        "avg_seats": decimal_mean(F.col("seats"), weight),
        "min_seats": F.min("seats"),
        "max_seats": F.max("seats"),
        "num_return_flight_booked": count_true("return_flight_booked", weight),
        "total_checked_bags": F.sum(F.col("checked_bags") * w),
        "avg_checked_bags": decimal_mean(F.col("checked_bags"), weight),
        "min_checked_bags": F.min("checked_bags"),
        "max_checked_bags": F.max("checked_bags"),
        "total_base_fare_usd": F.sum(F.col("base_fare_usd") * w).cast("decimal(22,2)"),
        "avg_base_fare_usd": decimal_mean(F.col("base_fare_usd"), weight),
        "min_base_fare_usd": F.min("base_fare_usd"),
        "max_base_fare_usd": F.max("base_fare_usd"),
        "std_base_fare_usd": sample_deviation(F.col("base_fare_usd"), 2, weight),
    }


def hotel_stat_exprs(weight: str | None = None) -> dict[str, Column]:
    """Rooms and nightly room prices of the joined hotels rows."""
    w = row_weight(weight)
    return {
        "total_rooms": F.sum(F.col("rooms") * w),
        "avg_rooms": decimal_mean(F.col("rooms"), weight),
        "min_rooms": F.min("rooms"),
        "max_rooms": F.max("rooms"),
        "total_hotel_per_room_usd": F.sum(F.col("hotel_per_room_usd") * w).cast("decimal(22,2)"),
        "avg_hotel_per_room_usd": decimal_mean(F.col("hotel_per_room_usd"), weight),
        "min_hotel_per_room_usd": F.min("hotel_per_room_usd"),
        "max_hotel_per_room_usd": F.max("hotel_per_room_usd"),
        "std_hotel_per_room_usd": sample_deviation(F.col("hotel_per_room_usd"), 2, weight),
    }


def session_stats(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """Per user: discount offers, bookings, cancellations, mean discounts, page clicks.

    Here and below, ``weight`` names a column giving how many detail rows each
    row stands for.
    """
    return _per_user(detail, session_stat_exprs(weight))


def flight_stats(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """Per user: seats, return flights, checked bags and fares (NULL without flights)."""
    return _per_user(detail, flight_stat_exprs(weight))


def hotel_stats(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """Per user: rooms and nightly room prices (NULL without hotels)."""
    return _per_user(detail, hotel_stat_exprs(weight))


def proportion_of_rows(flag: str, weight: str | None = None) -> Column:
    """Share of all detail rows where a boolean column is true.

    With ``weight`` each row stands for that many detail rows.
    """
    if weight is None:
        return F.try_divide(F.count_if(F.col(flag)).cast("double"), F.count(F.lit(1)))
    true_rows = F.coalesce(F.sum(F.when(F.col(flag), F.col(weight))), F.lit(0))
    return F.try_divide(true_rows.cast("double"), F.sum(F.col(weight)))


def discount_proportions(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """Per user: share of detail rows with a flight discount and with a hotel discount.

    The divisor is every detail row, booking or not, including joined trip copies.
    """
    return _per_user(
        detail,
        {
            "discount_flight_proportion": proportion_of_rows("flight_discount", weight),
            "discount_hotel_proportion": proportion_of_rows("hotel_discount", weight),
        },
    )


def discount_savings(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """Per user: mean discount fractions and mean dollars saved on flights and hotels.

    With ``weight`` each row stands for that many detail rows.
    """
    return _per_user(
        detail,
        {
            "average_flight_discount": decimal_mean(F.col("flight_discount_amount"), weight),
            "ads": decimal_mean(flight_savings(), weight),
            "average_hotel_discount": decimal_mean(F.col("hotel_discount_amount"), weight),
            "ads_hotel": decimal_mean(hotel_savings(), weight),
        },
    )


def _from_statistics(detail: DataFrame, columns: dict[str, Column], weight: str | None = None) -> DataFrame:
    stats = detail.groupBy("user_id").agg(*reward_statistics(weight=weight))
    return stats.select("user_id", *[c.alias(n) for n, c in columns.items()])


def savings_per_km(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """Per user: flight dollars saved per planar km from the home airport.

    The numerator skips rows without a discount amount or fare, the denominator
    rows without a coordinate; a zero or NULL distance sum gives NULL.
    ``weight`` names a column giving how many detail rows each row stands for.
    """
    return _from_statistics(detail, {"ads_per_km": reward_metrics()["ads_per_km"]}, weight)


def bargain_index(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """Per user: savings per km x share of flight-discount rows x mean flight discount."""
    return _from_statistics(detail, {"bargain_hunter_index": reward_metrics()["bargain_hunter_index"]}, weight)


def mean_seconds(weight: str | None = None) -> Column:
    """Mean session length in seconds over detail rows with an end time."""
    seconds, w = seconds_between("session_start", "session_end"), row_weight(weight)
    return F.try_divide(F.sum(seconds * w), F.sum(F.when(seconds.isNotNull(), w)).cast("double"))


def mean_session_time(detail: DataFrame, weight: str | None = None) -> DataFrame:
    """Per user: mean session length in seconds over detail rows with an end time."""
    return _per_user(detail, {"mean_session_time_sec": mean_seconds(weight)})


def session_seconds(sessions: DataFrame) -> DataFrame:
    """Every sessions row with its length in fractional seconds (copies kept)."""
    return sessions.select(
        "session_id", "user_id", seconds_between("session_start", "session_end").alias("session_seconds")
    )


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to the given Spark types, other columns unchanged.

    Booleans cast to an integer type become 1 and 0; NULL stays NULL.
    """
    return df.withColumns({name: F.col(name).cast(kind) for name, kind in types.items()})


def user_indicators(users: DataFrame) -> DataFrame:
    """``married`` and ``has_children`` as 1/0 integers, NULL kept."""
    return cast_columns(users.select("user_id", "married", "has_children"), {"married": "int", "has_children": "int"})


def user_age(users: DataFrame, as_of: str | dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Each user's age in completed years on ``as_of`` (placeholder birthdates kept)."""
    return users.select("user_id", "birthdate", completed_years("birthdate", date_literal(as_of)).alias("age"))


def user_tenure(users: DataFrame, as_of: str | dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Each user's membership length in completed months on ``as_of``."""
    return users.select(
        "user_id",
        "sign_up_date",
        completed_months("sign_up_date", date_literal(as_of)).alias("sign_up_since_months"),
    )


def demographic_columns(as_of: str | dt.date | None = DEFAULT_AS_OF) -> list[Column]:
    """User attributes with age and membership months, over rows carrying users columns."""
    on = date_literal(as_of)
    return [
        F.col("birthdate"),
        completed_years("birthdate", on).alias("age"),
        F.col("gender"),
        F.col("married").cast("int").alias("married"),
        F.col("has_children").cast("int").alias("has_children"),
        F.col("home_country"),
        F.col("home_city"),
        F.col("home_airport"),
        F.col("home_airport_lat"),
        F.col("home_airport_lon"),
        F.col("sign_up_date"),
        completed_months("sign_up_date", on).alias("sign_up_since_months"),
    ]


USER_ATTRIBUTES = (
    "birthdate",
    "gender",
    "married",
    "has_children",
    "home_country",
    "home_city",
    "home_airport",
    "home_airport_lat",
    "home_airport_lon",
    "sign_up_date",
)


def user_demographics(
    cohort: DataFrame, users: DataFrame, as_of: str | dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Per cohort user: stored attributes, age and membership months on ``as_of``.

    A cohort user without a ``users`` row gets NULLs. Both sides hold one row
    per user, so the join has no hot key.
    """
    joined = cohort.select("user_id").join(users.select("user_id", *USER_ATTRIBUTES), "user_id", "left")
    return joined.select("user_id", *demographic_columns(as_of))


# Derived profile columns in output order.
DERIVED_COLUMNS = (
    "discount_flight_proportion",
    "average_flight_discount",
    "ads",
    "ads_per_km",
    "discount_hotel_proportion",
    "average_hotel_discount",
    "ads_hotel",
    "mean_session_time_sec",
    "bargain_hunter_index",
)


def profile_from_detail(
    detail: DataFrame,
    as_of: str | dt.date | None = DEFAULT_AS_OF,
    threshold: float = DEFAULT_THRESHOLD,
    users: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """The 61-column user profile from detail rows, in one aggregation.

    With ``users`` the user attributes are joined to the aggregated rows (one
    row per user on both sides), so detail rows need to carry only the home
    airport; without it they are taken from the detail rows with
    ``any_value`` -- every detail row of a user holds the same ``users`` row.
    """
    base = {**session_stat_exprs(weight), **flight_stat_exprs(weight), **hotel_stat_exprs(weight)}
    extra = {
        "discount_hotel_proportion": proportion_of_rows("hotel_discount", weight),
        "ads": decimal_mean(flight_savings(), weight),
        "average_hotel_discount": decimal_mean(F.col("hotel_discount_amount"), weight),
        "ads_hotel": decimal_mean(hotel_savings(), weight),
        "mean_session_time_sec": mean_seconds(weight),
    }
    carried = [] if users is not None else [F.any_value(c).alias(c) for c in USER_ATTRIBUTES]
    aggregated = detail.groupBy("user_id").agg(
        *[e.alias(n) for n, e in base.items()],
        *[e.alias(n) for n, e in extra.items()],
        *reward_statistics(weight=weight),
        *carried,
    )
    if users is not None:
        aggregated = aggregated.join(users.select("user_id", *USER_ATTRIBUTES), "user_id", "left")
    metrics = reward_metrics()
    flags = reward_flags(threshold, index=metrics["bargain_hunter_index"])
    derived = {
        "discount_flight_proportion": metrics["discount_flight_proportion"],
        "average_flight_discount": metrics["average_flight_discount"],
        "ads": F.col("ads"),
        "ads_per_km": metrics["ads_per_km"],
        "discount_hotel_proportion": F.col("discount_hotel_proportion"),
        "average_hotel_discount": F.col("average_hotel_discount"),
        "ads_hotel": F.col("ads_hotel"),
        "mean_session_time_sec": F.col("mean_session_time_sec"),
        "bargain_hunter_index": metrics["bargain_hunter_index"],
    }
    return aggregated.select(
        "user_id",
        *base.keys(),
        *demographic_columns(as_of),
        *[derived[n].alias(n) for n in DERIVED_COLUMNS],
        *[flags[n].alias(n) for n in FLAG_COLUMNS],
    )


def user_profile(
    tables: Tables,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    as_of: str | dt.date | None = DEFAULT_AS_OF,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """All 61 profile columns for every active cohort user.

    Copied trip rows are counted by weight and never repeated.
    Detail rows carry only the home airport of the user; the other attributes
    are joined to the per-user result, keeping the wide string columns out of
    the trip-join and aggregation shuffles.
    """
    detail = profile_detail(tables, since, min_sessions, COPIES)
    return profile_from_detail(detail, as_of, threshold, users=tables.users, weight=COPIES)


def cohort_user_demographics(
    tables: Tables,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    as_of: str | dt.date | None = DEFAULT_AS_OF,
) -> DataFrame:
    """:func:`user_demographics` of the active cohort."""
    return user_demographics(active_cohort(tables.sessions, since, min_sessions), tables.users, as_of)
