"""Per-user statistics over cohort detail rows, as aggregate Column expressions.

A detail row is one session joined to its user and to every flights and hotels
row of its trip (see :mod:`rewardseg.operators.cohort`). Every statistic here is
an aggregate over a user's detail rows, so any selection of them runs in one
``groupBy("user_id").agg(...)`` with partial aggregation before the shuffle.

The reward rules need only additive *sufficient statistics* (counts and sums),
listed in :data:`REWARD_STATISTICS`. Because they are additive, per-batch values
can be kept current by a streaming aggregation as new sessions arrive;
:func:`reward_metrics` and :func:`reward_flags` turn them into the bargain
hunter index and the five 0/1 flags.

Means of decimal columns are taken as the exact decimal sum, cast to double,
divided by the count: Spark's decimal ``avg`` keeps only six fractional digits,
and the result would then depend on rounding at the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rewardseg.functions.geo import planar_km
from rewardseg.settings import DEFAULT_THRESHOLD

# Reward segment columns in the order the flag table lists them.
FLAG_COLUMNS = (
    "free_hotel_meal_segment",
    "free_checked_bag_segment",
    "no_cancellation_fees_segment",
    "exclusive_discounts_segment",
    "one_night_hotel_free_with_flight_segment",
)

# Reward segments in priority order, cheapest reward first; the first is also
# the segment of users who qualify for none.
PRIORITY = (
    "free_checked_bag_segment",
    "free_hotel_meal_segment",
    "no_cancellation_fees_segment",
    "exclusive_discounts_segment",
    "one_night_hotel_free_with_flight_segment",
)
DEFAULT_SEGMENT = "free_checked_bag_segment"


def route_km() -> Column:
    """Planar km from the user's home airport to the flight destination of a detail row."""
    return planar_km("home_airport_lat", "home_airport_lon", "destination_airport_lat", "destination_airport_lon")


def flight_savings() -> Column:
    """Dollars saved on a detail row's flight: discount fraction times base fare (exact decimal)."""
    return F.col("flight_discount_amount") * F.col("base_fare_usd")


def hotel_savings() -> Column:
    """Dollars saved per room night on a detail row's hotel (rooms and nights ignored)."""
    return F.col("hotel_discount_amount") * F.col("hotel_per_room_usd")


def decimal_mean(values: Column, weight: str | None = None) -> Column:
    """Mean of non-NULL values: exact sum cast to double over the count; NULL if none.

    With ``weight`` each row stands for that many rows.
    """
    if weight is None:
        return F.try_divide(F.sum(values).cast("double"), F.count(values))
    w = F.col(weight)
    return F.try_divide(F.sum(values * w).cast("double"), F.sum(F.when(values.isNotNull(), w)))


def row_weight(weight: str | None) -> Column:
    """How many rows a row stands for: the column ``weight``, or 1."""
    return F.lit(1).cast("bigint") if weight is None else F.col(weight)


def count_true(flag: str, weight: str | None = None) -> Column:
    """Rows where a boolean column is true, NULL when it is NULL on every row."""
    return F.sum(F.col(flag).cast("int") * row_weight(weight))


def sample_deviation(value: Column, decimals: int = 0, weight: str | None = None) -> Column:
    """Sample standard deviation of a number with so many ``decimals``; NULL below two values.

    With ``weight`` each row stands for that many rows. The sums of values and of
    squares are exact, so their difference keeps all digits and doesn't depend on
    the order of rows; only sums beyond 38 digits are taken as doubles.
    """
    w = row_weight(weight)
    units = (value * F.lit(10**decimals)).cast("decimal(18,0)")
    n, total = F.sum(F.when(value.isNotNull(), w)), F.sum(units * w)
    squares = F.sum(units * units * w)
    exact = F.try_subtract(F.try_multiply(n.cast("decimal(20,0)"), squares), F.try_multiply(total, total))
    rough = n.cast("double") * squares.cast("double") - total.cast("double") * total.cast("double")
    spread = F.coalesce(exact.cast("double"), F.greatest(rough, F.lit(0.0)))
    return F.when(n > 1, F.sqrt(spread / n.cast("double") / (n - 1)) / F.lit(float(10**decimals)))


# Flights and hotels columns the reward statistics read; hotels only count rows.
REWARD_FLIGHT_COLUMNS = ("checked_bags", "destination_airport_lat", "destination_airport_lon", "base_fare_usd")
REWARD_HOTEL_COLUMNS: tuple[str, ...] = ()

# Names of the additive statistics behind the reward rules.
REWARD_STATISTICS = (
    "detail_rows",
    "flight_discount_rows",
    "sum_flight_discount_amount",
    "n_flight_discount_amount",
    "sum_flight_savings",
    "sum_route_km",
    "sum_hotel_discount_amount",
    "sum_checked_bags",
    "cancellation_rows",
    "flight_booked_rows",
    "hotel_booked_rows",
)


def reward_statistic_exprs(detail_marker: str | None = None, weight: str | None = None) -> dict[str, Column]:
    """Aggregates behind the reward rules over detail rows, keyed by output name.

    With ``detail_marker`` only rows where that column is not NULL count as
    detail rows; other rows (NULL in every detail column) add nothing. With
    ``weight`` each row stands for that many identical detail rows (see
    :func:`rewardseg.operators.cohort.attach_trips`): counts add the weight and
    sums add value times weight, so the result equals that of the repeated
    rows without producing them.
    """

    def rows_where(condition: Column) -> Column:
        if weight is None:
            return F.count_if(condition)
        return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0).cast("bigint"))

    def total(value: Column) -> Column:
        return F.sum(value) if weight is None else F.sum(value * F.col(weight))

    if detail_marker is not None:
        rows = rows_where(F.col(detail_marker).isNotNull())
    else:
        rows = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))
    return {
        "detail_rows": rows,
        "flight_discount_rows": rows_where(F.col("flight_discount")),
        "sum_flight_discount_amount": total(F.col("flight_discount_amount")),
        "n_flight_discount_amount": rows_where(F.col("flight_discount_amount").isNotNull()),
        "sum_flight_savings": total(flight_savings()),
        "sum_route_km": total(route_km()),
        "sum_hotel_discount_amount": total(F.col("hotel_discount_amount")),
        "sum_checked_bags": total(F.col("checked_bags")),
        "cancellation_rows": rows_where(F.col("cancellation")),
        "flight_booked_rows": rows_where(F.col("flight_booked")),
        "hotel_booked_rows": rows_where(F.col("hotel_booked")),
    }


def reward_statistics(detail_marker: str | None = None, weight: str | None = None) -> list[Column]:
    """Aggregates of :data:`REWARD_STATISTICS`, aliased by name."""
    return [expr.alias(name) for name, expr in reward_statistic_exprs(detail_marker, weight).items()]


def reward_metrics() -> dict[str, Column]:
    """Discount metrics derived from the statistics, in evaluation order.

    ``ads_per_km`` divides all flight savings by all route km; the two sums cover
    different rows, and a zero or unknown distance sum gives NULL. The bargain
    hunter index multiplies, in this order, ``ads_per_km``, the share of detail
    rows with a flight discount, and the mean flight discount.
    """
    average_flight_discount = F.try_divide(
        F.col("sum_flight_discount_amount").cast("double"), F.col("n_flight_discount_amount")
    )
    proportion = F.try_divide(F.col("flight_discount_rows").cast("double"), F.col("detail_rows"))
    ads_per_km = F.try_divide(F.col("sum_flight_savings").cast("double"), F.col("sum_route_km"))
    return {
        "average_flight_discount": average_flight_discount,
        "discount_flight_proportion": proportion,
        "ads_per_km": ads_per_km,
        "bargain_hunter_index": ads_per_km * proportion * average_flight_discount,
    }


def flag(condition: Column) -> Column:
    """1 where ``condition`` holds, else 0 (also when it is NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def reward_flags(threshold: float = DEFAULT_THRESHOLD, index: Column | None = None) -> dict[str, Column]:
    """The five 0/1 reward flags from the statistics, keyed in :data:`FLAG_COLUMNS` order.

    * free hotel meal: hotel discount amounts sum to 0, NULL counted as 0;
    * free checked bag: checked bags sum to 0, NULL counted as 0 (so also
      without any flight);
    * no cancellation fees: some detail row is a cancellation;
    * exclusive discounts: bargain hunter index strictly above ``threshold``;
    * one hotel night free with flight: some flight booked and no hotel booked.
    """
    if index is None:
        index = reward_metrics()["bargain_hunter_index"]
    return {
        "free_hotel_meal_segment": flag(F.coalesce(F.col("sum_hotel_discount_amount"), F.lit(0)) == 0),
        "free_checked_bag_segment": flag(F.coalesce(F.col("sum_checked_bags"), F.lit(0)) == 0),
        "no_cancellation_fees_segment": flag(F.col("cancellation_rows") > 0),
        "exclusive_discounts_segment": flag(index > F.lit(threshold)),
        "one_night_hotel_free_with_flight_segment": flag(
            (F.col("flight_booked_rows") > 0) & (F.col("hotel_booked_rows") == 0)
        ),
    }


def first_eligible(order: tuple[str, ...] = PRIORITY, default: str = DEFAULT_SEGMENT) -> Column:
    """Name of the first flag column in ``order`` equal to 1, else ``default``."""
    expr = F.lit(default)
    for name in reversed(order):
        expr = F.when(F.col(name) == 1, F.lit(name)).otherwise(expr)
    return expr
