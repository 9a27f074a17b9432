"""Clustering features: selection, mean imputation, z-scores and binned counts.

Statistics that every row needs (feature means, deviations, minima and maxima)
are a handful of numbers per feature. Each is computed by one global
aggregation and returned to the driver as model-sized values, then applied as
literals inside whole-stage code -- the same pattern as a fitted MLlib
transformer, without joining a one-row table to every row.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardseg.functions.statistics import decimal_mean, reward_metrics, reward_statistics
from rewardseg.operators.profile import user_profile
from rewardseg.operators.rules import COPIES, reward_detail
from rewardseg.settings import DEFAULT_AS_OF, DEFAULT_MIN_SESSIONS, DEFAULT_SINCE
from rewardseg.sources.tables import Tables

# Behaviour features used for clustering, in column order.
FEATURES = (
    "avg_hotel_discount_amount",
    "avg_checked_bags",
    "num_cancellation",
    "bargain_hunter_index",
    "num_flight_booked",
    "num_hotel_booked",
)


def select_features(profile: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """``user_id`` and the features, cast to double; NULLs kept."""
    return profile.select("user_id", *[F.col(f).cast("double").alias(f) for f in features])


def weighted_feature_exprs(weight: str) -> dict[str, Column]:
    """Aggregates for the features other than the bargain hunter index, over
    detail rows weighted by ``weight`` (each row standing for that many detail
    rows); equal to the profile columns of the same names."""
    w = F.col(weight)

    def count_true_weighted(flag: str) -> Column:
        return F.sum(F.col(flag).cast("int") * w)

    return {
        "avg_hotel_discount_amount": decimal_mean(F.col("hotel_discount_amount"), weight),
        "avg_checked_bags": F.try_divide(
            F.sum(F.col("checked_bags") * w).cast("double"), F.sum(F.when(F.col("checked_bags").isNotNull(), w))
        ),
        "num_cancellation": count_true_weighted("cancellation"),
        "num_flight_booked": count_true_weighted("flight_booked"),
        "num_hotel_booked": count_true_weighted("hotel_booked"),
    }


def reward_and_feature_metrics(detail: DataFrame) -> DataFrame:
    """Per user, in one aggregation: the reward statistics and the clustering features.

    ``detail`` counts copied trip rows in :data:`COPIES`.
    """
    direct = weighted_feature_exprs(COPIES)
    per_user = detail.groupBy("user_id").agg(*[e.alias(n) for n, e in direct.items()], *reward_statistics(weight=COPIES))
    return per_user.withColumn("bargain_hunter_index", reward_metrics()["bargain_hunter_index"])


def cluster_features(
    tables: Tables,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    features: tuple[str, ...] = FEATURES,
) -> DataFrame:
    """The clustering features of every active cohort user, before imputation.

    The standard features need only counts, sums and means, so they are
    computed from detail rows that count copied trip rows by weight (one
    aggregation, nothing repeated); the bargain hunter index is derived from
    the weighted reward statistics. Other selections come from the profile,
    where only the aggregates behind the selected features survive pruning.
    """
    if set(features) <= set(FEATURES):
        return select_features(reward_and_feature_metrics(reward_detail(tables, since, min_sessions)), features)
    return select_features(user_profile(tables, since, min_sessions, DEFAULT_AS_OF), features)


class AllNullFeature(ValueError):
    """A feature has no value for any user, so its mean is undefined."""


def feature_means(df: DataFrame, features: tuple[str, ...]) -> dict[str, float]:
    """Mean of each feature's non-NULL values (in double); error naming all-NULL ones."""
    row = df.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features]).first()
    empty = [f for f in features if row[f] is None]
    if empty:
        raise AllNullFeature(f"feature(s) with no value for any user: {', '.join(empty)}")
    return {f: float(row[f]) for f in features}


def impute_mean(df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Replace NULL feature values by the feature mean over all rows."""
    means = feature_means(df, features)
    return df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(means[f])) for f in features})


def scaling_statistics(df: DataFrame, features: tuple[str, ...]) -> dict[str, tuple[float, bool]]:
    """Per feature: population deviation, and whether the column is constant."""
    aggs = []
    for f in features:
        aggs += [F.stddev_pop(f).alias(f"{f}__std"), (F.min(f) == F.max(f)).alias(f"{f}__const")]
    row = df.agg(*aggs).first()
    out = {}
    for f in features:
        if row[f"{f}__std"] is None:
            raise AllNullFeature(f"feature with no value for any user: {f}")
        out[f] = (float(row[f"{f}__std"]), bool(row[f"{f}__const"]))
    return out


# Per feature: its mean, and its population deviation after imputation (0 if constant).
Scaling = dict[str, tuple[float, float]]


def scaling(df: DataFrame, features: tuple[str, ...] = FEATURES) -> Scaling:
    """What :func:`scaled` needs to standardize the features of ``df``, or others by the same measure."""
    means = feature_means(df, features)
    imputed = df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(means[f])) for f in features})
    stats = scaling_statistics(imputed, features)
    return {f: (means[f], 0.0 if stats[f][1] else stats[f][0]) for f in features}


def scaled(fit: Scaling) -> dict[str, Column]:
    """Each feature as a z-score: NULL counts as the mean, and a constant feature gives 0."""
    return {
        f: (F.coalesce(F.col(f).cast("double"), F.lit(mean)) - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)
        for f, (mean, deviation) in fit.items()
    }


def standardize(df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Mean-impute, then z-score with the population deviation; a constant feature gives 0.

    Imputing with the mean leaves the mean unchanged, so values are centred on
    the imputation mean and imputed values become exactly 0. Each non-constant
    output column has mean 0 and population variance 1.
    """
    return df.withColumns(scaled(scaling(df, features)))


def bin_bounds(df: DataFrame, features: tuple[str, ...]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each feature's non-NULL values."""
    row = df.agg(*[e for f in features for e in (F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max"))]).first()
    return {f: (row[f"{f}__min"], row[f"{f}__max"]) for f in features}


def equal_width_bin(value: Column, low: float | None, high: float | None, bins: int) -> Column:
    """``1 + floor(bins * (x - min) / (max - min))``; the maximum in the last bin,
    a constant column all in bin 1, NULL for NULL."""
    if low is None or high is None:
        return F.lit(None).cast("int")
    if low == high:
        return F.when(value.isNotNull(), F.lit(1))
    raw = F.floor(F.lit(float(bins)) * (value - F.lit(float(low))) / F.lit(float(high) - float(low))) + 1
    # least() skips NULLs, so a NULL value must stay NULL explicitly
    return F.when(value.isNotNull(), F.least(raw, F.lit(bins))).cast("int")


def binned(df: DataFrame, features: tuple[str, ...], bins: int) -> DataFrame:
    """``user_id`` and one equal-width bin number per feature (NULL for NULL)."""
    bounds = bin_bounds(df, features)
    return df.select(
        "user_id", *[equal_width_bin(F.col(f), *bounds[f], bins).alias(f) for f in features]
    )


def feature_histograms(df: DataFrame, features: tuple[str, ...] = FEATURES, bins: int = 10) -> DataFrame:
    """Users per feature and equal-width bin, NULLs skipped: the data behind histograms."""
    b = binned(df, features, bins)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in features])
    long = b.select(F.inline(pairs)).where(F.col("bin").isNotNull())
    return long.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("users"))


def feature_pair_density(df: DataFrame, features: tuple[str, ...] = FEATURES, bins: int = 10) -> DataFrame:
    """Users per feature pair and grid cell, for the 15 pairs in feature order.

    Each row is binned once; its pairs are emitted together and counted with
    partial aggregation, so a task ships at most ``15 x bins^2`` cells.
    """
    b = binned(df, features, bins)
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("feature_a"),
                F.lit(c).alias("feature_b"),
                F.col(a).alias("bin_a"),
                F.col(c).alias("bin_b"),
            )
            for a, c in combinations(features, 2)
        ]
    )
    long = b.select(F.inline(cells)).where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return long.groupBy("feature_a", "feature_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("users"))
