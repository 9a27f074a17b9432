"""Who is in each reward segment, compared with the whole cohort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardseg.functions.dates import completed_months, completed_years, date_literal
from rewardseg.settings import DEFAULT_AS_OF

UNKNOWN = "unknown"


def attribute_values(as_of: str | dt.date | None = DEFAULT_AS_OF) -> dict[str, Column]:
    """Text values of the compared attributes over rows with users columns; NULL if unknown."""
    on = date_literal(as_of)
    return {
        "age_band": (F.floor(completed_years("birthdate", on) / 10) * 10).cast("string"),
        "member_years": F.floor(completed_months("sign_up_date", on) / 12).cast("string"),
        "gender": F.upper("gender"),
        "married": F.col("married").cast("string"),
        "has_children": F.col("has_children").cast("string"),
        "home_country": F.col("home_country"),
    }


def segment_demographics(
    segmentation: DataFrame, users: DataFrame, as_of: str | dt.date | None = DEFAULT_AS_OF
) -> DataFrame:
    """Users per attribute, value and segment, with their share of the segment.

    ``lift`` compares that share with the value's share among all users: above 1
    the value is more common in the segment. Spaces around texts are dropped;
    missing and empty values are ``unknown``. Users are counted before the
    shares are taken, so a segment or country with most users is no hot key.
    """
    columns = ("birthdate", "sign_up_date", "gender", "married", "has_children", "home_country")
    known = segmentation.join(users.select("user_id", *columns), "user_id", "left")
    pairs = [
        F.struct(F.lit(name).alias("attribute"), F.coalesce(F.nullif(F.trim(value), F.lit("")), F.lit(UNKNOWN)).alias("value"))
        for name, value in attribute_values(as_of).items()
    ]
    counts = known.select("assigned_segment", F.inline(F.array(*pairs))).groupBy("attribute", "value", "assigned_segment")
    counts = counts.agg(F.count(F.lit(1)).alias("users"))

    def total(*keys: str) -> Column:
        return F.sum("users").over(Window.partitionBy("attribute", *keys))

    share = F.col("users") / total("assigned_segment")
    return counts.select("*", share.alias("share"), (share / (total("value") / total())).alias("lift"))
