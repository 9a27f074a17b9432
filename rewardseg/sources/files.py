"""CSV input and output of segmentations and other result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns and types of a segmentation file: one reward or cluster label per user.
SEGMENTATION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("assigned_segment", T.StringType()),
    ]
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV parts with a header, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read a CSV file or folder with a header.

    With a ``schema`` the header names are matched to it and nothing is inferred;
    without one, types are inferred (an extra pass over the data). ``columns``
    keeps a subset, in the given order.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def write_segmentation(segmentation: DataFrame, path: str) -> None:
    """Save a ``(user_id, assigned_segment)`` table as CSV with a header."""
    write_csv(segmentation.select("user_id", "assigned_segment"), path)


def read_segmentation(spark: SparkSession, path: str) -> DataFrame:
    """Read a segmentation CSV folder written by :func:`write_segmentation`."""
    return read_csv(spark, path, schema=SEGMENTATION_SCHEMA)
