"""The four raw tables: expected schemas, loading, checks and catalog listings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_NAMES = ("sessions", "users", "flights", "hotels")

# Expected columns and Spark types of the raw export, table by table, in stored order.
EXPECTED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "sessions": [
        ("session_id", "bigint"),
        ("user_id", "bigint"),
        ("trip_id", "bigint"),
        ("session_start", "timestamp_ntz"),
        ("session_end", "timestamp_ntz"),
        ("flight_discount", "boolean"),
        ("hotel_discount", "boolean"),
        ("flight_discount_amount", "decimal(4,2)"),
        ("hotel_discount_amount", "decimal(4,2)"),
        ("flight_booked", "boolean"),
        ("hotel_booked", "boolean"),
        ("page_clicks", "int"),
        ("cancellation", "boolean"),
    ],
    "users": [
        ("user_id", "bigint"),
        ("birthdate", "date"),
        ("gender", "string"),
        ("married", "boolean"),
        ("has_children", "boolean"),
        ("home_country", "string"),
        ("home_city", "string"),
        ("home_airport", "string"),
        ("home_airport_lat", "double"),
        ("home_airport_lon", "double"),
        ("sign_up_date", "date"),
    ],
    "flights": [
        ("trip_id", "bigint"),
        ("seats", "int"),
        ("return_flight_booked", "boolean"),
        ("checked_bags", "int"),
        ("destination_airport_lat", "double"),
        ("destination_airport_lon", "double"),
        ("base_fare_usd", "decimal(12,2)"),
        ("origin_airport", "string"),
        ("destination", "string"),
        ("destination_airport", "string"),
        ("departure_time", "timestamp_ntz"),
        ("return_time", "timestamp_ntz"),
        ("trip_airline", "string"),
    ],
    "hotels": [
        ("trip_id", "bigint"),
        ("rooms", "int"),
        ("hotel_per_room_usd", "decimal(12,2)"),
        ("hotel_name", "string"),
        ("nights", "int"),
        ("check_in_time", "timestamp_ntz"),
        ("check_out_time", "timestamp_ntz"),
    ],
}


def expected_schema(table: str) -> T.StructType:
    """The expected schema of a raw table as a StructType, every column nullable."""
    ddl = ", ".join(f"{name} {kind}" for name, kind in EXPECTED_COLUMNS[table])
    return T._parse_datatype_string(ddl)


class SchemaMismatch(ValueError):
    """A raw table lacks an expected column or stores it with another type."""


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Raise :class:`SchemaMismatch` naming each missing or mistyped column.

    Extra columns are allowed and passed on unchanged.
    """
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, kind in EXPECTED_COLUMNS[table]:
        if name not in stored:
            problems.append(f"{table}.{name} is missing (expected {kind})")
        elif stored[name] != kind:
            problems.append(f"{table}.{name} has type {stored[name]}, expected {kind}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df


@dataclass(frozen=True)
class Tables:
    """The four raw tables of one export."""

    sessions: DataFrame
    users: DataFrame
    flights: DataFrame
    hotels: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in TABLE_NAMES]


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def load_tables(spark: SparkSession, location: str, check: bool = True) -> Tables:
    """Scan ``<location>/<table>.parquet`` for the four tables.

    With ``check`` each table is verified against :data:`EXPECTED_COLUMNS`.
    Scans are lazy: later filters and projections reach the Parquet reader.
    """
    frames = {}
    for name in TABLE_NAMES:
        df = spark.read.parquet(table_path(location, name))
        frames[name] = check_schema(df, name) if check else df
    return Tables(**frames)


def tables_from_views(spark: SparkSession, check: bool = True) -> Tables:
    """The four tables from catalog tables or views named like them."""
    frames = {}
    for name in TABLE_NAMES:
        df = spark.table(name)
        frames[name] = check_schema(df, name) if check else df
    return Tables(**frames)


def row_counts(tables: Tables) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` of all stored rows.

    Each count is a metadata-friendly ``count`` over a scan that reads no column
    values; the four one-row results are unioned.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_tables_checked(spark: SparkSession, location: str) -> DataFrame:
    """Load and check the four tables, then report their sizes."""
    return row_counts(load_tables(spark, location, check=True))


def table_columns(tables: Tables) -> DataFrame:
    """One row per stored column: table name, column name, 1-based position, type."""
    spark = tables.sessions.sparkSession
    rows = [
        (name, field.name, position, field.dataType.simpleString())
        for name, df in tables.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    schema = "table_name string, column_name string, position int, data_type string"
    return spark.createDataFrame(rows, schema)


def table_column_lists(tables: Tables, view_name: str = "table_columns") -> DataFrame:
    """One row per table with its column names joined by ``", "`` in stored order.

    The result is saved as the temporary view ``view_name`` and read back from it.
    """
    spark = tables.sessions.sparkSession
    listing = table_columns(tables)
    lists = listing.groupBy("table_name").agg(
        F.expr("listagg(column_name, ', ') WITHIN GROUP (ORDER BY position)").alias("columns")
    )
    lists.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def _non_null_counts(df: DataFrame, table: str) -> DataFrame:
    """Row count and per-column non-null counts of one table in a single pass."""
    counts: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    counts += [F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*counts)
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(position).alias("position"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                    F.col(f"__nn{position}").alias("non_null_count"),
                )
                for position, field in enumerate(df.schema.fields)
            ]
        )
    )
    return wide.select(F.lit(table).alias("table_name"), F.col("__rows").alias("row_count"), stack)


def table_summary(tables: Tables) -> DataFrame:
    """Per column of each table: type, the table's row count and the non-null count.

    Each table is read once; its counts are computed by one aggregation.
    """
    parts = [_non_null_counts(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "data_type", "row_count", "non_null_count"
    )
