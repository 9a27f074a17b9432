"""Raw rows that distort profiles, segments or revenue, by table and check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardseg.operators.cohort import COPIES, REPEATED_AT_ONCE, collapse_copies, repeated
from rewardseg.settings import materialize
from rewardseg.sources.tables import Tables

# Every check, by table.
CHECKS = {
    "sessions": ("repeated_session", "missing_user", "unknown_user", "unknown_trip", "negative_length", "discount_mismatch"),
    "users": ("missing_position",),
    "flights": ("repeated_trip", "unused_trip", "missing_position", "missing_fare"),
    "hotels": ("repeated_trip", "unused_trip", "invalid_nights"),
}


def row_conditions() -> dict[str, dict[str, Column]]:
    """The checks that need one row only, by table and name."""

    def mismatch(kind: str) -> Column:
        return F.col(f"{kind}_discount") != F.col(f"{kind}_discount_amount").isNotNull()

    def no_position(place: str) -> Column:
        return F.col(f"{place}_airport_lat").isNull() | F.col(f"{place}_airport_lon").isNull()

    return {
        "sessions": {
            "missing_user": F.col("user_id").isNull(),
            "negative_length": F.col("session_end") < F.col("session_start"),
            "discount_mismatch": mismatch("flight") | mismatch("hotel"),
        },
        "users": {"missing_position": no_position("home")},
        "flights": {"missing_position": no_position("destination"), "missing_fare": F.col("base_fare_usd").isNull()},
        "hotels": {"invalid_nights": F.col("nights") < 1},
    }


def surplus_rows(df: DataFrame, key: str) -> DataFrame:
    """All rows but one of each non-NULL ``key``.

    Identical rows are counted before the shuffle, and repeated at the end, so
    a mass of copies is never sorted in one task.
    """
    merged = collapse_copies(df.where(F.col(key).isNotNull()), COPIES)
    order = Window.partitionBy(key).orderBy(*[c for c in df.columns if c != key])
    surplus = F.col(COPIES) - F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    counted = materialize(merged.withColumn(COPIES, surplus).where(F.col(COPIES) > 0), f"surplus-{key}")
    return repeated(counted, counted.where(F.col(COPIES) > REPEATED_AT_ONCE), COPIES)


# The id columns of each table, and the checks that compare the number of rows with an id in all tables.
ID_COLUMNS = {"sessions": ["session_id", "user_id", "trip_id"], "users": ["user_id"], "flights": ["trip_id"], "hotels": ["trip_id"]}
ID_CHECKS = {
    "sessions": {
        "repeated_session": ("session_id", "sessions > 1"),
        "unknown_user": ("user_id", "users = 0"),
        "unknown_trip": ("trip_id", "flights + hotels = 0"),
    },
    "users": {},
    "flights": {"repeated_trip": ("trip_id", "flights > 1"), "unused_trip": ("trip_id", "sessions = 0")},
    "hotels": {"repeated_trip": ("trip_id", "hotels > 1"), "unused_trip": ("trip_id", "sessions = 0")},
}


def failing_ids(tables: Tables) -> DataFrame:
    """Ids that fail any check, as ``key`` (their column) and ``id``, with their number of rows in each table.

    Each table is read once, and only its ids are shuffled.
    """
    ids = []
    for name, df in tables.items():
        own = [F.lit(int(name == other)).alias(other) for other, _ in tables.items()]
        ids.append(df.unpivot([], ID_COLUMNS[name], "key", "id").where("id IS NOT NULL").select("key", "id", *own))
    counts = reduce(DataFrame.unionByName, ids).groupBy("key", "id").agg(*[F.sum(name).alias(name) for name, _ in tables.items()])
    tests = {f"key = '{key}' AND {test}" for checks in ID_CHECKS.values() for key, test in checks.values()}
    return materialize(counts.where(" OR ".join(sorted(tests))), "failing-ids")


def rows_with_checks(df: DataFrame, name: str, ids: DataFrame) -> DataFrame:
    """The failing rows of table ``name``, with the names of all checks they fail in ``__checks``.

    There are few failing ``ids`` as a rule, so that rows meet them without a
    shuffle, in one pass over the table.
    """
    rows, tests = df, row_conditions()[name]
    for key in ID_COLUMNS[name]:
        own = {check: test for check, (column, test) in ID_CHECKS[name].items() if column == key}
        if own:
            failed = ids.where(F.col("key") == key).select(F.col("id").alias(key), *[F.expr(test).alias(check) for check, test in own.items()])
            rows = rows.join(failed, key, "left")
            tests |= {check: F.col(check) for check in own}
    if "unused_trip" in tests:  # no session names a trip without an id
        tests["unused_trip"] |= F.col("trip_id").isNull()
    checks = F.array_compact(F.array(*[F.when(test, F.lit(check)) for check, test in tests.items()]))
    return rows.where(reduce(Column.__or__, tests.values())).select(*df.columns, checks.alias("__checks"))


def failing_rows(tables: Tables) -> dict[str, DataFrame]:
    """Per table, its failing rows with a column ``check_name``; a row stands there for each check it fails."""
    ids = failing_ids(tables)
    found = {}
    for name, df in tables.items():
        rows = rows_with_checks(df, name, ids)
        repeats = {check: key for check, (key, _) in ID_CHECKS[name].items() if check.startswith("repeated_")}
        if repeats:
            rows = materialize(rows, f"failing-{name}")
        found[name] = rows.select(*df.columns, F.explode("__checks").alias("check_name")).where(~F.col("check_name").isin(*repeats))
        for check, key in repeats.items():  # one row of each id isn't surplus
            surplus = surplus_rows(rows.where(F.array_contains("__checks", check)).select(*df.columns), key)
            found[name] = found[name].unionByName(surplus.withColumn("check_name", F.lit(check)))
    return found


def audit_counts(tables: Tables, saved: dict[str, DataFrame]) -> DataFrame:
    """One row per check, also if nothing fails: failing and stored rows, counted in the ``saved`` failures."""
    spark = tables.sessions.sparkSession
    checks = spark.createDataFrame([(t, c) for t, names in CHECKS.items() for c in names], "table_name string, check_name string")
    totals = failed = None
    for name, df in tables.items():
        total = df.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("table_name", F.lit(name))
        counts = saved[name].groupBy("check_name").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        totals = total if totals is None else totals.unionByName(total)
        failed = counts if failed is None else failed.unionByName(counts)
    joined = checks.join(totals, "table_name").join(failed, ["table_name", "check_name"], "left")
    return joined.select("table_name", "check_name", F.coalesce("n", F.lit(0)).alias("failed_rows"), "total_rows")
