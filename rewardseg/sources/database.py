"""Loading query results from an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Load the result of ``query`` with its column names.

    Connection settings (user, password, driver, fetch size, ...) come from the
    caller through ``options``; nothing is stored here. With a numeric
    ``partition_column`` and bounds the query is wrapped as a derived table and
    read by ``num_partitions`` parallel range queries, so no single task pulls
    the whole result.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in options.items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None or num_partitions is None:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (
        reader.option("dbtable", f"({query}) AS query_result")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def write_database(df: DataFrame, url: str, table: str, mode: str = "overwrite", **options: str) -> None:
    """Write ``df`` to a database table over JDBC, one connection per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
