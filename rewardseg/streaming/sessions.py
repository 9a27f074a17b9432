"""Structured Streaming jobs over arriving session files.

Sessions are read as a file stream with the fixed ``sessions`` schema; every
query keeps its progress in a checkpoint folder, so a stopped query restarts
where it left off and neither loses nor repeats input. Rows that arrive late
or twice are processed like any other: no watermark is set, so no late row is
dropped, and re-sent copies count, as they do in the batch jobs.

* :func:`ingest_sessions` and :func:`append_session_lengths` append to Parquet
  file sinks, whose commit log makes the output exactly-once.
* :func:`maintain_active_cohort` and :func:`maintain_reward_flags` keep per-user
  statistics in Spark's state store (a streaming aggregation in update mode).
  Each micro-batch saves the users it changed as Parquet, and
  :func:`latest_rows` reads everyone's newest row.

The reward flags need each user's number of session rows *and* statistics
over the session rows joined to flights and hotels (a session may yield
several joined rows). Both come out of one aggregation over the union of the
joined rows and one marker row per session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rewardseg.functions.statistics import (
    FLAG_COLUMNS,
    REWARD_FLIGHT_COLUMNS,
    REWARD_HOTEL_COLUMNS,
    first_eligible,
    reward_flags,
    reward_statistics,
)
from rewardseg.functions.dates import seconds_between
from rewardseg.operators.cohort import attach_trips, attach_users, collapsed_trip_sides, sessions_since
from rewardseg.settings import DEFAULT_MIN_SESSIONS, DEFAULT_SINCE, DEFAULT_THRESHOLD, materialize
from rewardseg.sources.tables import Tables, expected_schema


def read_sessions_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Session files arriving in ``source_dir`` as a stream with the fixed schema.

    ``file_glob`` keeps matching file names only (for a folder shared with
    other tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(expected_schema("sessions"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(writer, available_now: bool = True) -> StreamingQuery:
    """Start ``writer``; with ``available_now`` process all input present and stop."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def ingest_sessions(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every session row, unchanged, to a Parquet table at ``sink``."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", sink)
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def session_lengths(stream: DataFrame) -> DataFrame:
    """Session id, user, start and length in fractional seconds of every row."""
    return stream.select(
        "session_id",
        "user_id",
        "session_start",
        seconds_between("session_start", "session_end").alias("session_seconds"),
    )


def append_session_lengths(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each arriving session with its length to a Parquet table at ``sink``."""
    writer = session_lengths(stream).writeStream.format("parquet").outputMode("append").option("path", sink)
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def save_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Save a micro-batch's changed users; a repeated batch replaces its first try."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def latest_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest row of every user saved under ``path``."""
    values = [name for name in schema.fieldNames() if name != "user_id"]
    saved = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(path)
    latest = saved.groupBy("user_id").agg(F.max_by(F.struct(*values), "batch").alias("row"))
    return latest.select("user_id", "row.*")


COHORT_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("session_count", T.LongType())]
)


def session_counts(stream: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Running count of session rows since the cutoff per known user."""
    recent = sessions_since(stream.select("user_id", "session_start"), since)
    return (
        recent.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def maintain_active_cohort(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the :func:`latest_rows` at ``output`` equal to the active cohort of all sessions seen so far."""

    def save(batch: DataFrame, batch_id: int) -> None:
        save_batch(batch.where(F.col("session_count") >= min_sessions), output, batch_id)

    writer = (
        session_counts(stream, since)
        .writeStream.outputMode("update")
        .foreachBatch(save)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def reward_statistics_stream(
    stream: DataFrame, static: Tables, since: str | dt.date = DEFAULT_SINCE
) -> DataFrame:
    """Running per-user session count and reward statistics since the cutoff.

    ``static`` supplies users, flights and hotels; they are joined to each
    micro-batch (stream-static left joins), so every joined row counts. The
    flights and hotels columns the flags read are merged into weighted rows
    and saved once when the stream starts, so a micro-batch joins against the
    saved table instead of re-aggregating both tables; joined rows keep their
    number of copies as a weight and are never repeated.
    """
    recent = sessions_since(stream, since).where(F.col("user_id").isNotNull())
    flights, hotels = collapsed_trip_sides(
        static.flights.select("trip_id", *REWARD_FLIGHT_COLUMNS),
        static.hotels.select("trip_id", *REWARD_HOTEL_COLUMNS),
    )
    flights = materialize(flights, "stream_flights")
    hotels = materialize(hotels, "stream_hotels")
    homes = static.users.select("user_id", "home_airport_lat", "home_airport_lon")
    detail = attach_trips(
        attach_users(recent, homes, user_nullable=False), flights, hotels, collapsed=True, weight="__copies"
    )
    detail = detail.withColumn("__detail", F.lit(1))
    markers = recent.select("user_id", F.lit(1).alias("__session"))
    rows = detail.unionByName(markers, allowMissingColumns=True)
    return (
        rows.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.col("__session")).alias("session_count"),
            *reward_statistics("__detail", weight="__copies"),
        )
    )


FLAGS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType())] + [T.StructField(n, T.IntegerType()) for n in FLAG_COLUMNS]
)
SEGMENT_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("assigned_segment", T.StringType())]
)


def maintain_reward_flags(
    stream: DataFrame,
    static: Tables,
    output: str,
    checkpoint: str,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    threshold: float = DEFAULT_THRESHOLD,
    segments: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the :func:`latest_rows` at ``output`` equal to the flags (or, with
    ``segments``, the assigned reward segment) of every active cohort user over
    all sessions seen so far.

    Each micro-batch saves only the users whose statistics changed; users
    enter the table once they reach ``min_sessions``.
    """
    flags = reward_flags(threshold)

    def save(batch: DataFrame, batch_id: int) -> None:
        members = batch.where(F.col("session_count") >= min_sessions)
        rows = members.select("user_id", *[flags[n].alias(n) for n in FLAG_COLUMNS])
        if segments:
            rows = rows.select("user_id", first_eligible().alias("assigned_segment"))
        save_batch(rows, output, batch_id)

    writer = (
        reward_statistics_stream(stream, static, since)
        .writeStream.outputMode("update")
        .foreachBatch(save)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)
