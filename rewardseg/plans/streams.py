"""Streaming jobs over the sessions file of a table folder.

Each job reads ``sessions.parquet`` of ``tables_dir``, a file or a folder of
part files, as a file stream, runs
until all present input is processed (an available-now trigger), and returns
the content of its sink. Sinks and checkpoints go to ``work`` -- by default a
new folder under the session's checkpoint folder; passing the same ``work``
again resumes from the saved progress instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardseg.settings import scratch_path
from rewardseg.sources.tables import load_tables
from rewardseg.streaming import sessions as stream_ops

# As a pattern the path matches a single file as well as a folder of part files.
SESSIONS_PATTERN = "sessions.parque[t]"


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_ops.read_sessions_stream(spark, f"{tables_dir}/{SESSIONS_PATTERN}")


def sessions_stream_ingest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Append all session rows to a Parquet sink through a checkpointed stream."""
    work = work or scratch_path(spark, "sessions_ingest")
    stream_ops.ingest_sessions(_stream(spark, tables_dir), f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def session_length_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Append every arriving session with its length in seconds to a Parquet sink."""
    work = work or scratch_path(spark, "session_lengths")
    stream_ops.append_session_lengths(_stream(spark, tables_dir), f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def active_cohort_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Keep the active cohort and session counts current as sessions arrive."""
    work = work or scratch_path(spark, "active_cohort_stream")
    output = f"{work}/table"
    stream_ops.maintain_active_cohort(_stream(spark, tables_dir), output, f"{work}/checkpoint")
    return stream_ops.latest_rows(spark, output, stream_ops.COHORT_SCHEMA)


def segment_flags_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Keep the five reward flags of active users current as sessions arrive."""
    work = work or scratch_path(spark, "segment_flags_stream")
    static = load_tables(spark, tables_dir)
    output = f"{work}/table"
    stream_ops.maintain_reward_flags(_stream(spark, tables_dir), static, output, f"{work}/checkpoint")
    return stream_ops.latest_rows(spark, output, stream_ops.FLAGS_SCHEMA)


def rule_segmentation_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Keep every active user's reward segment current as sessions arrive."""
    work = work or scratch_path(spark, "rule_segmentation_stream")
    static = load_tables(spark, tables_dir)
    output = f"{work}/table"
    stream_ops.maintain_reward_flags(
        _stream(spark, tables_dir), static, output, f"{work}/checkpoint", segments=True
    )
    return stream_ops.latest_rows(spark, output, stream_ops.SEGMENT_SCHEMA)
