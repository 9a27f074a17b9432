"""Streaming jobs: results after a stop and restart equal the batch results.

The sessions of the odd-rows folder (NULL users, re-sent copies, late rows)
are split into files that arrive in two rounds; the query is stopped after
the first round and restarted on the same checkpoint.
"""

from __future__ import annotations

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from rewardseg.operators import rules
from rewardseg.operators.cohort import active_cohort
from rewardseg.sources.tables import load_tables
from rewardseg.streaming import sessions as stream_ops
from tests.conftest import data_dir
from tests.oracle import Result, assert_same_rows


def _split_sessions(spark, scratch: str, parts: int = 6) -> list[Path]:
    tables = load_tables(spark, data_dir("odd"))
    staged = Path(scratch) / "staged"
    tables.sessions.repartition(parts).write.parquet(str(staged))
    return sorted(staged.glob("part-*.parquet"))


def _arrive(files: list[Path], target: Path) -> None:
    target.mkdir(parents=True, exist_ok=True)
    for f in files:
        shutil.copy(f, target / f.name)


def _as_result(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])


def _run_in_two_rounds(spark, scratch, start_query):
    files = _split_sessions(spark, scratch)
    source = Path(scratch) / "incoming"
    _arrive(files[:3], source)
    start_query(str(source))
    _arrive(files[3:], source)
    start_query(str(source))


def test_reward_flags_stream_survives_restart(spark, scratch):
    static = load_tables(spark, data_dir("odd"))
    output = f"{scratch}/flags"

    def start(source):
        stream = stream_ops.read_sessions_stream(spark, source, max_files_per_trigger=2)
        stream_ops.maintain_reward_flags(stream, static, output, f"{scratch}/checkpoint")

    _run_in_two_rounds(spark, scratch, start)
    assert len(list(Path(output).glob("batch=*"))) >= 2
    assert_same_rows(stream_ops.latest_rows(spark, output, stream_ops.FLAGS_SCHEMA), _as_result(rules.segment_flags(static)))


def test_segment_stream_upserts(spark, scratch):
    static = load_tables(spark, data_dir("odd"))
    output = f"{scratch}/segments"

    def start(source):
        stream = stream_ops.read_sessions_stream(spark, source, max_files_per_trigger=2)
        stream_ops.maintain_reward_flags(stream, static, output, f"{scratch}/checkpoint", segments=True)

    _run_in_two_rounds(spark, scratch, start)
    result = stream_ops.latest_rows(spark, output, stream_ops.SEGMENT_SCHEMA)
    assert result.count() == result.select("user_id").distinct().count()
    assert_same_rows(result, _as_result(rules.rule_segmentation(static)))


def test_active_cohort_stream_survives_restart(spark, scratch):
    static = load_tables(spark, data_dir("odd"))
    output = f"{scratch}/cohort"

    def start(source):
        stream = stream_ops.read_sessions_stream(spark, source, max_files_per_trigger=1)
        stream_ops.maintain_active_cohort(stream, output, f"{scratch}/checkpoint")

    _run_in_two_rounds(spark, scratch, start)
    assert_same_rows(stream_ops.latest_rows(spark, output, stream_ops.COHORT_SCHEMA), _as_result(active_cohort(static.sessions)))


def test_ingest_and_lengths_keep_every_row(spark, scratch):
    static = load_tables(spark, data_dir("odd"))

    def start(source):
        stream_ops.ingest_sessions(
            stream_ops.read_sessions_stream(spark, source, max_files_per_trigger=2),
            f"{scratch}/ingest", f"{scratch}/ingest_checkpoint",
        )
        stream_ops.append_session_lengths(
            stream_ops.read_sessions_stream(spark, source),
            f"{scratch}/lengths", f"{scratch}/lengths_checkpoint",
        )

    _run_in_two_rounds(spark, scratch, start)
    ingested = spark.read.parquet(f"{scratch}/ingest")
    assert_same_rows(ingested, _as_result(static.sessions))
    lengths = spark.read.parquet(f"{scratch}/lengths")
    assert_same_rows(lengths, _as_result(stream_ops.session_lengths(static.sessions)))


def test_newest_rows_win_and_a_repeated_batch_counts_once(spark, scratch):
    counts = active_cohort(load_tables(spark, data_dir("odd")).sessions)
    stale = counts.withColumn("session_count", F.lit(-1).cast("long"))
    path = f"{scratch}/table"
    stream_ops.save_batch(stale, path, 0)
    stream_ops.save_batch(counts.where("user_id % 2 = 0"), path, 9)
    stream_ops.save_batch(stale, path, 10)
    stream_ops.save_batch(counts.where("user_id % 2 = 1"), path, 10)  # a restarted query repeats its last batch
    assert_same_rows(stream_ops.latest_rows(spark, path, stream_ops.COHORT_SCHEMA), _as_result(counts))


def test_stream_jobs_read_part_files(spark, scratch):
    """A sessions table stored as a folder gives the same results as one file."""
    from rewardseg.plans import batch, streams

    for name in ("sessions", "users", "flights", "hotels"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for folder in (scratch, data_dir("sf0.001")):
        work = f"{scratch}/work-{folder == scratch}"
        for _ in range(2):  # the second run resumes and finds nothing new
            found = sorted(map(tuple, streams.active_cohort_stream(spark, folder, work).collect()))
            assert found and found == sorted(map(tuple, batch.active_cohort(spark, folder).collect()))
        assert streams.sessions_stream_ingest(spark, folder).count() == spark.read.parquet(f"{folder}/sessions.parquet").count()
