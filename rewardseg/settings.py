"""Default parameters of the segmentation and helpers for session-level settings."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Cohort cutoff: sessions starting at or after midnight of this day count.
DEFAULT_SINCE = "2023-01-04"
# A user joins the active cohort with at least this many sessions since the cutoff.
DEFAULT_MIN_SESSIONS = 8
# The exclusive-discounts reward needs a bargain hunter index strictly above this.
DEFAULT_THRESHOLD = 0.0001
# Reference day for ages and membership lengths; pinned so results are reproducible.
DEFAULT_AS_OF = "2023-09-01"


def as_date(value: str | dt.date | None) -> dt.date:
    """Parse an ISO date, passing dates through; ``None`` means today."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one already
    set on the SparkContext). Only a local-mode session without that setting gets
    a fresh temporary folder; on a cluster a machine-local folder would not be
    visible to the executors, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="rewardseg-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


# Scratch paths handed out in this process, so they can be released together.
_SCRATCH_PATHS: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's output."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    _SCRATCH_PATHS.append(path)
    return path


def release_scratch(spark: SparkSession) -> int:
    """Delete the scratch paths this process handed out, returning how many existed.

    Saved tables are read lazily by the DataFrames built on them, so call this
    only once those results are consumed (written or collected). Paths passed
    in by callers are never touched: only those made by :func:`scratch_path`.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _SCRATCH_PATHS:
        path = jvm.org.apache.hadoop.fs.Path(_SCRATCH_PATHS.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed += 1
    return removed


def materialize(df, name: str = "table"):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage with one job: later actions (and a lost executor)
    re-read the saved columns instead of recomputing the joins and
    aggregations behind them. ``DataFrame.checkpoint`` would compute its input
    twice unless it were cached first.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
