"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup or dimension (in rows) that joins ship to every executor.
# Anything larger is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000

# Most files that one task keeps open while it writes a partitioned table.
OPEN_FILES = 64


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local session
    with no setting gets a fresh temporary folder, so tests run unattended.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running star jobs")
    root = tempfile.mkdtemp(prefix="starforge-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored_once(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the work folder and read back, for jobs that use them several times."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run actions that don't depend on each other at the same time and wait for all.

    Small writes leave most of a cluster idle, so that several take little
    longer than one. The first error is raised once all have ended.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(action)) for action in actions]
    for action in started:
        action.result()


@contextmanager
def files_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks write the folders of a partitioned table at the same time.

    Otherwise each task first sorts its rows by folder, whole and in memory or
    on disk. Tasks with more than ``OPEN_FILES`` folders still do that.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Larger inputs are returned
    unmarked, so Spark falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
