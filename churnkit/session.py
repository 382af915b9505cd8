"""Where the library writes tables, checkpoints and stream state.

All writes go below one shared folder: the cluster's ``spark.checkpoint.dir``.
Only when that setting is absent and Spark runs in local mode does the library
fall back to a fresh folder on the local disk, which is then also registered
as the checkpoint folder.  On a cluster without the setting it refuses to run
rather than write to a machine-local path that other executors cannot see.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder below which this library writes."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        # A folder set with setCheckpointDir; Spark appends a run id to it.
        return sc.getCheckpointDir().rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running churnkit jobs on a cluster"
        )
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="churnkit-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key] + "/checkpoints")
    return _LOCAL_FALLBACK[key]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job (never reused, never cleared)."""
    return f"{work_root(spark)}/churnkit/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame, name: str = "checkpoint") -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet below the shared folder and reading it back.

    Used before iterative work (model fits): a lost executor re-reads the
    written files instead of recomputing the whole plan.  Unlike
    ``DataFrame.checkpoint``, the plan is computed once, not once to count and
    again to write.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_checkpoint(df: DataFrame, name: str = "checkpoint") -> Iterator[DataFrame]:
    """``reliable_checkpoint`` for the length of a ``with`` block; the folder it wrote is removed afterwards."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(written, True)


def persist(df: DataFrame) -> DataFrame:
    """Keep a table that several actions reuse; spills to disk, never fails for memory."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
