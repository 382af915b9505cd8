"""Named Parquet tables inside a folder, and tables published in versions."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


VERSION_PREFIX = "version="


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                overwrite: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written table, read back.

    Fails if ``path`` exists, unless ``overwrite``; callers overwrite only
    folders they created themselves in the same run.
    """
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _versions(spark: SparkSession, root: str) -> list[str]:
    """The complete versions below ``root`` (marked by ``_SUCCESS``), newest first."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    versions = sorted((s.getPath() for s in fs.listStatus(base)
                       if s.isDirectory() and s.getPath().getName().startswith(VERSION_PREFIX)),
                      key=lambda p: p.getName(), reverse=True)
    return [p.toString() for p in versions if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]


def newest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version below ``root``, if there is one."""
    versions = _versions(spark, root)
    return spark.read.parquet(versions[0]) if versions else None


def read_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows of all complete versions below ``root`` together, if there are any."""
    versions = _versions(spark, root)
    return spark.read.parquet(*versions) if versions else None


def publish_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the newest version below ``root`` and return it, read back.

    Readers of ``newest_version`` see the earlier version until this one is complete.
    Earlier versions stay until the owner of ``root`` removes them.
    """
    written = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return write_table(df, f"{root.rstrip('/')}/{VERSION_PREFIX}{written}-{uuid.uuid4().hex[:8]}")
