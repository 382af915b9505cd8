"""CSV files on storage: the scan and the export sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header; types inferred unless a schema is given (saves a pass)."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def csv_sink(df: DataFrame, path: str, files: int | None = 1, header: bool = False,
             overwrite: bool = False) -> None:
    """Write CSV part files to ``path``, no header by default.

    ``files=1`` gives the single export file downstream tools expect: the
    upstream work stays parallel and only the final write is one task.  Pass
    ``files=None`` to keep the upstream partitioning for very large exports.
    Fails if ``path`` exists, unless ``overwrite`` (for folders the caller
    created itself).
    """
    out = df.repartition(files) if files else df
    mode = "overwrite" if overwrite else "errorifexists"
    out.write.mode(mode).option("header", str(header).lower()).csv(path)
