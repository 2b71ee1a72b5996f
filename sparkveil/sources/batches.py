"""Exactly-once outputs for micro-batches and incremental runs, without deleting anything.

Each output of batch ``b`` goes to ``<root>/<table>/batch=<b>/attempt=<id>``; an attempt
counts once Spark's job commit has written its ``_SUCCESS`` marker.  A retried batch
whose output is already committed is skipped, a half-written attempt is ignored, and
readers take exactly one committed attempt per batch.  The folder names are only
listed on the Spark driver; the data is read by Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    hpath, fs = _fs(spark, pattern)
    found = fs.globStatus(hpath)
    return sorted(str(s.getPath().getParent().toString()) for s in (found or []))


def batch_folder(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch={batch_id:012d}"


def write_batch_once(df: DataFrame, root: str, table: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as the output of ``batch_id`` unless a committed attempt exists. Returns True if written."""
    spark = df.sparkSession
    base = batch_folder(root, table, batch_id)
    if _committed(spark, base + "/attempt=*/_SUCCESS"):
        return False
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base}/attempt={uuid.uuid4().hex}")
    return True


def committed_paths(spark: SparkSession, root: str, table: str) -> list[str]:
    """One committed attempt folder per batch of ``table``, in batch order."""
    attempts = _committed(spark, f"{root.rstrip('/')}/{table}/batch=*/attempt=*/_SUCCESS")
    first: dict[str, str] = {}
    for path in attempts:
        batch = path.rsplit("/attempt=", 1)[0]
        first.setdefault(batch, path)
    return [first[b] for b in sorted(first)]


def read_batches(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All committed batches of ``table`` (an empty frame of ``schema`` when there are none)."""
    paths = committed_paths(spark, root, table)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
