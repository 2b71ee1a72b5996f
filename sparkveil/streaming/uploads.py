"""Ingest uploaded CSV files continuously, keeping per path only its latest accepted upload.

Each micro-batch of new upload rows is parsed exactly as the batch ingest does; its
accepted cells, an index of accepted uploads and its quarantined files are written as
committed batch folders (a retried batch is skipped).  The target table is the cells of
the latest accepted upload of every path (latest ``uploaded_at``, ties to the larger
id), so a later upload replaces an earlier one and a rejected upload leaves it in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.plans.uploads import ingest_cells
from sparkveil.sources.batches import read_batches, write_batch_once
from sparkveil.streaming.common import run_available

CELL_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("row_no", T.LongType()),
    T.StructField("column_name", T.StringType()), T.StructField("value", T.StringType()),
])
INDEX_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])


def ingest_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Parse one micro-batch of uploads and commit its cells, accepted index and quarantine."""
    cells, rejects, _ = ingest_cells(batch)
    rejected = rejects.select("upload_id")
    accepted = batch.join(rejected, "upload_id", "left_anti").select("upload_id", "path", "uploaded_at")
    write_batch_once(cells.select("upload_id", "row_no", "column_name", "value"), root, "cells", batch_id)
    write_batch_once(accepted, root, "accepted", batch_id)
    write_batch_once(rejects, root, "quarantine", batch_id)


def latest_cells(spark: SparkSession, root: str) -> DataFrame:
    """The target table: cells of each path's latest accepted upload."""
    index = read_batches(spark, root, "accepted", INDEX_SCHEMA)
    latest = index.groupBy("path").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_l")).select(
        "path", F.col("_l.upload_id").alias("upload_id")
    )
    cells = read_batches(spark, root, "cells", CELL_SCHEMA)
    return latest.join(cells, "upload_id").select("path", "upload_id", "row_no", "column_name", "value")


def ingest_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run the upload ingest over ``stream`` until caught up; return the target table."""
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, root))
    run_available(writer, os.path.join(root, "checkpoint"))
    return latest_cells(spark, root)


def stream_upload_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest the uploads table as a stream; return the per-path latest accepted cells."""
    from sparkveil.session import job_dir
    from sparkveil.streaming.common import table_stream

    root = out_root or job_dir(spark, "stream_upload_ingest")
    return ingest_stream(spark, table_stream(spark, data_dir, "upload_files"), root)
