"""Redact photos continuously as files land in inbox folders.

Each micro-batch of new files runs the batch redaction against the (static) detections;
its images and status rows are committed as batch folders, so after a restart a batch
whose output is already committed is not written again and every ok image exists once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkveil.operators.photos import inbox_candidates
from sparkveil.plans.photos import DEFAULT_SEED, redact_files
from sparkveil.sources.batches import read_batches, write_batch_once
from sparkveil.streaming.common import run_available

STATUS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("faces", T.IntegerType()), T.StructField("output_path", T.StringType()),
])


def redaction_stream(
    spark: SparkSession, stream: DataFrame, boxes: DataFrame, generator, root: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run the redaction over a stream of photo files until caught up; return the status table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A repeated batch writes the same names again, so each image exists once.
        report = redact_files(inbox_candidates(batch), boxes, generator, os.path.join(root, "images"), seed)
        write_batch_once(report, root, "status", batch_id)

    run_available(stream.writeStream.foreachBatch(handle), os.path.join(root, "checkpoint"))
    return read_batches(spark, root, "status", STATUS_SCHEMA)
