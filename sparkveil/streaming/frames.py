"""Blur faces in video frames continuously, each frame once despite repeats and late arrival.

Empty frames are skipped, and a repeated ``(clip_id, frame_no)`` is dropped by a deduplication
keyed on the frame.  Its state holds the two numbers of every frame seen and is never dropped, so a
frame comes out however late it arrives; RocksDB keeps that state on disk.  Boxes come from the static detections
through a stream-static join; the blurred frames are appended by the parquet file sink,
which is exactly-once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.operators.video import blur_frames, frame_box_arrays, frame_boxes
from sparkveil.streaming.common import run_available


def blur_stream(
    spark: SparkSession, stream: DataFrame, boxes: DataFrame, clips: DataFrame, root: str
) -> DataFrame:
    """Run the frame blur over ``stream`` until caught up; return the appended frames."""
    arrays = frame_box_arrays(frame_boxes(boxes, clips))
    frames = (
        stream.where(F.length("data") > 0)
        .dropDuplicates(["clip_id", "frame_no"])
        .join(arrays, ["clip_id", "frame_no"], "left")
    )
    out = os.path.join(root, "frames")
    blurred = blur_frames(frames)
    run_available(blurred.writeStream.format("parquet").option("path", out).outputMode("append"),
                  os.path.join(root, "checkpoint"))
    return spark.read.parquet(out)


def stream_clip_frame_blur(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Blur the frames table as a stream; return one row per distinct non-empty frame."""
    from sparkveil.session import job_dir
    from sparkveil.streaming.common import table_stream
    from sparkveil.tables import read_table

    root = out_root or job_dir(spark, "stream_clip_frame_blur")
    out = blur_stream(spark, table_stream(spark, data_dir, "clip_frames"), read_table(spark, data_dir, "face_boxes"),
                      read_table(spark, data_dir, "clips"), root)
    return out.select("clip_id", "frame_no", "boxes", "checksum")
