"""Decoded video frames: in-order reading, gaps, lateness, face blur and ordered clip output.

A clip is read from frame 0 until the first frame that is absent or empty.  That stop is
found without ordering a whole clip in one task: it is the smallest of the empty frame
numbers, of ``k + 1`` for every stored ``k`` whose successor is absent (an anti join on
``(clip_id, frame_no)``, which spreads evenly), and of 0 when frame 0 is missing.
Frame bytes only travel when pixels are needed; fingerprints are computed where the
bytes already are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions import pixels as px
from sparkveil.functions.boxes import box_kept, box_xywh, clip_box
from sparkveil.operators.photos import blur_image, map_images


@F.pandas_udf(T.LongType())
def byte_checksum(data: pd.Series) -> pd.Series:
    """Sum of byte * (1 + index) over each value's bytes."""
    return data.map(lambda b: px.checksum(np.frombuffer(b, dtype=np.uint8)) if b is not None else None)


def frame_keys(frames: DataFrame) -> DataFrame:
    """Distinct ``(clip_id, frame_no)`` with ``empty``, ``copies`` and first arrival (no pixels)."""
    return frames.groupBy("clip_id", "frame_no").agg(
        F.max(F.length("data") == 0).alias("empty"),
        F.count(F.lit(1)).alias("copies"),
        F.min("arrived_at").alias("arrived_at"),
        F.min("captured_at").alias("captured_at"),
    )


def first_stops(keys: DataFrame) -> DataFrame:
    """Per clip with stored frames, the first frame number at which in-order reading stops."""
    nxt = keys.select("clip_id", (F.col("frame_no") - 1).alias("frame_no"))
    before_gap = keys.join(nxt, ["clip_id", "frame_no"], "left_anti").select(
        "clip_id", (F.col("frame_no") + 1).alias("stop")
    )
    empty = keys.where("empty").select("clip_id", F.col("frame_no").alias("stop"))
    start = keys.groupBy("clip_id").agg(F.min("frame_no").alias("_min")).where(F.col("_min") > 0).select(
        "clip_id", F.lit(0).cast("long").alias("stop")
    )
    return before_gap.unionByName(empty).unionByName(start).groupBy("clip_id").agg(F.min("stop").alias("first_stop"))


def readable(rows: DataFrame, stops: DataFrame) -> DataFrame:
    """Rows whose frame number is before their clip's first stop."""
    return rows.join(stops, "clip_id").where(F.col("frame_no") < F.col("first_stop")).drop("first_stop")


def frame_boxes(boxes: DataFrame, clips: DataFrame) -> DataFrame:
    """Frame detections converted and clipped to the clip size, with ``kept``."""
    dims = clips.select("clip_id", "width", "height")
    fb = boxes.where(F.col("clip_id").isNotNull()).join(dims, "clip_id")
    clipped = clip_box(box_xywh(), F.col("width"), F.col("height"))
    return fb.withColumn("clipped", clipped).withColumn("kept", F.coalesce(box_kept(F.col("clipped")), F.lit(False)))


def frame_box_arrays(boxes: DataFrame) -> DataFrame:
    """Per frame, its kept boxes sorted by ``box_id``."""
    kept = boxes.where("kept").select(
        "clip_id", "frame_no",
        F.struct("box_id", F.col("clipped.x").alias("x"), F.col("clipped.y").alias("y"),
                 F.col("clipped.w").alias("w"), F.col("clipped.h").alias("h")).alias("b"),
    )
    return kept.groupBy("clip_id", "frame_no").agg(F.array_sort(F.collect_list("b")).alias("boxes"))


BLURRED_SCHEMA = T.StructType([
    T.StructField("clip_id", T.LongType()), T.StructField("frame_no", T.LongType()),
    T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
    T.StructField("boxes", T.IntegerType()), T.StructField("failed", T.BooleanType()),
    T.StructField("checksum", T.DoubleType()), T.StructField("data", T.BinaryType()),
])


def blur_frames(frames: DataFrame, ksize: int = 99, sigma: float = 30.0, keep_pixels: bool = True) -> DataFrame:
    """Blur each frame's boxes; a frame whose processing fails is written black and flagged.

    ``frames`` has ``clip_id, frame_no, width, height, data`` and ``boxes`` (null or empty
    when the frame has no face: such frames pass unchanged).
    """
    kernel = px.gaussian_kernel(ksize, sigma)

    def run(row: dict) -> list[tuple]:
        boxes = row["boxes"] or []
        try:
            img = np.frombuffer(row["data"], dtype=np.uint8).reshape(row["height"], row["width"], 3)
            out, failed = (blur_image(img, boxes, kernel) if boxes else img), False
        except Exception:  # a frame that cannot be processed is replaced, never passed through
            out, failed = np.zeros((row["height"], row["width"], 3), dtype=np.uint8), True
        return [(row["clip_id"], row["frame_no"], row["width"], row["height"], len(boxes), failed,
                 float(px.checksum(out)), out.tobytes() if keep_pixels else None)]

    return map_images(frames.select("clip_id", "frame_no", "width", "height", "data", "boxes"), run, BLURRED_SCHEMA)


CHANGE_SCHEMA = "clip_id long, frame_no long, fps int, fps_exact double, boxes int, changed_inside double, changed_outside double"


def change_by_boxes(frames: DataFrame) -> DataFrame:
    """Mean absolute difference between ``data`` and ``original``, inside the frame's boxes and outside them.

    Null where a frame has no such pixels.  A frame without its original, or with one of another size, differs by 255.
    """

    def run(row: dict) -> list[tuple]:
        shape = row["height"], row["width"], 3
        new = np.frombuffer(row["data"], dtype=np.uint8).reshape(shape).astype(np.int16)
        same_size = row["original"] is not None and len(row["original"]) == len(row["data"])
        change = np.abs(new - np.frombuffer(row["original"], dtype=np.uint8).reshape(shape)) if same_size else np.full(shape, 255)
        boxes, inside = row["boxes"] or [], np.zeros(shape[:2], dtype=bool)
        for b in boxes:
            inside[b["y"] : b["y"] + b["h"], b["x"] : b["x"] + b["w"]] = True
        means = [float(change[where].mean()) if where.any() else None for where in (inside, ~inside)]
        return [(row["clip_id"], row["frame_no"], row["fps"], row["fps_exact"], len(boxes), *means)]

    columns = ["clip_id", "frame_no", "fps", "fps_exact", "width", "height", "data", "original", "boxes"]
    return map_images(frames.select(*columns), run, T.StructType.fromDDL(CHANGE_SCHEMA))


@F.pandas_udf(T.LongType())
def union_area(boxes: pd.Series) -> pd.Series:
    """Pixels covered by at least one box of each list, worked out on the grid of the boxes' edges."""

    def area(row) -> int:
        b = np.array([(r["x"], r["y"], r["x"] + r["w"], r["y"] + r["h"]) for r in row], dtype=np.int64).reshape(-1, 4)
        xs, ys = np.unique(b[:, [0, 2]]), np.unique(b[:, [1, 3]])
        covered = np.zeros((max(len(ys) - 1, 0), max(len(xs) - 1, 0)), dtype=bool)
        for x0, y0, x1, y1 in b:
            covered[np.searchsorted(ys, y0) : np.searchsorted(ys, y1), np.searchsorted(xs, x0) : np.searchsorted(xs, x1)] = True
        return int(np.diff(ys) @ covered @ np.diff(xs))

    return boxes.map(area)


def fill_gaps(faced: DataFrame, bucket_frames: int = 4096) -> DataFrame:
    """Boxes for the frames between two frames with faces: those of both neighbours together.

    ``faced`` has ``clip_id, frame_no, boxes`` for the frames with faces.  Each is paired with the next
    one inside its bucket of frame numbers, or with the first one of the next bucket that has any, so
    a long clip is never ordered in one task.
    """
    bucket = F.floor(F.col("frame_no") / F.lit(bucket_frames))
    this = F.struct("frame_no", "boxes")
    faced = faced.withColumn("_bucket", bucket)
    inside = faced.withColumn("_next", F.lead(this).over(Window.partitionBy("clip_id", "_bucket").orderBy("frame_no")))
    firsts = faced.groupBy("clip_id", "_bucket").agg(F.min_by(this, "frame_no").alias("_first"))
    across = firsts.select(
        "clip_id", "_bucket", F.lead("_first").over(Window.partitionBy("clip_id").orderBy("_bucket")).alias("_after")
    )
    pairs = inside.join(across, ["clip_id", "_bucket"]).withColumn("_next", F.coalesce("_next", "_after"))
    gaps = pairs.where(F.col("_next.frame_no") > F.col("frame_no") + 1).select(
        "clip_id", F.col("frame_no").alias("before_frame"), F.col("_next.frame_no").alias("after_frame"),
        F.concat("boxes", "_next.boxes").alias("boxes"),
    )
    return gaps.withColumn("covered", union_area("boxes")).select(
        "clip_id", F.explode(F.sequence(F.col("before_frame") + 1, F.col("after_frame") - 1)).alias("frame_no"),
        "before_frame", "after_frame", "boxes", "covered",
    )


def gap_runs(flags: DataFrame, bucket_frames: int = 4096) -> DataFrame:
    """Per clip: faceless frames between faced frames and the longest such run.

    ``flags`` has ``clip_id, frame_no, has_face`` for frames 0..n-1 of each clip.  Only
    faced frames are ordered, and never a whole clip in one task: frames are cut into
    buckets of ``bucket_frames`` numbers. Gaps inside a bucket come from a window over
    that bucket, and a gap that crosses buckets comes from the small per-bucket table of
    first and last faced frames.
    """
    faced = flags.where("has_face").select("clip_id", "frame_no").withColumn(
        "_bucket", F.floor(F.col("frame_no") / F.lit(bucket_frames))
    )
    lag = F.lag("frame_no").over(Window.partitionBy("clip_id", "_bucket").orderBy("frame_no"))
    inner = faced.withColumn("_gap", F.col("frame_no") - lag - 1).groupBy("clip_id", "_bucket").agg(
        F.max("_gap").alias("_inner"), F.min("frame_no").alias("_first"), F.max("frame_no").alias("_last"),
        F.count(F.lit(1)).alias("_faced"),
    )
    previous_last = F.lag("_last").over(Window.partitionBy("clip_id").orderBy("_bucket"))
    per_bucket = inner.withColumn("_across", F.col("_first") - previous_last - 1)
    gaps = per_bucket.groupBy("clip_id").agg(
        F.coalesce(F.greatest(F.max("_inner"), F.max("_across")), F.lit(0)).alias("longest_gap"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_faced").alias("_faced"),
    )
    return gaps.select(
        "clip_id",
        F.greatest(F.col("_last") - F.col("_first") + 1 - F.col("_faced"), F.lit(0)).alias("gap_frames"),
        F.greatest(F.col("longest_gap"), F.lit(0)).cast("long").alias("longest_gap"),
    )
