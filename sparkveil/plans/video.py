"""Jobs over probed clips and their decoded frames: probing, sequencing, blur, audits, output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.operators import video as ops
from sparkveil.operators.tracks import track_faces
from sparkveil.session import release_dir
from sparkveil.sources.csv_files import new_version
from sparkveil.sources.media_files import read_videos, write_videos
from sparkveil.tables import read_table

CLIPS, FRAMES, BOXES = "clips", "clip_frames", "face_boxes"


def _keys_and_stops(spark: SparkSession, data_dir: str):
    frames = read_table(spark, data_dir, FRAMES)
    keys = ops.frame_keys(frames)
    return frames, keys, ops.first_stops(keys)


def probe_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame rate (truncated and exact), size, declared and readable frame counts per clip."""
    clips = read_table(spark, data_dir, CLIPS)
    _, keys, stops = _keys_and_stops(spark, data_dir)
    stored = keys.groupBy("clip_id").agg(F.count(F.lit(1)).alias("stored_frames"))
    out = clips.join(stops, "clip_id", "left").join(stored, "clip_id", "left")
    readable = F.coalesce(F.col("first_stop"), F.lit(0)).cast("long")
    return out.select(
        "clip_id", F.col("fps_exact").cast("int").alias("fps"), "fps_exact", "width", "height", "declared_frames",
        readable.alias("readable_frames"), F.coalesce("stored_frames", F.lit(0)).alias("stored_frames"),
        (F.col("declared_frames") != readable).alias("count_mismatch"),
    )


def sequence_clip_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clip's frames once, in order from 0, up to the first absent or empty frame."""
    frames, _, stops = _keys_and_stops(spark, data_dir)
    fingerprints = frames.select(
        "clip_id", "frame_no", "captured_at", F.length("data").cast("long").alias("bytes"),
        ops.byte_checksum("data").alias("checksum"),
    ).dropDuplicates(["clip_id", "frame_no"])
    return ops.readable(fingerprints, stops)


def clip_frame_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, empty and repeated frames per clip, where reading stops and what is lost after."""
    clips = read_table(spark, data_dir, CLIPS).select("clip_id")
    _, keys, stops = _keys_and_stops(spark, data_dir)
    per_clip = keys.groupBy("clip_id").agg(
        F.max("frame_no").alias("max_frame"),
        F.count(F.lit(1)).alias("_stored"),
        F.count_if("empty").alias("empty"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    )
    lost = keys.join(stops, "clip_id").where(~F.col("empty") & (F.col("frame_no") > F.col("first_stop")))
    lost = lost.groupBy("clip_id").agg(F.count(F.lit(1)).alias("lost_after_stop"))
    out = clips.join(per_clip, "clip_id", "left").join(stops, "clip_id", "left").join(lost, "clip_id", "left")
    return out.select(
        "clip_id", "max_frame",
        F.coalesce(F.col("max_frame") + 1 - F.col("_stored"), F.lit(0)).cast("long").alias("missing"),
        F.coalesce("empty", F.lit(0)).cast("long").alias("empty"),
        F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce("first_stop", F.lit(0)).cast("long").alias("first_stop"),
        F.coalesce("lost_after_stop", F.lit(0)).cast("long").alias("lost_after_stop"),
    )


def late_frame_report(spark: SparkSession, data_dir: str, late_after_s: float = 60.0) -> DataFrame:
    """Arrival delay per clip: frames, late frames, largest and median delay (first arrival)."""
    keys = ops.frame_keys(read_table(spark, data_dir, FRAMES))
    delay = (F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("arrived_at")) / F.lit(1e6)).alias("delay")
    return keys.select("clip_id", delay).groupBy("clip_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("delay") > late_after_s).alias("late_frames"),
        F.max("delay").alias("max_delay_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_delay_s"),
    )


def _readable_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    frames, _, stops = _keys_and_stops(spark, data_dir)
    return ops.readable(frames, stops).dropDuplicates(["clip_id", "frame_no"])


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.frame_boxes(read_table(spark, data_dir, BOXES), read_table(spark, data_dir, CLIPS))


def frame_face_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faceless frames inside runs with faces per clip: the likely missed detections."""
    _, keys, stops = _keys_and_stops(spark, data_dir)
    frames = ops.readable(keys.select("clip_id", "frame_no"), stops)
    faced = _boxes(spark, data_dir).where("kept").select("clip_id", "frame_no").distinct().withColumn("has_face", F.lit(True))
    flags = frames.join(faced, ["clip_id", "frame_no"], "left").withColumn("has_face", F.coalesce("has_face", F.lit(False)))
    counts = flags.groupBy("clip_id").agg(F.count(F.lit(1)).alias("frames"), F.count_if("has_face").alias("frames_with_faces"))
    clips = read_table(spark, data_dir, CLIPS).select("clip_id")
    return clips.join(counts, "clip_id", "left").join(ops.gap_runs(flags), "clip_id", "left").select(
        "clip_id",
        F.coalesce("frames", F.lit(0)).alias("frames"),
        F.coalesce("frames_with_faces", F.lit(0)).alias("frames_with_faces"),
        F.coalesce("gap_frames", F.lit(0)).cast("long").alias("gap_frames"),
        F.coalesce("longest_gap", F.lit(0)).cast("long").alias("longest_gap"),
    )


def blur_frame_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blur the kept boxes of every non-empty frame and fingerprint the result."""
    frames = read_table(spark, data_dir, FRAMES).where(F.length("data") > 0).dropDuplicates(["clip_id", "frame_no"])
    with_boxes = frames.join(ops.frame_box_arrays(_boxes(spark, data_dir)), ["clip_id", "frame_no"])
    return ops.blur_frames(with_boxes, keep_pixels=False).select("clip_id", "frame_no", "boxes", "checksum")


def _write(spark: SparkSession, data_dir: str, frames: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    """Write ``frames`` as one video per clip, in a new version below the job's release folder."""
    stops = ops.first_stops(ops.frame_keys(read_table(spark, data_dir, FRAMES)))
    timing = stops.select("clip_id", F.col("first_stop").alias("total")).join(
        read_table(spark, data_dir, CLIPS).select("clip_id", "fps_exact"), "clip_id"
    )
    return write_videos(frames.join(timing, "clip_id"), new_version(out_dir or release_dir(spark, job)))


def write_clip_videos(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each clip's readable frames as one video; report frames and timing."""
    frames = _readable_frames(spark, data_dir).select("clip_id", "frame_no", "width", "height", "data")
    plain = frames.withColumn("boxes", F.lit(0)).withColumn("failed", F.lit(False))
    written = _write(spark, data_dir, plain, "write_clip_videos", out_dir)
    return written.select(
        "clip_id", "frames_written", "first_frame", "last_frame", F.col("fps_exact").cast("int").alias("fps"),
        (F.col("frames_written") / F.col("fps_exact")).alias("duration_s"), "in_order",
    )


def _write_blurred(
    spark: SparkSession, data_dir: str, box_arrays: DataFrame, job: str, out_dir: str | None
) -> DataFrame:
    with_boxes = _readable_frames(spark, data_dir).join(box_arrays, ["clip_id", "frame_no"], "left")
    return _write(spark, data_dir, ops.blur_frames(with_boxes), job, out_dir)


def blur_clip_faces(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blur faces in every readable frame, write each clip as a video, report per clip."""
    report = _write_blurred(spark, data_dir, ops.frame_box_arrays(_boxes(spark, data_dir)), "blur_clip_faces", out_dir)
    clips = read_table(spark, data_dir, CLIPS).select("clip_id")
    read = ops.first_stops(ops.frame_keys(read_table(spark, data_dir, FRAMES))).select(
        "clip_id", F.col("first_stop").alias("frames_read")
    )
    return clips.join(read, "clip_id", "left").join(report, "clip_id", "left").select(
        "clip_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
          ("frames_read", "frames_written", "frames_with_faces", "boxes_blurred", "failed_frames")],
    )


def check_released_videos(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Compare each frame of the released videos in ``folder`` with its original: how much changed in and outside the face boxes."""
    originals = _readable_frames(spark, data_dir).select("clip_id", "frame_no", F.col("data").alias("original"))
    released = read_videos(spark, folder)
    boxes = ops.frame_box_arrays(_boxes(spark, data_dir))
    return ops.change_by_boxes(released.join(originals, ["clip_id", "frame_no"], "left").join(boxes, ["clip_id", "frame_no"], "left"))


def _found_faces(spark: SparkSession, data_dir: str, latest_only: bool) -> DataFrame:
    """Kept boxes per readable frame, stored as top, right, bottom, left."""
    _, keys, stops = _keys_and_stops(spark, data_dir)
    boxes = read_table(spark, data_dir, BOXES).withColumn("detector", F.lit("hog")).where("clip_id IS NOT NULL")
    if latest_only:
        latest = boxes.groupBy("clip_id", "frame_no").agg(F.max("detected_at").alias("detected_at"))
        boxes = boxes.join(latest, ["clip_id", "frame_no", "detected_at"], "left_semi")
    faced = ops.frame_box_arrays(ops.frame_boxes(boxes, read_table(spark, data_dir, CLIPS)))
    return faced.join(ops.readable(keys.select("clip_id", "frame_no"), stops), ["clip_id", "frame_no"]).checkpoint(eager=True)


def blur_tracked_faces(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blur each face along its whole track, also in frames where the detector lost it, and write each clip as a video.

    Returns one row per track and frame.
    """
    tracks = track_faces(_found_faces(spark, data_dir, latest_only=True)).checkpoint(eager=True)
    boxes = tracks.groupBy("clip_id", "frame_no").agg(
        F.array_sort(F.collect_list(F.struct(F.col("track_id").alias("box_id"), *[F.col(c).cast("long").alias(c) for c in "xywh"]))).alias("boxes")
    )
    _write_blurred(spark, data_dir, boxes, "blur_tracked_faces", out_dir)
    return tracks


def cover_missed_faces(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blur faces also in the frames where the detector lost them, and write each clip as a video.

    A frame without faces between two frames with faces gets the boxes of both.  Returns one row per such frame.
    """
    faced = _found_faces(spark, data_dir, latest_only=False)
    filled = ops.fill_gaps(faced).checkpoint(eager=True)
    boxes = faced.unionByName(filled.select("clip_id", "frame_no", "boxes"))
    _write_blurred(spark, data_dir, boxes, "cover_missed_faces", out_dir)
    return filled.select(
        "clip_id", "frame_no", "before_frame", "after_frame", F.size("boxes").cast("int").alias("boxes"), "covered"
    )
