"""Streaming and incremental releases: equal to the batch jobs, exactly once across restarts."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from sparkveil.plans import members, video
from sparkveil.plans.incremental import release_increment, released_table
from sparkveil.plans.uploads import ingest_cells
from sparkveil.streaming.common import file_stream
from sparkveil.streaming.frames import blur_stream
from sparkveil.streaming.ordered_frames import release_frames
from sparkveil.streaming.uploads import ingest_stream
from sparkveil.streaming.visits import release_stream
from sparkveil.tables import read_table


def _stage(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, returning their folders in order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(staged, source):
    os.makedirs(source, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.link(os.path.join(staged, name), os.path.join(source, os.path.basename(staged) + "-" + name))


def test_visit_stream_restart_is_exactly_once(spark, sf_small):
    visits = read_table(spark, sf_small, "visit_log")
    rules = read_table(spark, sf_small, "mask_rules")
    tables = {"member_roster": read_table(spark, sf_small, "member_roster"), "visit_log": visits}
    work = tempfile.mkdtemp(prefix="visit-stream-")
    staged = _stage(visits, "logged_at", 3, os.path.join(work, "staged"))
    source, root = os.path.join(work, "source"), os.path.join(work, "out")
    _move_in(staged[0], source)
    _move_in(staged[1], source)
    first = release_stream(spark, file_stream(spark, source), "visit_log", rules, tables, "password", root).count()
    _move_in(staged[2], source)
    final = release_stream(spark, file_stream(spark, source), "visit_log", rules, tables, "password", root)
    batch = members.anonymize_visit_log(spark, sf_small)
    assert 0 < first < visits.count()
    assert final.count() == visits.count()
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0


def test_upload_stream_keeps_latest_accepted_upload(spark, sf_small):
    uploads = read_table(spark, sf_small, "upload_files")
    work = tempfile.mkdtemp(prefix="upload-stream-")
    staged = _stage(uploads, "uploaded_at", 2, os.path.join(work, "staged"))
    source, root = os.path.join(work, "source"), os.path.join(work, "out")
    for part in staged:
        _move_in(part, source)
        result = ingest_stream(spark, file_stream(spark, source), root)
    cells, rejects, _ = ingest_cells(uploads)
    accepted = uploads.join(rejects.select("upload_id"), "upload_id", "left_anti")
    latest = accepted.groupBy("path").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("l")).select(
        "path", F.col("l.upload_id").alias("upload_id"))
    expected = latest.join(cells, "upload_id").select("path", "upload_id", "row_no", "column_name", "value")
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0


def test_frame_stream_emits_each_frame_once(spark, sf_small):
    frames = read_table(spark, sf_small, "clip_frames")
    root = tempfile.mkdtemp(prefix="frame-stream-")
    src = tempfile.mkdtemp(prefix="frame-source-")
    frames.unionByName(frames.limit(20)).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, "in"))
    out = blur_stream(spark, file_stream(spark, os.path.join(src, "in")), read_table(spark, sf_small, "face_boxes"),
                      read_table(spark, sf_small, "clips"), root)
    distinct = frames.where(F.length("data") > 0).select("clip_id", "frame_no").distinct().count()
    assert out.count() == distinct
    assert out.select("clip_id", "frame_no").distinct().count() == distinct
    batch = video.blur_frame_faces(spark, sf_small)
    faced = out.where("boxes > 0").select("clip_id", "frame_no", "boxes", "checksum")
    assert faced.exceptAll(batch).count() == 0 and batch.exceptAll(faced).count() == 0


def test_frames_are_passed_on_in_order_however_they_arrive(spark, sf_tiny):
    """Three batches, the last one after a restart, give what one pass over the whole table gives."""
    frames = read_table(spark, sf_tiny, "clip_frames")
    src, root = tempfile.mkdtemp(prefix="ordered-source-"), tempfile.mkdtemp(prefix="ordered-frames-")
    for i, path in enumerate(_stage(frames, "arrived_at", 3, tempfile.mkdtemp(prefix="ordered-parts-"))):
        spark.read.parquet(path).write.mode("append").parquet(os.path.join(src, "in"))
        if i:
            out = release_frames(spark, file_stream(spark, os.path.join(src, "in"), max_files_per_trigger=1), root)
    want = {(r.clip_id, r.frame_no) for r in video.sequence_clip_frames(spark, sf_tiny).collect()}
    rows = out.collect()
    assert len(rows) == len(want) and {(r.clip_id, r.frame_no) for r in rows} == want
    arrived = {}
    for r in frames.select("clip_id", "frame_no", F.unix_micros(F.col("arrived_at").cast("timestamp")).alias("at")).collect():
        arrived[r.clip_id, r.frame_no] = min(r["at"], arrived.get((r.clip_id, r.frame_no), r["at"]))
    for r in rows:
        assert r.released_at == max(arrived[r.clip_id, n] for n in range(r.frame_no + 1))
    originals = {(r.clip_id, r.frame_no): r.data for r in frames.collect()}
    assert all(r.data == originals[r.clip_id, r.frame_no] for r in rows)
