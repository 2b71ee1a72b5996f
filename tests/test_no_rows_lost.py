"""Ordinary but awkward input, made up for these tests: nothing may be dropped and no job may stop."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkveil.functions.csv_records import split_records
from sparkveil.operators.photos import route
from sparkveil.operators.training import ordered_positions
from sparkveil.plans import incremental, uploads, video
from sparkveil.streaming.common import file_stream
from sparkveil.streaming.frames import blur_stream
from sparkveil.tables import read_table


@pytest.fixture
def release(spark, sf_tiny):
    roster = read_table(spark, sf_tiny, "member_roster")
    rules = read_table(spark, sf_tiny, "mask_rules")
    catalog = {"member_roster": roster, "visit_log": read_table(spark, sf_tiny, "visit_log")}
    root = tempfile.mkdtemp(prefix="increments-")
    lo, hi = roster.agg(F.min("updated_at"), F.max("updated_at")).first()

    def run(share=None):
        until = None if share is None else lo + (hi - lo) * share
        return incremental.release_increment(spark, roster, rules, catalog, root, "salt", until=until)

    return run, lambda: incremental.released_table(spark, root, roster.schema).select("record_id").distinct().count(), roster.count()


def test_rows_after_an_idle_release_come_out(release):
    run, released, total = release
    assert run(0.4) > 0 and run(0.4) == 0 and run() > 0
    assert released() == total


def test_rows_after_a_crashed_release_come_out(release, monkeypatch):
    run, released, total = release
    run(0.3)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "write_batch_once", lambda *a: (_ for _ in ()).throw(OSError("crashed before the mark")))
        with pytest.raises(OSError):
            run(0.6)
    assert run() > 0
    assert released() == total


def test_long_fields_and_lone_returns_are_data():
    long = "x" * 200_000
    rows = list(split_records(f'a,b\r\n{long},"p\rq\r\nr"\nm\rn,2\n'))
    assert [r[3] for r in rows] == [["a", "b"], [long, "p\rq\r\nr"], ["m\rn", "2"]]


def test_file_with_only_a_header_has_a_schema(spark):
    files = spark.createDataFrame([(1, "p/a.csv", "x,y\n"), (2, "p/b.csv", "x\n1\n")], "upload_id long, path string, content string")
    schemas = {(r.upload_id, r.column_name): r.inferred_type for r in uploads.ingest_cells(files)[2].collect()}
    assert schemas == {(1, "x"): "double", (1, "y"): "double", (2, "x"): "bigint"}


def test_older_frames_that_land_last_come_out(spark, sf_tiny):
    frames = read_table(spark, sf_tiny, "clip_frames").where(F.length("data") > 0)
    middle = frames.select(F.percentile(F.col("arrived_at").cast("timestamp").cast("double"), 0.5)).first()[0]
    newer = F.col("arrived_at").cast("timestamp").cast("double") > middle
    source, root = tempfile.mkdtemp(prefix="frames-in-"), tempfile.mkdtemp(prefix="frames-out-")
    for part in (frames.where(newer), frames.where(~newer)):
        part.write.mode("append").parquet(source)
        out = blur_stream(spark, file_stream(spark, source), read_table(spark, sf_tiny, "face_boxes"), read_table(spark, sf_tiny, "clips"), root)
    assert out.count() == frames.select("clip_id", "frame_no").distinct().count()


def test_photos_without_boxes_are_not_released_with_ansi_mode_off(spark):
    decoded = spark.createDataFrame([(1, "ok"), (2, "ok"), (3, "error")], "file_id long, status string")
    boxes = spark.createDataFrame([(2, [5])], "file_id long, boxes array<int>")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        found = {r.file_id: (r.status, r.faces) for r in route(decoded, boxes).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert found == {1: ("no_face", 0), 2: ("ok", 1), 3: ("error", 0)}


def test_clip_without_its_first_frame_is_reported(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="clips-")
    for name in ("clips", "face_boxes"):
        shutil.copy(os.path.join(sf_tiny, f"{name}.parquet"), folder)
    frames = read_table(spark, sf_tiny, "clip_frames")
    clip = frames.agg(F.min("clip_id")).first()[0]
    frames.where((F.col("clip_id") != clip) | (F.col("frame_no") > 0)).write.parquet(os.path.join(folder, "clip_frames.parquet"))
    audit = {r.clip_id: r.frames for r in video.frame_face_audit(spark, folder).collect()}
    assert audit[clip] == 0 and len(audit) == read_table(spark, sf_tiny, "clips").count()


def test_positions_stay_dense_with_more_columns(spark):
    rows = spark.range(1_500_000).select(F.lit("g").alias("split"), F.xxhash64("id").alias("path"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    found = ordered_positions(rows, ["split"], ["path"], slices=16)
    assert found.agg(F.count_distinct("position"), F.max("position")).first() == (1_500_000, 1_499_999)
