"""Photo jobs: box layouts, routing, latents and face replacement properties."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sparkveil.functions import pixels as px
from sparkveil.functions.boxes import box_kept, box_xywh, clip_box
from sparkveil.plans import photos
from sparkveil.sources import image_source
from sparkveil.sources import photos as source
from sparkveil.sources.media_files import file_writer


def test_box_layouts_and_clipping(spark):
    # Boxes on a 100 x 100 image: (detector, coords, expected clipped x, y, w, h or None)
    cases = [
        ("haar", [10.0, 20.0, 40.0, 50.0], (10, 20, 40, 50)),
        ("hog", [20.0, 50.0, 70.0, 10.0], (10, 20, 40, 50)),
        ("mtcnn", [10.9, 20.2, 50.1, 70.8], (10, 20, 40, 50)),
        ("mtcnn", [-3.7, 5.2, 20.9, 30.1], (0, 5, 20, 25)),
        ("mtcnn", [90.0, 90.0, 110.5, 105.0], (90, 90, 10, 10)),
        ("mtcnn", [120.0, 10.0, 130.0, 20.0], None),
    ]
    df = spark.createDataFrame([(d, c) for d, c, _ in cases], "detector string, coords array<double>")
    clipped = clip_box(box_xywh(), F.lit(100), F.lit(100))
    rows = df.select(clipped.alias("c"), box_kept(clipped).alias("kept")).collect()
    for (_, _, want), row in zip(cases, rows):
        if want is None:
            assert not row.kept
        else:
            assert row.kept and (row.c.x, row.c.y, row.c.w, row.c.h) == want


def test_latents_look_standard_normal_and_are_reproducible(spark, sf_small):
    a = photos.draw_face_latents(spark, sf_small, seed=42)
    rows = a.collect()
    values = np.array([v for r in rows for v in r.latent])
    assert abs(values.mean()) < 0.05 and abs(values.std() - 1) < 0.05
    assert len({tuple(r.latent) for r in rows}) == len(rows)
    again = {(r.file_id, r.face_no): r.latent for r in a.repartition(3).collect()}
    assert all(again[(r.file_id, r.face_no)] == r.latent for r in rows)
    other = {(r.file_id, r.face_no): r.latent for r in photos.draw_face_latents(spark, sf_small, seed=7).collect()}
    assert all(other[(r.file_id, r.face_no)] != r.latent for r in rows)


class ConstantPatches:
    """A stand-in generator for the test: every patch is mid-grey."""

    def __call__(self, latents):
        return np.zeros((len(latents), 3, 64, 64), dtype=np.float32)


def test_replacement_leaves_outside_pixels_unchanged(spark, sf_small):
    out = {r.file_id: r for r in photos.replace_photo_faces(spark, sf_small, ConstantPatches()).collect()}
    boxes = {r.box_id: r for r in photos.normalize_face_boxes(spark, sf_small).collect()}
    files = {r["file_id"]: r for r in pq.read_table(os.path.join(sf_small, "photo_files.parquet")).to_pylist()}
    raw = pq.read_table(os.path.join(sf_small, "face_boxes.parquet")).to_pylist()
    assert out
    for file_id, row in out.items():
        fmt, pixels, _ = px.decode(bytes(files[file_id]["content"]))
        img = px.to_bgr3(fmt, pixels)
        runs = [b for b in raw if b["file_id"] == file_id]
        latest = max(b["detected_at"] for b in runs)
        kept = [boxes[b["box_id"]] for b in runs if b["detected_at"] == latest and boxes[b["box_id"]].kept]
        mask = np.zeros(img.shape[:2], dtype=bool)
        for b in kept:
            mask[b.y : b.y + b.h, b.x : b.x + b.w] = True
        weights = np.arange(1, img.size + 1, dtype=np.int64).reshape(img.shape)
        assert row.faces == len(kept)
        assert row.covered == int(mask.sum())
        assert row.outside_checksum == int((img.astype(np.int64) * weights * ~mask[:, :, None]).sum())


def test_gate_routes_every_listed_file(spark, sf_small):
    gate = {r.file_id: r for r in photos.gate_redaction_candidates(spark, sf_small).collect()}
    decoded = {r.file_id: r.status for r in photos.decode_photo_files(spark, sf_small).collect()}
    assert set(gate) == set(decoded)
    for file_id, r in gate.items():
        if decoded[file_id] == "error":
            assert r.status == "error"
        else:
            assert (r.status == "ok") == (r.faces > 0)


class FewAtATime:
    """Makes black faces, and refuses more of them at once than a task should hold."""

    def __call__(self, latents):
        assert len(latents) <= photos.CALL_FACES
        return np.full((len(latents), 3, 64, 64), -1.0, dtype=np.float32)


def test_many_photos_are_decoded_and_redacted_a_few_at_a_time(spark, monkeypatch):
    image = np.full((8, 8, 3), 200, dtype=np.uint8)
    arrow = pa.schema(list(source._DECODED_ARROW) + [("note", pa.string())])
    files = pa.record_batch([pa.array([1, 2, 3]), pa.array([px.encode_png(image), b"", px.encode_png(image)]), pa.array(["a", "b", "c"])], ["file_id", "content", "note"])
    monkeypatch.setattr(source, "PIXEL_BYTES", 100)
    parts = list(source._decode_batches(iter([files]), True, ["note"], arrow))
    assert len(parts) > 1 and [(r["file_id"], r["status"], r["note"]) for p in parts for r in p.to_pylist()] == [(1, "ok", "a"), (2, "error", "b"), (3, "ok", "c")]

    box = F.struct(*[F.lit(v).cast("long").alias(n) for n, v in (("x", 0), ("y", 0), ("w", 4), ("h", 4))], F.array_repeat(F.lit(0.5), 100).alias("latent"))
    images = spark.range(0, 400, 1, 1).select(
        F.col("id").alias("file_id"), F.lit("bmp").alias("format"), F.lit(8).alias("width"), F.lit(8).alias("height"),
        F.lit(bytearray(image.tobytes())).alias("data"), F.array_repeat(box, F.pmod("id", F.lit(3)).cast("int")).alias("boxes"),
    )
    rows = photos.replace_faces(images, FewAtATime(), encode=True).collect()
    assert sorted((r.file_id, r.faces, r.covered) for r in rows) == [(i, i % 3, 16 * (i % 3 > 0)) for i in range(400)]


def test_photos_are_decoded_where_faces_are_pasted_and_written_from_there(spark, tmp_path):
    image = np.full((8, 8, 3), 200, dtype=np.uint8)
    contents = {1: px.encode_png(image), 2: b"damaged for this test", 3: px.encode_bmp(image)}
    box = F.struct(*[F.lit(v).cast("long").alias(n) for n, v in (("x", 0), ("y", 0), ("w", 4), ("h", 4))], F.array_repeat(F.lit(0.5), 100).alias("latent"))
    files = spark.createDataFrame([(i, bytearray(c), f"out/{i}") for i, c in contents.items()], "file_id long, content binary, path string")
    images = files.withColumns({"data": F.lit(None).cast("binary"), "boxes": F.array(box)})
    rows = photos.replace_faces(images, FewAtATime(), file_writer(spark, str(tmp_path))).collect()
    assert sorted((r.file_id, r.faces, r.covered, r.encoded) for r in rows) == [(1, 1, 16, None), (3, 1, 16, None)]
    assert sorted(os.listdir(tmp_path / "out")) == ["1", "3"]
    for i, fmt in ((1, "png"), (3, "bmp")):
        found, stored, _ = px.decode((tmp_path / "out" / str(i)).read_bytes())
        pixels = px.to_bgr3(found, stored)
        assert found == fmt and not pixels[:4, :4].any() and (pixels[4:] == 200).all() and (pixels[:, 4:] == 200).all()


def test_redaction_hands_photos_to_python_workers_in_small_batches(spark, tmp_path, monkeypatch):
    bmp, limit = bytearray(px.encode_bmp(np.full((300, 400, 3), 200, dtype=np.uint8))), "spark.sql.execution.arrow.maxBytesPerBatch"
    files = spark.range(0, 60, 1, 1).select(F.col("id").alias("file_id"), F.format_string("photos/a/inbox/%d.bmp", "id").alias("path"), F.lit(bmp).alias("content"))
    boxes = files.select(
        F.col("file_id").alias("box_id"), "file_id", F.lit("haar").alias("detector"), F.array(*map(F.lit, (1.0, 1.0, 9.0, 9.0))).alias("coords"),
        F.current_timestamp().alias("detected_at"),
    )
    sizes, before, replace = [], spark.conf.get(limit), photos.replace_faces

    def measured(images, *args):
        held = images.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
        sizes.extend(r["size"] for r in held.collect())
        return replace(images, *args)

    monkeypatch.setattr(photos, "replace_faces", measured)
    report = photos.redact_files(files, boxes, FewAtATime(), str(tmp_path)).collect()
    assert [(r.status, r.faces) for r in report] == [("ok", 1)] * 60
    assert sum(sizes) > 60 * len(bmp) and max(sizes) < 5_000_000
    assert spark.conf.get(limit) == before


def test_pictures_are_checked_and_written_by_one_python_worker(spark, monkeypatch):
    # The second file is a JPEG that was cut off for this test.
    contents = [b"GIF89a", b"\xff\xd8\xff\xe0\x00\x04ab", b"\xff\xd8\xff\xe0\x00\x04ab\xff\xd9"]
    files = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(contents)], "file_id long, content binary")
    written, write = [], image_source.write_files

    def seen(rows, folder, *args):
        assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()
        written.append(write(rows, folder, *args))
        return written[-1]

    monkeypatch.setattr(image_source, "write_files", seen)
    assert image_source.decode_by_image_source(files) is not None
    assert written == [2]
