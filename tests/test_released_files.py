"""Released files hold what they should: videos, images, masked CSV files and camera pictures."""

import csv
import glob
import io
import os
import struct
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkveil.functions.avi import AviLayout
from sparkveil.functions.pixels import decode, to_bgr3
from sparkveil.plans import photos, uploads, video
from sparkveil.session import release_dir
from sparkveil.sources.csv_files import latest_version
from sparkveil.sources.photos import decode_photos
from sparkveil.tables import read_table


def read_avi(data: bytes) -> tuple[int, list[np.ndarray]]:
    """Frame rate and frames of a video, found through its indexes."""
    assert data[:4] == b"RIFF" and data[8:12] == b"AVI "
    strh, strf, indx = data.index(b"strh") + 8, data.index(b"strf") + 8, data.index(b"indx") + 8
    scale, rate = struct.unpack_from("<II", data, strh + 20)
    width, height = struct.unpack_from("<ii", data, strf + 4)
    stride, frames = (width * 3 + 3) // 4 * 4, []
    for part in range(struct.unpack_from("<I", data, indx + 4)[0]):
        at, size, _ = struct.unpack_from("<QII", data, indx + 24 + 16 * part)
        assert data[at : at + 4] == b"ix00" and size == 8 + struct.unpack_from("<I", data, at + 4)[0]
        count, base = struct.unpack_from("<I", data, at + 12)[0], struct.unpack_from("<Q", data, at + 20)[0]
        for i in range(count):
            offset, length = struct.unpack_from("<II", data, at + 32 + 8 * i)
            assert data[base + offset - 8 : base + offset - 4] == b"00db"
            rows = np.frombuffer(data, np.uint8, length, base + offset).reshape(height, stride)
            frames.append(rows[::-1, : width * 3].reshape(height, width, 3))
    return rate // scale, frames


def riff_sizes_fit(data: bytes) -> bool:
    at = 0
    while at < len(data):
        assert data[at : at + 4] == b"RIFF"
        at += 8 + struct.unpack_from("<I", data, at + 4)[0]
    return at == len(data)


def local(path: str) -> str:
    return "/" + path.removeprefix("file:").lstrip("/")


@pytest.mark.parametrize("count,part_bytes", [(1, 10**9), (7, 10**9), (7, 500), (6, 500)])
def test_avi_reads_back(count, part_bytes):
    frames = np.random.default_rng(1).integers(0, 256, (count, 5, 7, 3), dtype=np.uint8)
    layout = AviLayout(7, 5, count, 29, part_bytes)
    data = layout.start() + b"".join(b for f in frames for b in layout.frame(f)) + layout.end()
    rate, read = read_avi(data)
    assert rate == 29 and np.array_equal(frames, read) and riff_sizes_fit(data)


def test_second_video_release_replaces_the_first(spark, sf_small, tmp_path):
    out = str(tmp_path / "videos")
    report = {r.clip_id: r for r in video.write_clip_videos(spark, sf_small, out).collect()}
    first = latest_version(spark, out)
    video.write_clip_videos(spark, sf_small, out)
    folder = latest_version(spark, out)
    assert folder != first
    rows = read_table(spark, sf_small, "clip_frames").collect()
    stored = {(r.clip_id, r.frame_no): bytes(r.data) for r in rows}
    for clip_id, row in report.items():
        with open(f"{local(folder)}/{clip_id}.avi", "rb") as fh:
            rate, frames = read_avi(fh.read())
        assert rate == row.fps and len(frames) == row.frames_written
        assert all(f.tobytes() == stored[clip_id, i] for i, f in enumerate(frames))
        assert not stored.get((clip_id, len(frames)))


class Black:
    def __call__(self, latents):
        return np.full((len(latents), 3, 64, 64), -1.0, dtype=np.float32)


def test_redacted_photos_are_image_files(spark, sf_small, tmp_path):
    out = str(tmp_path / "photos")
    ok = [r for r in photos.redact_photo_folder(spark, sf_small, Black(), out_dir=out).collect() if r.status == "ok"]
    folder = local(latest_version(spark, out))
    contents = {r.file_id: bytes(r.content) for r in read_table(spark, sf_small, "photo_files").collect()}
    images = [p for p in glob.glob(f"{folder}/redacted/**", recursive=True) if os.path.isfile(p)]
    assert ok and len(images) == len({r.output_path for r in ok})
    for row in ok:
        with open(f"{folder}/{row.output_path}", "rb") as fh:
            fmt, after, _ = decode(fh.read())
        source_fmt, before, _ = decode(contents[row.file_id])
        changed = (to_bgr3(fmt, after) != to_bgr3(source_fmt, before)).any(axis=2)
        assert fmt == source_fmt and (to_bgr3(fmt, after)[changed] == 0).all()


def encoded(spark, bgr: np.ndarray, kind: str) -> bytes:
    """``bgr`` as a file written by the JVM's image writer."""
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(bgr.shape[1], bgr.shape[0], 1)
    for y, x in np.ndindex(bgr.shape[:2]):
        b, g, r = (int(v) for v in bgr[y, x])
        image.setRGB(x, y, r << 16 | g << 8 | b)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(image, kind, out)
    return bytes(out.toByteArray())


def test_jpeg_and_gif_decode_and_damaged_ones_are_reported(spark):
    bgr = np.zeros((16, 24, 3), dtype=np.uint8)
    bgr[:, 8:16] = (255, 0, 0)
    bgr[:, 16:] = (0, 0, 255)
    jpeg, gif, png = (encoded(spark, bgr, k) for k in ("jpg", "gif", "png"))
    files = [(1, jpeg), (2, gif), (3, png), (4, jpeg[:30]), (5, jpeg[:-40]), (6, gif[:8]), (7, b""), (8, b"no image")]
    df = spark.createDataFrame(files, "file_id long, content binary")
    got = {r.file_id: r for r in decode_photos(df).collect()}
    assert [got[i].format for i in (1, 2, 3)] == ["jpeg", "gif", "png"]
    assert [got[i].status for i in range(1, 9)] == ["ok"] * 3 + ["error"] * 5
    assert all(got[i].error and got[i].width is None for i in range(4, 9))
    for i, bound in ((1, 12), (2, 0), (3, 0)):
        pixels = np.frombuffer(got[i].data, np.uint8).reshape(16, 24, 3).astype(int)
        assert np.abs(pixels - bgr)[:, [3, 4, 11, 12, 20]].max() <= bound


def camera_block(order: str, orientation: int, artist: bytes) -> bytes:
    """A JPEG's start with camera data, made up for the test."""
    entries = [(0x0112, 3, 1, struct.pack(order + "HH", orientation, 0)), (0x013B, 2, len(artist), struct.pack(order + "I", 100)),
               (0x8825, 4, 1, struct.pack(order + "I", 60))]
    main = struct.pack(order + "H", 3) + b"".join(struct.pack(order + "HHI4s", *e) for e in entries)
    gps = struct.pack(order + "H", 2) + b"".join(struct.pack(order + "HHI4s", t, 5, 3, bytes(4)) for t in (2, 4))
    body = (b"II*\0" if order == "<" else b"MM\0*") + struct.pack(order + "I", 8) + main
    body = body.ljust(60, b"\0") + gps
    body = b"Exif\0\0" + body.ljust(100, b"\0") + artist
    return b"\xff\xd8\xff\xe1" + struct.pack(">H", len(body) + 2) + body + b"\xff\xda"


def test_uploads_are_released_masked(spark, tmp_path):
    # Made-up uploads: repeated and padded headers, nulls, booleans with a gap, and a row that is too long.
    texts = {
        1: 'name, Phone ,phone,visits,member,rate\n"Ann, B",007,1.50,007,TRUE,1e-5\nBo,8,,9,,2\n',
        2: "a,b\n1,2,3\n",
    }
    rows = [(i, f"u/{i}.csv", text) for i, text in texts.items()]
    table = spark.createDataFrame(rows, "upload_id long, path string, content string").withColumn(
        "uploaded_at", F.lit("2024-01-01").cast("timestamp_ntz")
    )
    table.write.parquet(str(tmp_path / "upload_files.parquet"))
    got = {(r.row_no, r.column_name): r.value for r in uploads.release_uploaded_csvs(spark, str(tmp_path)).collect()}

    def token(text: str) -> str:
        return sha256(b"password" + text.encode()).hexdigest()

    assert got == {
        (1, "name"): "An**", (1, " Phone "): token("7"), (1, "phone"): token("1.5"), (1, "visits"): "7",
        (1, "member"): "True", (1, "rate"): "1e-05", (2, "name"): "Bo**", (2, " Phone "): token("8"),
        (2, "phone"): token("nan"), (2, "visits"): "9", (2, "member"): None, (2, "rate"): "2.0",
    }
    from sparkveil.session import release_dir

    version = local(latest_version(spark, release_dir(spark, "uploaded_csvs")))
    parts = glob.glob(f"{version}/files/upload_id=1/*.txt")
    with open(parts[0], encoding="utf-8") as fh:
        lines = list(csv.reader(io.StringIO(fh.read())))
    names = ["name", " Phone ", "phone", "visits", "member", "rate"]
    assert len(parts) == 1 and lines == [names] + [[got[i, n] or "" for n in names] for i in (1, 2)]
    assert spark.read.parquet(f"{version}/quarantine").select("upload_id", "reason").collect() == [(2, "overlong_row")]


def test_jpegs_with_data_behind_them_decode(spark):
    """Phones append clips to photos; a preview inside a broken photo must not make it whole.  All made up."""
    rng = np.random.default_rng(3)
    jpeg = encoded(spark, rng.integers(0, 255, (40, 50, 3), dtype=np.uint8), "jpg")
    preview = b"\xff\xe1" + (2 + len(jpeg)).to_bytes(2, "big") + jpeg
    with_preview = jpeg[:2] + preview + jpeg[2:]
    files = [(1, jpeg), (2, jpeg + rng.bytes(20_000)), (3, with_preview), (4, with_preview[:-40]), (5, jpeg[:-40] + bytes(9000))]
    got = {r.file_id: r.status for r in decode_photos(spark.createDataFrame(files, "file_id long, content binary"), with_pixels=False).collect()}
    assert [got[i] == "ok" for i in range(1, 6)] == [True, True, True, False, False]


def test_released_videos_read_back(spark, sf_tiny, tmp_path):
    report = {r.clip_id: r for r in video.blur_clip_faces(spark, sf_tiny, str(tmp_path)).collect()}
    folder = latest_version(spark, str(tmp_path))
    rows = video.check_released_videos(spark, sf_tiny, folder).collect()
    clips = {r.clip_id: r for r in spark.read.parquet(f"{sf_tiny}/clips.parquet").collect()}
    for clip_id, clip in clips.items():
        own = sorted((r for r in rows if r.clip_id == clip_id), key=lambda r: r.frame_no)
        assert [r.frame_no for r in own] == list(range(report[clip_id].frames_written))
        assert all((r.fps, r.fps_exact) == (int(clip.fps_exact), clip.fps_exact) for r in own)
        assert sum(r.boxes for r in own) == report[clip_id].boxes_blurred
    assert all(not r.changed_outside for r in rows) and any(r.changed_inside for r in rows)
    assert all((r.changed_inside is None) == (r.boxes == 0) for r in rows)


def test_repeated_header_names_keep_their_fields(spark, tmp_path):
    upload = (1, "x.csv", "a,a,a.1\n1,2,3\n")
    data = tmp_path / "upload_files.parquet"
    spark.createDataFrame([upload], "upload_id long, path string, content string").write.parquet(str(data))
    uploads.release_uploaded_csvs(spark, str(tmp_path)).collect()
    version = latest_version(spark, release_dir(spark, "uploaded_csvs"))
    lines = [r.value for r in spark.read.text(f"{version}/files/upload_id=1").collect()]
    assert lines == ['"a","a.1","a.1"', '"1","2","3"']
