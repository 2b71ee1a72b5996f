"""Pixel helpers: decoding checked against Spark's own image reader, and known vectors."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkveil.functions import pixels as px


def test_decoder_agrees_with_spark_image_source(spark, sf_small):
    files = pq.read_table(os.path.join(sf_small, "photo_files.parquet")).to_pylist()
    folder = tempfile.mkdtemp(prefix="photos-")
    mine = {}
    for f in files:
        data = bytes(f["content"])
        if px.sniff_format(data) not in ("png", "bmp"):
            continue
        ext = ".png" if data.startswith(px.PNG_SIGNATURE) else ".bmp"
        with open(os.path.join(folder, f"{f['file_id']}{ext}"), "wb") as out:
            out.write(data)
        try:
            fmt, pixels, channels = px.decode(data)
            mine[f["file_id"]] = (fmt, pixels, channels)
        except px.DecodeError:
            mine[f["file_id"]] = None
    images = spark.read.format("image").option("dropInvalid", "false").load(folder).select("image.*").collect()
    checked = 0
    for img in images:
        file_id = int(os.path.basename(img.origin).split(".")[0])
        ours = mine[file_id]
        if img.height == -1:
            assert ours is None, file_id
            continue
        assert ours is not None, file_id
        fmt, pixels, channels = ours
        theirs = np.frombuffer(img.data, dtype=np.uint8).reshape(img.height, img.width, img.nChannels)
        if fmt == "png" and channels >= 3:
            expected = np.dstack([pixels[:, :, 2::-1], pixels[:, :, 3:]])
        else:
            expected = pixels
        assert theirs.shape == expected.shape, file_id
        assert np.array_equal(theirs, expected), file_id
        checked += 1
    assert checked > 50


def test_encoders_round_trip():
    rng = np.random.default_rng(7)
    img = rng.integers(0, 256, size=(13, 17, 3), dtype=np.uint8)
    for fmt in ("png", "bmp"):
        got_fmt, pixels, _ = px.decode(px.encode(fmt, img))
        assert got_fmt == fmt
        assert np.array_equal(px.to_bgr3(got_fmt, pixels), img)


def test_decode_reports_bad_files():
    good = px.encode_png(np.zeros((4, 5, 3), dtype=np.uint8))
    for bad in (b"", good[:-20], b"said 01000000000", b"GIF89a" + bytes(10), b"\x00\x01\x02"):
        with pytest.raises(px.DecodeError):
            px.decode(bad)


def test_checksum_sees_swapped_axes_and_channels():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(6, 6, 3), dtype=np.uint8)
    base = px.checksum(img)
    assert px.checksum(img.transpose(1, 0, 2).copy()) != base
    assert px.checksum(img[:, :, ::-1].copy()) != base


def test_kernel_blur_resize_and_tensor_vectors():
    k = px.gaussian_kernel(99, 30.0)
    assert abs(k[49] - 0.01475805) < 1e-7 and abs(k[0] - 0.00388802) < 1e-7
    row = np.dstack([np.array([[0, 0, 255, 255]], dtype=np.uint8)] * 3)
    px.blur_box(row, 0, 0, 4, 1, k)
    assert row[0, :, 0].tolist() == [126, 127, 128, 129]
    wide = px.resize(np.dstack([np.array([[0, 100]], dtype=np.uint8)] * 3), 4, 1, antialias=False)
    assert wide[0, :, 0].tolist() == [0, 25, 75, 100]
    t = px.to_tensor(np.array([[[0, 127, 128], [255, 0, 0]]], dtype=np.uint8))
    assert np.allclose(t[:, 0, 0], [-1.0, -0.00392157, 0.00392157], atol=1e-6)
    back = px.from_tensor(np.array([-1.0, 0.0, 0.5], dtype=np.float32).reshape(3, 1, 1))
    assert back.reshape(-1).tolist() == [0, 127, 191]


def test_blur_changes_only_the_box_and_keeps_flat_regions():
    rng = np.random.default_rng(11)
    img = rng.integers(0, 256, size=(20, 30, 3), dtype=np.uint8)
    out = img.copy()
    px.blur_box(out, 5, 4, 7, 6, px.gaussian_kernel())
    mask = np.zeros(img.shape[:2], dtype=bool)
    mask[4:10, 5:12] = True
    assert np.array_equal(out[~mask], img[~mask])
    flat = np.full((8, 8, 3), 77, dtype=np.uint8)
    px.blur_box(flat, 1, 1, 5, 5, px.gaussian_kernel())
    assert (flat == 77).all()


def test_antialiased_resize_of_constant_image_is_constant():
    img = np.full((37, 53, 3), 200, dtype=np.uint8)
    assert (px.resize(img, 64, 64, antialias=True) == 200).all()
