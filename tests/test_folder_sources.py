"""Reading photo and CSV folders from storage, including files Spark's file source passes over."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from sparkveil.functions import pixels as px
from sparkveil.sources.files import scan_photo_folder, scan_uploaded_csvs
from sparkveil.sources.photos import decode_photos


def _folder_with_photos():
    root = tempfile.mkdtemp(prefix="photos-")
    img = np.zeros((5, 7, 3), np.uint8)
    img[1:4, 2:5] = (10, 200, 30)
    png = px.encode_png(img)
    files = {
        "a.png": png,
        "_DSC0001.PNG": png,  # camera-style name starting with an underscore
        ".hidden.png": png,
        "empty.jpg": b"",
        "b.BmP": px.encode_bmp(img),
        "notes.txt": b"not a photo",
        "two.dots.png": b"\x89PNG\r\n\x1a\ntruncated",
    }
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    os.makedirs(os.path.join(root, "sub"))
    with open(os.path.join(root, "sub", "inner.png"), "wb") as fh:
        fh.write(png)
    return root, files


def test_scan_photo_folder_keeps_every_listed_file(spark):
    root, files = _folder_with_photos()
    scanned = scan_photo_folder(spark, root)
    collected = scanned.collect()
    rows = {os.path.basename(r["path"]): r for r in collected}
    assert len(collected) == len(rows)
    assert set(rows) == {"a.png", "_DSC0001.PNG", ".hidden.png", "empty.jpg", "b.BmP", "two.dots.png"}
    for name, r in rows.items():
        assert bytes(r["content"]) == files[name]
        assert r["length"] == len(files[name])
    assert len({r["file_id"] for r in rows.values()}) == len(rows)

    decoded = {r["file_id"]: r for r in decode_photos(scanned).collect()}
    status = {name: decoded[r["file_id"]]["status"] for name, r in rows.items()}
    assert status == {"a.png": "ok", "_DSC0001.PNG": "ok", ".hidden.png": "ok", "b.BmP": "ok",
                      "empty.jpg": "error", "two.dots.png": "error"}
    assert decoded[rows["a.png"]["file_id"]]["data"] == decoded[rows["b.BmP"]["file_id"]]["data"]


def test_scan_uploaded_csvs(spark):
    root = tempfile.mkdtemp(prefix="uploads-")
    texts = {"m.csv": "id,name\r\n1,Kim \"J\"\n", "_first.CSV": "\ufeffa,b\n1,2\n", "skip.tsv": "a\tb\n"}
    for name, text in texts.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    rows = {os.path.basename(r["path"]): r for r in scan_uploaded_csvs(spark, root).collect()}
    assert set(rows) == {"m.csv", "_first.CSV"}
    # Files Spark's source passes over are read all the same.
    assert rows["m.csv"]["content"] == texts["m.csv"]
    assert rows["_first.CSV"]["content"] == texts["_first.CSV"]
    assert rows["m.csv"]["upload_id"] != rows["_first.CSV"]["upload_id"]
    assert all(r["uploaded_at"] is not None for r in rows.values())
