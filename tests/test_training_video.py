"""Training batches and video jobs checked against brute-force NumPy / Python versions."""

import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkveil.functions import pixels as px
from sparkveil.operators.training import epoch_batches
from sparkveil.plans import training, video


def test_epoch_batches_cover_each_image_once(spark):
    # made-up image ids and paths for the test
    images = spark.createDataFrame(
        [(i, "train" if i % 5 else "val", f"photos/g/{'train' if i % 5 else 'val'}/{1000 - i:04d}.png") for i in range(300)],
        "file_id long, split string, path string",
    )
    out = epoch_batches(images, 64, 3, seed=9).collect()
    by = defaultdict(list)
    for r in out:
        by[(r.split, r.epoch)].append(r)
    for (split, epoch), rows in by.items():
        n = len(rows)
        assert sorted(r.position for r in rows) == list(range(n))
        assert len({r.file_id for r in rows}) == n
        sizes = defaultdict(int)
        for r in rows:
            sizes[r.batch_no] += 1
        assert sorted(sizes) == list(range(-(-n // 64)))
        assert all(v == 64 for b, v in sizes.items() if b < max(sizes))
        if split == "val":
            ordered = sorted(rows, key=lambda r: r.position)
            paths = [f"photos/g/val/{1000 - r.file_id:04d}.png" for r in ordered]
            assert paths == sorted(paths)
    orders = {e: [r.file_id for r in sorted(by[("train", e)], key=lambda r: r.position)] for e in range(3)}
    assert orders[0] != orders[1] != orders[2]
    again = epoch_batches(images.repartition(7), 64, 3, seed=9).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def _frames(folder):
    return pq.read_table(os.path.join(folder, "clip_frames.parquet")).to_pylist()


def _readable(rows):
    frames = {}
    for r in rows:
        frames[(r["clip_id"], r["frame_no"])] = r
    out = {}
    for clip in {c for c, _ in frames}:
        k = 0
        while (clip, k) in frames and len(frames[(clip, k)]["data"]) > 0:
            out[(clip, k)] = frames[(clip, k)]
            k += 1
    return out


def test_sequence_clip_frames_brute_force(spark, sf_small):
    expected = {
        key: (len(r["data"]), px.checksum(np.frombuffer(r["data"], dtype=np.uint8)))
        for key, r in _readable(_frames(sf_small)).items()
    }
    got = {(r.clip_id, r.frame_no): (r.bytes, r.checksum) for r in video.sequence_clip_frames(spark, sf_small).collect()}
    assert got == expected


def test_blur_frame_faces_brute_force(spark, sf_small):
    frames = {(r["clip_id"], r["frame_no"]): r for r in _frames(sf_small) if len(r["data"]) > 0}
    boxes = pq.read_table(os.path.join(sf_small, "face_boxes.parquet")).to_pylist()
    clips = {c["clip_id"]: c for c in pq.read_table(os.path.join(sf_small, "clips.parquet")).to_pylist()}
    per_frame = defaultdict(list)
    for b in sorted(boxes, key=lambda b: b["box_id"]):
        if b["clip_id"] is None:
            continue
        top, right, bottom, left = (int(v) for v in b["coords"])
        W, H = clips[b["clip_id"]]["width"], clips[b["clip_id"]]["height"]
        x0, y0 = max(0, left), max(0, top)
        w, h = min(W, right) - x0, min(H, bottom) - y0
        if w > 0 and h > 0:
            per_frame[(b["clip_id"], b["frame_no"])].append((x0, y0, w, h))
    kernel = px.gaussian_kernel()
    expected = {}
    for key, bs in per_frame.items():
        if key not in frames:
            continue
        r = frames[key]
        img = np.frombuffer(r["data"], dtype=np.uint8).reshape(r["height"], r["width"], 3).copy()
        for x, y, w, h in bs:
            px.blur_box(img, x, y, w, h, kernel)
        expected[key] = (len(bs), float(px.checksum(img)))
    got = {(r.clip_id, r.frame_no): (r.boxes, r.checksum) for r in video.blur_frame_faces(spark, sf_small).collect()}
    assert got == expected


def test_training_tensors_shape_and_range(spark, sf_small):
    rows = training.build_gan_training_set(spark, sf_small).collect()
    assert rows
    for r in rows:
        t = np.asarray(r.tensor, dtype=np.float32)
        assert t.shape == (3 * 64 * 64,) and t.min() >= -1.0 and t.max() <= 1.0
        assert r.split in ("train", "val")


def _brute_gaps(faced_frames):
    """gap_frames and longest_gap from a sorted list of faced frame numbers."""
    if not faced_frames:
        return None
    gaps = [b - a - 1 for a, b in zip(faced_frames, faced_frames[1:])]
    return sum(gaps), max(gaps, default=0)


@pytest.mark.parametrize("bucket_frames", [1, 3, 4096])
def test_gap_runs_brute_force(spark, bucket_frames):
    from sparkveil.operators.video import gap_runs

    rng = np.random.default_rng(5)
    rows, faced = [], {}
    for clip in range(6):
        n = int(rng.integers(1, 40))
        density = [0.0, 0.1, 0.5, 0.9, 1.0, 0.3][clip]
        for f in range(n):
            has = bool(rng.random() < density)
            rows.append((clip, f, has))
            if has:
                faced.setdefault(clip, []).append(f)
    flags = spark.createDataFrame(rows, "clip_id long, frame_no long, has_face boolean").repartition(4)
    got = {r["clip_id"]: (r["gap_frames"], r["longest_gap"]) for r in gap_runs(flags, bucket_frames).collect()}
    want = {c: _brute_gaps(sorted(f)) for c, f in faced.items()}
    assert got == want


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_ordered_positions_follow_sort_order(spark, slices):
    from sparkveil.operators.training import ordered_positions

    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        group = "big" if i % 3 else ["a", "b"][i % 2]  # one group holds two thirds of the rows
        rows.append((group, f"p/{int(rng.integers(0, 50)):02d}/x{i}", i))
    df = spark.createDataFrame(rows, "split string, path string, file_id long").repartition(5)
    got = {(r["split"], r["file_id"]): r["position"] for r in ordered_positions(df, ["split"], ["path", "file_id"], slices).collect()}
    want = {}
    for group in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(ordered):
            want[(group, r[2])] = pos
    assert got == want
