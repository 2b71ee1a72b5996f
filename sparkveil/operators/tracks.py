"""Follow faces through a clip and fill in the frames where the detector lost them."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkveil.session import ship_package

LEAST_OVERLAP = Fraction(3, 10)
_BOX = "struct<x: long, y: long, w: long, h: long>"


def overlap(a: tuple, b: tuple) -> Fraction:
    """Intersection of two boxes (x, y, w, h) divided by their union."""
    wide = min(a[0] + a[2], b[0] + b[2]) - max(a[0], b[0])
    high = min(a[1] + a[3], b[1] + b[3]) - max(a[1], b[1])
    if wide <= 0 or high <= 0:
        return Fraction(0)
    return Fraction(wide * high, a[2] * a[3] + b[2] * b[3] - wide * high)


class Track:
    """One face's first and latest box, with the frames they were found in."""

    def __init__(self, track_id: int, frame: int, box: tuple):
        self.id, self.first_frame, self.first, self.frame, self.box = track_id, frame, box, frame, box

    def expected(self, frame: int) -> tuple:
        """The latest box moved on at the mean speed of its corner so far, by whole pixels."""
        seen = self.frame - self.first_frame

        def shift(side: int) -> int:
            way = (self.box[side] - self.first[side]) * (frame - self.frame)
            return (abs(way) // seen) * (1 if way >= 0 else -1) if seen else 0

        return self.box[0] + shift(0), self.box[1] + shift(1), self.box[2], self.box[3]


def assign(tracks: dict[int, Track], frame: int, boxes: list[tuple[int, tuple]]) -> dict[int, int]:
    """The track of each box id: the largest overlaps pair off first, and a box without a partner starts a track."""
    pairs = []
    for track in tracks.values():
        expected = track.expected(frame)
        pairs += [(-share, track.id, box_id) for box_id, box in boxes if (share := overlap(expected, box)) >= LEAST_OVERLAP]
    owner: dict[int, int] = {}
    taken = set()
    for _, track_id, box_id in sorted(pairs):
        if track_id not in taken and box_id not in owner:
            owner[box_id] = track_id
            taken.add(track_id)
    for box_id, box in boxes:
        if box_id in owner:
            track = tracks[owner[box_id]]
            track.frame, track.box = frame, box
        else:
            owner[box_id] = box_id
            tracks[box_id] = Track(box_id, frame, box)
    return owner


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    for clip, frames in groupby(rows(), key=lambda r: r["clip_id"]):
        tracks: dict[int, Track] = {}
        for frame in frames:
            boxes = [(b["box_id"], (b["x"], b["y"], b["w"], b["h"])) for b in frame["boxes"]]
            owner = assign(tracks, frame["frame_no"], boxes)
            yield pa.RecordBatch.from_pylist(
                [{"clip_id": clip, "track_id": owner[i], "frame_no": frame["frame_no"], "box": dict(zip("xywh", box))} for i, box in boxes],
                schema=pa.schema([("clip_id", pa.int64()), ("track_id", pa.int64()), ("frame_no", pa.int64()),
                                  ("box", pa.struct([(c, pa.int64()) for c in "xywh"]))]),
            )


def track_faces(faced: DataFrame) -> DataFrame:
    """One row per track and frame, from its first box to its last: ``clip_id, track_id, frame_no, x, y, w, h, found``.

    ``faced`` has ``clip_id, frame_no, boxes`` for the frames with faces (``boxes``: ``box_id, x, y, w, h``).  A
    clip's frames are read in order by one task, which holds one frame at a time and the latest box of each track.
    ``found`` is false for boxes filled in: each edge then lies on the line between its neighbours, rounded outward.
    """
    ship_package(faced.sparkSession)
    ordered = faced.select("clip_id", "frame_no", "boxes").repartition("clip_id").sortWithinPartitions("clip_id", "frame_no")
    found = ordered.mapInArrow(_follow, f"clip_id long, track_id long, frame_no long, box {_BOX}")
    after = F.lead(F.struct("frame_no", "box")).over(Window.partitionBy("clip_id", "track_id").orderBy("frame_no"))
    steps = found.withColumn("after", after).withColumn(
        "at", F.explode(F.sequence(F.col("frame_no"), F.coalesce(F.col("after.frame_no") - 1, F.col("frame_no"))))
    )
    done, whole = F.col("at") - F.col("frame_no"), F.coalesce(F.col("after.frame_no") - F.col("frame_no"), F.lit(1))

    def on_line(edge, up: bool) -> Column:
        """The edge's place on the line at this frame, rounded down or up."""
        start, end = edge(F.col("box")), F.coalesce(edge(F.col("after.box")), edge(F.col("box")))
        way = start * (whole - done) + end * done
        rest = F.pmod(way, whole)
        down = ((way - rest) / whole).cast("long")
        return down + F.when(rest > 0, 1).otherwise(0) if up else down

    left, top = on_line(lambda b: b["x"], False), on_line(lambda b: b["y"], False)
    right, bottom = on_line(lambda b: b["x"] + b["w"], True), on_line(lambda b: b["y"] + b["h"], True)
    return steps.select(
        "clip_id", "track_id", F.col("at").alias("frame_no"), left.cast("int").alias("x"), top.cast("int").alias("y"),
        (right - left).cast("int").alias("w"), (bottom - top).cast("int").alias("h"), (done == 0).alias("found"),
    )
