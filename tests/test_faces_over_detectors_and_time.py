"""Boxes of several detectors become one per face, and faces keep their tracks through a clip."""

import random

from pyspark.sql import functions as F
from sparkveil.operators.tracks import track_faces
from sparkveil.plans import video


def plain_fusion(boxes):
    """Sets of linked boxes by trying every pair until nothing changes."""
    sets = [{i} for i in range(len(boxes))]

    def linked(a, b):
        wide = max(0, min(a[0] + a[2], b[0] + b[2]) - max(a[0], b[0]))
        high = max(0, min(a[1] + a[3], b[1] + b[3]) - max(a[1], b[1]))
        return 2 * wide * high >= a[2] * a[3] + b[2] * b[3] - wide * high

    merged = True
    while merged:
        merged = False
        for one in sets:
            for two in sets:
                if one is not two and any(linked(boxes[i][1], boxes[j][1]) for i in one for j in two):
                    one |= two
                    sets.remove(two)
                    merged = True
                    break
            if merged:
                break
    out = []
    for own in sets:
        x, y = min(boxes[i][1][0] for i in own), min(boxes[i][1][1] for i in own)
        right, bottom = max(sum(boxes[i][1][0::2]) for i in own), max(sum(boxes[i][1][1::2]) for i in own)
        out.append((x, y, right - x, bottom - y, len(own), len({boxes[i][0] for i in own})))
    return sorted(out)


def test_crossing_faces_keep_their_tracks(spark):
    """Two faces pass each other; one of them is lost for three frames on the way."""
    frames = []
    for n in range(21):
        boxes = [(100 + n, 10 * n, 0, 40, 40)]
        if n not in (9, 10, 11):
            boxes.append((200 + n, 200 - 10 * n, 25, 40, 40))
        frames.append((7, n, boxes))
    schema = "clip_id long, frame_no long, boxes array<struct<box_id: long, x: long, y: long, w: long, h: long>>"
    rows = track_faces(spark.createDataFrame(frames, schema)).collect()
    paths = {t: sorted((r.frame_no, r.x, r.y, r.w, r.h, r.found) for r in rows if r.track_id == t) for t in (100, 200)}
    assert len(rows) == 42
    assert paths[100] == [(n, 10 * n, 0, 40, 40, True) for n in range(21)]
    assert paths[200] == [(n, 200 - 10 * n, 25, 40, 40, n not in (9, 10, 11)) for n in range(21)]


def test_filled_boxes_are_rounded_outward(spark):
    frames = [(1, 0, [(5, -3, 0, 10, 10)]), (1, 3, [(6, -1, 1, 11, 10)])]
    schema = "clip_id long, frame_no long, boxes array<struct<box_id: long, x: long, y: long, w: long, h: long>>"
    rows = sorted(track_faces(spark.createDataFrame(frames, schema)).collect(), key=lambda r: r.frame_no)
    # left edge -3, -2.33, -1.67, -1; right edge 7, 8, 9, 10; top 0, 0.33, 0.67, 1; bottom 10, 10.33, 10.67, 11
    assert [(r.x, r.y, r.x + r.w, r.y + r.h, r.found) for r in rows] == [(-3, 0, 7, 10, True), (-3, 0, 8, 11, False), (-2, 0, 9, 11, False), (-1, 1, 10, 11, True)]


def test_tracks_cover_every_found_face(spark, sf_tiny, tmp_path):
    tracks = video.blur_tracked_faces(spark, sf_tiny, str(tmp_path))
    assert tracks.groupBy("track_id", "frame_no").count().where("count > 1").count() == 0
    faced = video._found_faces(spark, sf_tiny, latest_only=True).select(F.explode("boxes")).count()
    assert tracks.where("found").count() == faced > 0
