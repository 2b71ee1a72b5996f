"""Checks before a release, against plain Python: people singled out, missed faces, detector and generator choice."""

from collections import defaultdict

import numpy as np
import onnxruntime
import pytest
from sparkveil.operators.video import fill_gaps
from sparkveil.plans import members
from sparkveil.tables import read_table


def test_singled_out_people(spark, sf_small):
    released = members.anonymize_member_roster(spark, sf_small).collect()
    groups = defaultdict(list)
    for r in released:
        groups[r.name, r.age, r.joined].append(r.member_no)
    expected = {r.record_id: (len(set(g)), len(g), len(set(g)) == 1) for r in released for g in [groups[r.name, r.age, r.joined]]}
    got = {r.record_id: tuple(r)[1:] for r in members.roster_singling_out_risk(spark, sf_small).collect()}
    assert got == expected


@pytest.mark.parametrize("bucket_frames", [1, 3, 4096])
def test_gaps_get_the_boxes_of_both_neighbours(spark, bucket_frames):
    def box(i, x, y, w, h):
        return {"box_id": i, "x": x, "y": y, "w": w, "h": h}

    faced = {2: [box(1, 0, 0, 4, 4)], 3: [box(2, 2, 2, 4, 4)], 6: [box(3, 3, 2, 4, 4), box(4, 3, 2, 4, 4)], 20: [box(5, 9, 9, 1, 1)]}
    schema = "clip_id long, frame_no long, boxes array<struct<box_id:long,x:long,y:long,w:long,h:long>>"
    df = spark.createDataFrame([(1, n, b) for n, b in faced.items()] + [(2, 5, faced[2])], schema)
    expected = set()
    for n in range(2, 20):
        if n not in faced:
            before, after = max(f for f in faced if f < n), min(f for f in faced if f > n)
            mask = np.zeros((12, 12), bool)
            for b in faced[before] + faced[after]:
                mask[b["y"] : b["y"] + b["h"], b["x"] : b["x"] + b["w"]] = True
            expected.add((1, n, before, after, len(faced[before] + faced[after]), int(mask.sum())))
    got = [(r.clip_id, r.frame_no, r.before_frame, r.after_frame, len(r.boxes), r.covered) for r in fill_gaps(df, bucket_frames).collect()]
    assert len(got) == len(expected) and set(got) == expected
