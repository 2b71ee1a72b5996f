"""Pass each clip's frames on in playing order while they still arrive.

A frame goes out as soon as it and all frames before it are there.  The state of a clip holds the frames that wait
for an earlier one, with their pixels, so it is small while few frames are late; RocksDB keeps it on disk.  Nothing is
dropped from it for being late.  A clip ends before its first empty frame, and its state is emptied then.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkveil.session import job_dir
from sparkveil.streaming.common import run_available, table_stream

RELEASED = "clip_id long, frame_no long, released_at long, arrived_at long, width int, height int, data binary"
#: The next frame's number, the latest arrival so far, and the waiting frames.
STATE = "next long, latest long, frame_no array<long>, arrived_at array<long>, width array<int>, height array<int>, data array<binary>"
_WAITING = ["frame_no", "arrived_at", "width", "height", "data"]


def release_in_order(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a clip's new frames, give those whose turn has come, and keep the others."""
    turn, latest, waiting = 0, -(2**62), {}
    if state.exists:
        turn, latest, *columns = state.get
        waiting = {row[0]: row for row in zip(*columns, strict=True)}
    for pdf in batches:
        for row in pdf[_WAITING].itertuples(index=False, name=None):
            held = waiting.get(row[0])
            if turn is not None and row[0] >= turn and (held is None or row[1] < held[1]):
                waiting[row[0]] = row
    out = []
    while turn is not None and turn in waiting:
        _, arrived, width, height, data = waiting.pop(turn)
        if not len(data):
            turn, waiting = None, {}  # the clip has ended
            break
        latest = max(latest, arrived)
        out.append((key[0], turn, latest, arrived, width, height, data))
        turn += 1
    state.update((turn, latest, *([row[i] for row in waiting.values()] for i in range(len(_WAITING)))))
    yield pd.DataFrame(out, columns=[c.split()[0] for c in RELEASED.split(", ")])


def release_frames(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run over ``stream`` until caught up; return all frames passed on so far.

    They are appended to a Parquet table below ``root``, each once, also across restarts.
    """
    micros = F.unix_micros(F.col("arrived_at").cast("timestamp")).alias("arrived_at")
    frames = stream.select("clip_id", "frame_no", micros, "width", "height", "data")
    released = frames.groupBy("clip_id").applyInPandasWithState(release_in_order, RELEASED, STATE, "append", GroupStateTimeout.NoTimeout)
    out = os.path.join(root, "frames")
    run_available(released.writeStream.format("parquet").option("path", out).outputMode("append"), os.path.join(root, "checkpoint"))
    return spark.read.schema(RELEASED).parquet(out)


def stream_frames_in_order(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Pass the frames table on as a stream: when each frame's turn came, and how long it was held for earlier ones."""
    frames = release_frames(spark, table_stream(spark, data_dir, "clip_frames"), out_root or job_dir(spark, "stream_frames_in_order"))
    return frames.select(
        "clip_id", "frame_no", F.timestamp_micros("released_at").alias("released_at"), ((F.col("released_at") - F.col("arrived_at")) / 1e6).alias("held_s")
    )
