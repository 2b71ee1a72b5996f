"""Images and videos written as files of their own, from inside the tasks that hold their bytes.

Each file is written under a temporary name and then renamed, so a task that is retried or
runs twice leaves one whole file.  A run writes below a version folder of its own and marks it
with ``_SUCCESS`` at the end: readers take the newest marked version, which replaces the earlier ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.functions.avi import HEAD_BYTES, AviLayout
from sparkveil.session import ship_package


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for ``uri`` and the path inside it."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark resolves it to."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Make a version folder visible to readers."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


class _NewFile:
    """A file that appears under its name only when it is complete."""

    def __init__(self, fs: pafs.FileSystem, path: str):
        self.fs, self.path = fs, path
        folder, name = path.rsplit("/", 1)
        fs.create_dir(folder, recursive=True)
        self.part = f"{folder}/.{uuid.uuid4().hex}.part"
        self.stream = fs.open_output_stream(self.part)

    def finish(self) -> None:
        self.stream.close()
        self.fs.move(self.part, self.path)


def file_writer(spark: SparkSession, folder: str) -> Callable[[str, bytes], None]:
    """A function for tasks that writes one file to a path below ``folder``."""
    ship_package(spark)
    root = qualified(spark, folder)

    def save(path: str, content: bytes) -> None:
        fs, inner = open_folder(root)
        new = _NewFile(fs, f"{inner}/{path}")
        new.stream.write(content)
        new.finish()

    return save


def write_files(files: DataFrame, folder: str, wanted: Callable[[bytes], bool] = lambda content: True) -> int:
    """Write ``content`` of every row of ``files`` to its ``path`` below ``folder``, if it is ``wanted``; return how many."""
    save = file_writer(files.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                content = content.as_py()
                if wanted(content):
                    save(path, content)
                    paths.append(path)
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    written = files.select(F.col("path").cast("string").alias("path"), "content").mapInArrow(run, "path string")
    return written.count()


VIDEO_REPORT = (
    "clip_id long, fps_exact double, frames_written long, first_frame long, last_frame long, in_order boolean, "
    "frames_with_faces long, boxes_blurred long, failed_frames long"
)


def write_videos(frames: DataFrame, folder: str) -> DataFrame:
    """Write each clip as ``<clip_id>.avi`` below ``folder``; one report row per clip.

    ``frames`` has ``clip_id, frame_no, width, height, data`` (BGR bytes), ``total`` (the clip's
    number of frames), ``fps_exact``, ``boxes`` (a count) and ``failed``.  The file plays at the truncated
    rate, and ``written.parquet`` beside the videos keeps the exact one.  One task writes a clip, a frame at a time, so a clip of any length fits in memory.
    """
    spark = frames.sparkSession
    ship_package(spark)
    root = qualified(spark, folder)
    names = [c.split()[0] for c in VIDEO_REPORT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, inner = open_folder(root)
        clip, new, layout, report = None, None, None, None

        def finish() -> pa.RecordBatch:
            new.stream.write(layout.end())
            new.finish()
            return pa.RecordBatch.from_pylist([report])

        for batch in batches:
            columns = [batch.column(n) for n in ("clip_id", "frame_no", "width", "height", "total", "fps_exact", "boxes", "failed", "data")]
            for values in zip(*columns):
                clip_id, frame_no, width, height, total, fps, boxes, failed, data = (v.as_py() for v in values)
                if clip_id != clip:
                    if new is not None:
                        yield finish()
                    clip, new = clip_id, _NewFile(fs, f"{inner}/{clip_id}.avi")
                    layout = AviLayout(width, height, total, max(1, int(fps)))
                    new.stream.write(layout.start())
                    report = dict.fromkeys(names, 0) | {"clip_id": clip_id, "fps_exact": fps, "first_frame": frame_no, "in_order": frame_no == 0}
                pixels = np.frombuffer(data, dtype=np.uint8).reshape(height, width, 3)
                for piece in layout.frame(pixels):
                    new.stream.write(piece)
                report["in_order"] = report["in_order"] and frame_no == report["frames_written"]
                report["frames_written"] += 1
                report["last_frame"] = frame_no
                report["frames_with_faces"] += boxes > 0
                report["boxes_blurred"] += boxes
                report["failed_frames"] += failed
        if new is not None:
            yield finish()

    ordered = frames.repartition("clip_id").sortWithinPartitions("clip_id", "frame_no")
    ordered.mapInArrow(run, VIDEO_REPORT).write.parquet(f"{folder}/written.parquet")
    mark_complete(spark, folder)
    return spark.read.parquet(f"{folder}/written.parquet")


def read_videos(spark: SparkSession, folder: str, frames_per_task: int = 250) -> DataFrame:
    """Frames of the videos that :func:`write_videos` wrote below ``folder``, read from the files.

    One row per frame: ``clip_id, frame_no, fps, fps_exact, width, height, data`` (BGR bytes).  Each task seeks to a
    range of frames, so a long clip is read by many tasks.
    """
    ship_package(spark)
    root = qualified(spark, folder)
    clips = spark.read.parquet(f"{folder}/written.parquet").where("frames_written > 0")
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("frames_written") - 1, F.lit(frames_per_task).cast("long")))
    ranges = clips.select("clip_id", "fps_exact", "frames_written", first.alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, inner = open_folder(root)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(f"{inner}/{row['clip_id']}.avi") as file:
                    layout = AviLayout.read(file.read(HEAD_BYTES))
                    for frame in range(row["first"], min(row["first"] + frames_per_task, layout.frames)):
                        file.seek(layout.frame_at(frame))
                        data = layout.pixels(file.read(layout.size)).tobytes()
                        yield pa.RecordBatch.from_pylist([{
                            "clip_id": row["clip_id"], "frame_no": frame, "fps": layout.fps, "fps_exact": row["fps_exact"],
                            "width": layout.width, "height": layout.height, "data": data,
                        }], schema=schema)

    schema = pa.schema([("clip_id", pa.int64()), ("frame_no", pa.int64()), ("fps", pa.int32()), ("fps_exact", pa.float64()),
                        ("width", pa.int32()), ("height", pa.int32()), ("data", pa.binary())])
    spread = ranges.repartition(F.col("clip_id"), F.col("first"))
    return spread.mapInArrow(run, "clip_id long, frame_no long, fps int, fps_exact double, width int, height int, data binary")
