"""Folders on storage read into the photo and upload tables the jobs take.

Spark's ``binaryFile`` source reads each file's bytes inside the tasks. It silently passes
over files whose names begin with ``_`` or ``.`` (camera names like ``_DSC0001.JPG``) and
over empty files. The folder listing, which the driver holds anyway to plan the scan,
names those files. Their bytes are then read inside a task through Arrow's file systems
(local, S3, GCS or HDFS where Arrow supports them). A file that cannot be read there gets
empty content, and decoding reports it as an error instead of losing it. Folders are read
non-recursively, as the jobs treat each folder as one collection.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.session import ship_package
from sparkveil.sources.photos import EXTENSIONS_ALL

_CSV_EXTENSIONS = (".csv",)


def _glob_for(extensions: tuple[str, ...]) -> str:
    """A case-insensitive glob for the extensions, e.g. ``*.{[pP][nN][gG],[bB][mM][pP]}``."""
    parts = ["".join(f"[{ch.lower()}{ch.upper()}]" if ch.isalpha() else ch for ch in ext.lstrip(".")) for ext in extensions]
    return "*.{" + ",".join(parts) + "}"


def _passed_over(spark: SparkSession, folder: str, extensions: tuple[str, ...]) -> list[tuple]:
    """``(path, modified_ms, length)`` of listed files ``binaryFile`` does not return."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hpath):
        if not status.isFile():
            continue
        name = status.getPath().getName()
        dot = name.rfind(".")
        if dot < 0 or name[dot:].lower() not in extensions:
            continue
        if name.startswith(("_", ".")) or status.getLen() == 0:
            found.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return found


def _read_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.fs as pafs

    local = pafs.LocalFileSystem()
    for batch in batches:
        contents = []
        for path in batch.column("path").to_pylist():
            # A failed read fails the task, so that Spark tries again; it never becomes an empty file.
            if path.startswith("file:"):
                fs, inner = local, "/" + path[len("file:"):].lstrip("/")
            else:
                fs, inner = pafs.FileSystem.from_uri(path)
            with fs.open_input_stream(inner) as fh:
                contents.append(fh.read())
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in batch.schema.names] + [pa.array(contents, pa.binary())],
            names=[*batch.schema.names, "content"],
        )


def scan_folder(spark: SparkSession, folder: str, extensions: tuple[str, ...]) -> DataFrame:
    """``path, modified_at, length, content`` of every file directly in ``folder`` with one of ``extensions``."""
    ship_package(spark)
    extensions = tuple(e.lower() for e in extensions)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _glob_for(extensions))
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )
    extra = _passed_over(spark, folder, extensions)
    if not extra:
        return files
    # The two parts are disjoint by the same rule on both sides (hidden name or empty file),
    # so no join between them is needed.
    name = F.substring_index(F.col("path"), "/", -1)
    files = files.where(~name.startswith("_") & ~name.startswith(".") & (F.col("length") > 0))
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("modified_ms", T.LongType()),
        T.StructField("length", T.LongType()),
    ])
    # One row per passed-over file of one folder listing, already held by the driver.
    listed = spark.createDataFrame(extra, schema).select(
        "path", F.timestamp_millis("modified_ms").alias("modified_at"), "length",
    )
    read_schema = T.StructType(listed.schema.fields + [T.StructField("content", T.BinaryType())])
    return files.unionByName(listed.mapInArrow(_read_bytes, read_schema))


def scan_photo_folder(spark: SparkSession, folder: str, extensions: tuple[str, ...] = EXTENSIONS_ALL) -> DataFrame:
    """A photo folder in the photo table's layout: ``file_id, path, length, modified_at, content``.

    ``file_id`` is a 64-bit hash of the path, stable across runs.
    """
    files = scan_folder(spark, folder, extensions)
    return files.select(F.xxhash64("path").alias("file_id"), "path", "length", "modified_at", "content")


def scan_uploaded_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files of a folder in the upload table's layout: ``upload_id, path, uploaded_at, content``.

    ``content`` is the file's whole text as UTF-8 and ``uploaded_at`` its modification
    time. ``upload_id`` hashes the path and that time, so a re-upload to the same path
    gets a new id and replaces the earlier file in the ingest jobs.
    """
    files = scan_folder(spark, folder, _CSV_EXTENSIONS)
    return files.select(
        F.xxhash64("path", "modified_at").alias("upload_id"), "path", F.col("modified_at").alias("uploaded_at"),
        F.decode("content", "UTF-8").alias("content"),
    )
