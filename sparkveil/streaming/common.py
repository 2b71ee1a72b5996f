"""Structured Streaming helpers: table folders as file streams, run-until-caught-up triggers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sparkveil.session import ship_package
from sparkveil.tables import table_path


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream over ``path``: a folder new files land in, or one parquet file.

    The schema is taken from the data once, as a file stream needs a fixed schema.
    """
    ship_package(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single file: watch its folder, admitting only that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, table_path(data_dir, name), max_files_per_trigger)


def run_available(writer: DataStreamWriter, checkpoint: str, query_name: str | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
