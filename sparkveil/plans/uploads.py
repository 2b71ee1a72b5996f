"""Jobs over uploaded CSV files: parse, rename headers, reject, infer types, ingest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.functions.text import METHOD_KEEP2, METHOD_KEEP3, METHOD_SHA256
from sparkveil.operators.uploads import (
    file_rejects,
    file_shapes,
    csv_lines,
    header_names,
    infer_types,
    latest_per_path,
    mask_cells,
    null_token_counts,
    raw_cells,
    tool_text,
)
from sparkveil.plans.members import TOOL_SALT
from sparkveil.session import job_dir, release_dir
from sparkveil.sources.csv_files import new_version
from sparkveil.sources.media_files import mark_complete
from sparkveil.sources.uploads import upload_records
from sparkveil.tables import read_table

UPLOADS = "upload_files"


def _parsed(spark: SparkSession, data_dir: str):
    uploads = read_table(spark, data_dir, UPLOADS)
    records = upload_records(uploads)
    return uploads, records


def upload_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each upload's header fields become final column names."""
    _, records = _parsed(spark, data_dir)
    return header_names(records)


def upload_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: columns, data rows, short and long rows, blank lines, status."""
    _, records = _parsed(spark, data_dir)
    return file_shapes(records).drop("first_long")


def upload_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads the load must refuse, with the reason and first offending line."""
    uploads, records = _parsed(spark, data_dir)
    return file_rejects(uploads, file_shapes(records))


def _cells(records: DataFrame) -> DataFrame:
    return raw_cells(records, file_shapes(records), header_names(records))


def ingest_cells(uploads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse uploads into ``(cells, rejects, schemas)`` DataFrames."""
    records = upload_records(uploads)
    shapes = file_shapes(records)
    names = header_names(records)
    cells = raw_cells(records, shapes, names)
    return cells, file_rejects(uploads, shapes), infer_types(cells, shapes, names)


def ingest_uploaded_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every upload into cells; quarantine rejects; record inferred schemas.

    Cells are written partitioned by upload, rejects and schemas beside them; the
    returned rows are the written cells.
    """
    uploads = read_table(spark, data_dir, UPLOADS)
    cells, rejects, schemas = ingest_cells(uploads)
    root = job_dir(spark, "ingest_uploads")
    cells = cells.select("upload_id", "row_no", "column_name", "value").checkpoint(eager=True)
    cells.write.partitionBy("upload_id").parquet(os.path.join(root, "cells"))
    rejects.write.parquet(os.path.join(root, "quarantine"))
    schemas.drop("only_booleans").write.parquet(os.path.join(root, "schemas"))
    return cells


#: How each column of an uploaded member file is masked before release.
UPLOAD_POLICY = {
    "name": METHOD_KEEP2, "note": METHOD_KEEP3,
    "phone": METHOD_SHA256, "member_no": METHOD_SHA256, "balance": METHOD_SHA256,
}


def release_uploaded_csvs(spark: SparkSession, data_dir: str, salt: str = TOOL_SALT) -> DataFrame:
    """Release every accepted upload as a masked CSV file; set rejected ones aside with a reason.

    Each run writes a new version below the job's release folder: one folder per upload under
    ``files``, and the rejects beside it.  The masked cells are returned.
    """
    uploads = read_table(spark, data_dir, UPLOADS)
    version = new_version(release_dir(spark, "uploaded_csvs"))
    # The records are parsed once and read back by every step below.
    upload_records(uploads).write.parquet(os.path.join(version, "records"))
    records = spark.read.parquet(os.path.join(version, "records"))
    shapes, names = file_shapes(records), header_names(records)
    cells = raw_cells(records, shapes, names)
    masked = mask_cells(tool_text(cells, infer_types(cells, shapes, names)), UPLOAD_POLICY, salt).checkpoint(eager=True)
    lines = csv_lines(masked, names).repartition("upload_id").sortWithinPartitions("upload_id", "row_no")
    lines.select("upload_id", "line").write.partitionBy("upload_id").text(os.path.join(version, "files"))
    file_rejects(uploads, shapes).write.parquet(os.path.join(version, "quarantine"))
    mark_complete(spark, version)
    return masked.drop("position")


def infer_upload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type and null count per accepted upload and column."""
    return ingest_cells(read_table(spark, data_dir, UPLOADS))[2].drop("only_booleans")


def upload_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which missing-value spellings occur, per final column name."""
    _, records = _parsed(spark, data_dir)
    return null_token_counts(_cells(records))


def latest_upload_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest upload of each path, with the ids it replaces."""
    return latest_per_path(read_table(spark, data_dir, UPLOADS))
