"""Uploaded CSV files (one row per file with its whole text) as a table of records.

``upload_records`` fans each file out into one row per physical record with a
``mapInArrow`` step, yielding Arrow batches of bounded size, so a large file never has
to be held as one array; all later steps are ordinary Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions.csv_records import NA_TOKENS, split_records

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        ("upload_id", pa.int64()),
        ("kind", pa.string()),
        ("record_no", pa.int64()),
        ("line_no", pa.int64()),
        ("fields", pa.list_(pa.string())),
    ]
)

_BATCH_ROWS = 8192


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols = {name: [] for name in _ARROW_SCHEMA.names}

    def flush():
        out = pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
        for v in cols.values():
            v.clear()
        return out

    for batch in batches:
        ids = batch.column("upload_id").to_pylist()
        texts = batch.column("content").to_pylist()
        for upload_id, text in zip(ids, texts):
            for kind, record_no, line_no, fields in split_records(text):
                cols["upload_id"].append(upload_id)
                cols["kind"].append(kind)
                cols["record_no"].append(record_no)
                cols["line_no"].append(line_no)
                cols["fields"].append(fields)
                if len(cols["kind"]) >= _BATCH_ROWS:
                    yield flush()
    if cols["kind"]:
        yield flush()


def upload_records(uploads: DataFrame) -> DataFrame:
    """One row per header, data record, blank line (or empty file) of every upload."""
    from sparkveil.operators.photos import spread

    return spread(uploads.select("upload_id", "content")).mapInArrow(_records, RECORD_SCHEMA)


