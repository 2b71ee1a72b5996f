"""CSV releases: header, doubled quotes, empty fields for nulls, spaces never trimmed.

Outputs are written into a fresh folder and become visible only through Spark's job
commit (``_SUCCESS``); a rerun writes a new version instead of deleting the old one,
so a reader never sees a half-replaced release.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions.text import float_text, timestamp_text

#: Writer options for a header CSV with doubled quotes, empty nulls and untrimmed spaces.  Every field is
#: quoted, as the writer cannot quote only those that begin or end with a space.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

#: Reader options matching :data:`CSV_WRITE_OPTIONS` (quoted fields may span lines).
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def python_text_columns(df: DataFrame) -> DataFrame:
    """Every column as the text the original desktop tool wrote for it.

    Doubles in shortest round-trip form, booleans ``True``/``False``, timestamps
    ``YYYY-MM-DD HH:MM:SS[.ffffff]``; nulls stay null (written as empty fields).
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = f.dataType
        if isinstance(t, (T.DoubleType, T.FloatType)):
            c = float_text(c.cast("double"))
        elif isinstance(t, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            c = timestamp_text(c)
        else:
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write ``df`` as a CSV folder at ``path`` (which must not exist yet)."""
    df.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path, compression=compression)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder back with every column as text; an empty field reads as null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])


def new_version(root: str) -> str:
    """A fresh version folder below ``root``; versions sort by creation time."""
    return os.path.join(root, f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder below ``root`` (one with ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/v=*/_SUCCESS")
    fs = pattern.getFileSystem(conf)
    found = fs.globStatus(pattern)
    if not found:
        return None
    return max(str(s.getPath().getParent().toString()) for s in found)
