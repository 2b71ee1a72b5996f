"""Photo files (path, bytes) decoded into Spark's image layout: BGR bytes, three channels.

Decoding runs once per file inside an Arrow batch; a file that is empty, truncated, not
an image or of an unsupported format gets ``status = 'error'`` and a message instead of
failing the job.  The listing rules (parent folder, extension) are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions.pixels import DecodeError, decode, to_bgr3
from sparkveil.sources.image_source import decode_by_image_source, needs_image_source

#: Extensions the face jobs accept (any case); the generator training profile accepts fewer.
EXTENSIONS_ALL = (".png", ".jpg", ".jpeg", ".bmp", ".gif")
EXTENSIONS_TRAINING = (".png", ".jpg", ".jpeg")
OUTPUT_MARK = "-deiden"
#: Decoded pixels are handed back to Spark once they reach this size.
PIXEL_BYTES = 32_000_000


def folder_of(path: Column) -> Column:
    """Parent folder: the path up to its last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def name_of(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def extension_of(path: Column) -> Column:
    """The name's part from its last dot, lower-cased; empty when the name has no dot."""
    return F.lower(F.regexp_extract(name_of(path), r"(\.[^.]*)$", 1))


def stem_of(path: Column) -> Column:
    """The name without its last extension."""
    return F.regexp_replace(name_of(path), r"\.[^.]*$", "")


def is_listed(path: Column, extensions: tuple[str, ...] = EXTENSIONS_ALL) -> Column:
    return extension_of(path).isin(*extensions)


def is_earlier_output(path: Column) -> Column:
    """True for files an earlier redaction wrote (name before the extension ends ``-deiden``)."""
    return stem_of(path).endswith(OUTPUT_MARK)


def output_path(path: Column, source_root: str = "photos/", target_root: str = "redacted/") -> Column:
    """Where a redacted copy goes: the leading ``photos/`` becomes ``redacted/`` and ``-deiden``
    goes before the name's last extension (dots in folder names do not count)."""
    moved = F.regexp_replace(path, "^" + source_root, target_root)
    return F.regexp_replace(moved, r"(\.[^./]*)$", OUTPUT_MARK + "$1")


DECODED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("data", T.BinaryType()),
    ]
)
_DECODED_ARROW = pa.schema(
    [
        ("file_id", pa.int64()),
        ("status", pa.string()),
        ("format", pa.string()),
        ("width", pa.int32()),
        ("height", pa.int32()),
        ("channels", pa.int32()),
        ("error", pa.string()),
        ("data", pa.binary()),
    ]
)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], with_pixels: bool, carry: list[str], arrow: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def decoded(batch: pa.RecordBatch, out: dict[str, list], start: int) -> pa.RecordBatch:
        columns = [pa.array(out[name], type=_DECODED_ARROW.field(name).type) for name in _DECODED_ARROW.names]
        return pa.RecordBatch.from_arrays(columns + [batch.column(c).slice(start, len(columns[0])) for c in carry], schema=arrow)

    for batch in batches:
        out, start, size = {name: [] for name in _DECODED_ARROW.names}, 0, 0
        for i, (file_id, content) in enumerate(zip(batch.column("file_id"), batch.column("content"))):
            file_id, content = file_id.as_py(), content.as_py()
            try:
                fmt, px, channels = decode(content or b"")
                bgr = to_bgr3(fmt, px)
                row = (file_id, "ok", fmt, bgr.shape[1], bgr.shape[0], channels, None, bgr.tobytes() if with_pixels else None)
            except DecodeError as err:
                row = (file_id, "error", None, None, None, None, str(err), None)
            except Exception as err:  # any other failure of one file is reported, not raised
                row = (file_id, "error", None, None, None, None, f"{type(err).__name__}: {err}", None)
            for name, value in zip(_DECODED_ARROW.names, row):
                out[name].append(value)
            size += len(row[-1] or b"")
            if size > PIXEL_BYTES:
                yield decoded(batch, out, start)
                out, start, size = {name: [] for name in _DECODED_ARROW.names}, i + 1, 0
        yield decoded(batch, out, start)


def decode_photos(files: DataFrame, with_pixels: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode ``(file_id, content)`` rows: status, format, size, stored channels, BGR bytes.

    JPEG, GIF and interlaced PNG files are decoded on the JVM, where there are any.
    ``with_pixels=False`` validates and measures files without shipping their pixels back.
    ``carry`` names string or long columns passed through beside the result, so callers
    never join decoded pixels back to their listing.
    """
    carry = list(carry)
    kinds = {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32()}
    extra_arrow = []
    for c in carry:
        t = files.schema[c].dataType
        arrow_type = next((a for cls, a in kinds.items() if isinstance(t, cls)), None)
        if arrow_type is None:
            raise TypeError(f"cannot carry column {c!r} of type {t.simpleString()}")
        extra_arrow.append(pa.field(c, arrow_type))
    arrow = pa.schema(list(_DECODED_ARROW) + extra_arrow)
    schema = T.StructType(DECODED_SCHEMA.fields + [files.schema[c] for c in carry])

    def run(batches):
        return _decode_batches(batches, with_pixels, carry, arrow)

    from sparkveil.operators.photos import map_images, spread

    files = files.select("file_id", "content", *carry)
    routed = needs_image_source(F.col("content"))
    decoded = decode_by_image_source(files.where(routed).select("file_id", "content"))
    if decoded is None:
        return spread(files).mapInArrow(run, schema)

    def to_bgr(row: dict) -> list[tuple]:
        stored = np.frombuffer(row["data"], dtype=np.uint8).reshape(row["height"], row["width"], row["channels"])
        bgr = np.repeat(stored, 3, axis=2) if row["channels"] == 1 else stored[:, :, :3]
        return [(row["file_id"], row["width"], row["height"], row["channels"], bgr.tobytes() if with_pixels else None)]

    names = ("file_id", "width", "height", "channels", "data")
    pixels = map_images(decoded, to_bgr, T.StructType([DECODED_SCHEMA[n] for n in names]))
    head = F.hex(F.substring("content", 1, 2))
    kind = F.when(head == "FFD8", "jpeg").when(head == "4749", "gif").otherwise("png")
    listed = files.where(routed).select("file_id", kind.alias("format"), *carry)
    ok = F.col("width").isNotNull()
    others = listed.join(pixels, "file_id", "left").withColumns({
        "status": F.when(ok, "ok").otherwise("error"),
        "error": F.when(~ok, F.concat(F.lit("incomplete or damaged "), "format")),
        "format": F.when(ok, F.col("format")),
    })
    return spread(files.where(~routed)).mapInArrow(run, schema).unionByName(others)
