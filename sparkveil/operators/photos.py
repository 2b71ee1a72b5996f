"""Photo operators: box selection, routing, audits and the per-image pixel steps.

Box bookkeeping (layouts, clipping, latest detection run, routing) is all Spark
expressions and aggregations.  Pixel steps run in one ``mapInArrow`` pass per job,
with each image's kept boxes attached to its row as an array, so pixels are never
exploded into rows and no step shuffles pixel data more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions import pixels as px
from sparkveil.functions.boxes import box_kept, box_xywh, clip_box
from sparkveil.sources.photos import folder_of, is_earlier_output, is_listed, name_of, output_path

#: Pixel results are handed back to Spark once they reach this size.
OUTPUT_BYTES = 32_000_000

BOX_STRUCT = "struct<box_id:bigint,x:bigint,y:bigint,w:bigint,h:bigint>"


def photo_boxes(boxes: DataFrame, decoded: DataFrame, latest_only: bool) -> DataFrame:
    """Photo boxes with converted (``box``) and clipped (``clipped``) layouts and ``kept``.

    ``decoded`` supplies ``file_id, status, width, height``; a box on a file that does not
    decode is never kept.  ``latest_only`` keeps the rows of each file's latest
    ``detected_at`` (its latest detection run).
    """
    photo = boxes.where(F.col("file_id").isNotNull())
    if latest_only:
        latest = photo.groupBy("file_id").agg(F.max("detected_at").alias("detected_at"))
        photo = photo.join(latest, ["file_id", "detected_at"])
    dims = decoded.select("file_id", (F.col("status") == "ok").alias("decodes"), "width", "height")
    with_dims = photo.join(dims, "file_id", "left").withColumn("box", box_xywh())
    clipped = clip_box(F.col("box"), F.col("width"), F.col("height"))
    return with_dims.withColumn("clipped", clipped).withColumn(
        "kept", F.coalesce(F.col("decodes"), F.lit(False)) & F.coalesce(box_kept(F.col("clipped")), F.lit(False))
    )


def kept_box_arrays(boxes: DataFrame) -> DataFrame:
    """Per file, its kept boxes as an array sorted by ``box_id`` (paste and blur order)."""
    kept = boxes.where("kept").select(
        "file_id",
        F.struct("box_id", F.col("clipped.x").alias("x"), F.col("clipped.y").alias("y"),
                 F.col("clipped.w").alias("w"), F.col("clipped.h").alias("h")).alias("b"),
    )
    return kept.groupBy("file_id").agg(F.array_sort(F.collect_list("b")).alias("boxes"))


def route(decoded: DataFrame, box_arrays: DataFrame) -> DataFrame:
    """``status`` ok / no_face / error and ``faces`` for each decoded file."""
    joined = decoded.join(box_arrays, "file_id", "left")
    faces = F.coalesce(F.array_size("boxes"), F.lit(0)).cast("int")
    status = F.when(F.col("status") != "ok", "error").when(faces == 0, "no_face").otherwise("ok")
    return joined.withColumn("faces", F.when(F.col("status") == "ok", faces).otherwise(F.lit(0))).withColumn(
        "status", status
    )


def listing(files: DataFrame) -> DataFrame:
    """Parent folder, name, extension and whether each profile lists the file."""
    from sparkveil.sources.photos import EXTENSIONS_TRAINING, extension_of

    return files.select(
        "file_id",
        folder_of(F.col("path")).alias("folder"),
        name_of(F.col("path")).alias("name"),
        extension_of(F.col("path")).alias("ext"),
        is_listed(F.col("path")).alias("listed_a"),
        is_listed(F.col("path"), EXTENSIONS_TRAINING).alias("listed_b"),
    )


def inbox_candidates(files: DataFrame) -> DataFrame:
    """Listed files directly in a folder named ``inbox``, earlier outputs excluded."""
    parent = F.substring_index(folder_of(F.col("path")), "/", -1)
    return files.where(is_listed(F.col("path")) & (parent == "inbox") & ~is_earlier_output(F.col("path")))


def byte_duplicates(files: DataFrame) -> DataFrame:
    """Files whose non-empty content is byte-identical to another file's.

    Files are grouped by length and SHA-256 digest of content, so only 40 bytes per file
    are shuffled, never the content itself.
    """
    keyed = files.where(F.length("content") > 0).select(
        "file_id",
        F.sha2(F.col("content"), 256).alias("digest"),
        F.length("content").alias("size"),
        F.array_contains(F.split(folder_of(F.col("path")), "/"), "train").alias("in_train"),
        F.array_contains(F.split(folder_of(F.col("path")), "/"), "val").alias("in_val"),
    )
    groups = (
        keyed.groupBy("digest", "size")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.count(F.lit(1)).alias("copies"),
            (F.max(F.col("in_train").cast("int")) + F.max(F.col("in_val").cast("int")) == 2).alias("cross_split"),
        )
        .where(F.col("copies") > 1)
    )
    return keyed.join(groups, ["digest", "size"]).select("file_id", "first_file_id", "copies", "cross_split")


def earlier_outputs(files: DataFrame) -> DataFrame:
    """Files written by an earlier redaction, with the path and id of their source file."""
    outputs = files.where(is_earlier_output(F.col("path"))).select(
        "file_id",
        "path",
        F.regexp_replace(F.col("path"), r"-deiden(\.[^./]*)?$", "$1").alias("source_path"),
    )
    sources = files.groupBy(F.col("path").alias("source_path")).agg(F.min("file_id").alias("source_file_id"))
    return outputs.join(sources, "source_path", "left").select("file_id", "path", "source_path", "source_file_id")


# ---- pixel steps ---------------------------------------------------------------------------------


def spread(df: DataFrame) -> DataFrame:
    """Give per-image Python work at least one partition per core.

    Large inputs already arrive in many splits and are left alone; a small table of
    heavy rows (a few files of photos) is spread round-robin so every core decodes.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def _column(values: list, t: T.DataType) -> pa.Array:
    if isinstance(t, T.ArrayType) and isinstance(t.elementType, (T.FloatType, T.DoubleType)):
        dtype = np.float32 if isinstance(t.elementType, T.FloatType) else np.float64
        missing = [v is None for v in values]
        arrays = [np.zeros(0, dtype=dtype) if v is None else np.asarray(v, dtype=dtype).reshape(-1) for v in values]
        offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
        np.cumsum([len(a) for a in arrays], out=offsets[1:])
        flat = np.concatenate(arrays) if arrays else np.zeros(0, dtype=dtype)
        mask = pa.array(missing) if any(missing) else None
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat), mask=mask)
    return pa.array(values, type=_arrow_type(t))


def map_images(df: DataFrame, fn: Callable[[dict], list[tuple]], schema: T.StructType) -> DataFrame:
    """Run ``fn`` on each row (as a dict with ``data`` as BGR bytes) inside Arrow batches.

    ``fn`` returns zero or more output tuples in ``schema`` order; float arrays may be
    returned as NumPy arrays and are handed to Arrow without going through Python lists.
    """
    names = [f.name for f in schema.fields]
    types = [f.dataType for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = {n: [] for n in names}, 0
            for i in range(batch.num_rows):
                for result in fn(batch.slice(i, 1).to_pylist()[0]):
                    for n, v in zip(names, result):
                        out[n].append(v)
                        size += v.nbytes if isinstance(v, np.ndarray) else len(v) if isinstance(v, bytes) else 8
                if size > OUTPUT_BYTES:
                    yield pa.RecordBatch.from_arrays([_column(out[n], t) for n, t in zip(names, types)], names=names)
                    out, size = {n: [] for n in names}, 0
            yield pa.RecordBatch.from_arrays([_column(out[n], t) for n, t in zip(names, types)], names=names)

    return df.mapInArrow(run, schema)


def _arrow_type(t: T.DataType) -> pa.DataType:
    simple = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(), T.FloatType: pa.float32(),
        T.StringType: pa.string(), T.BinaryType: pa.binary(), T.BooleanType: pa.bool_(),
    }
    for cls, arrow in simple.items():
        if isinstance(t, cls):
            return arrow
    if isinstance(t, T.ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    raise TypeError(f"unsupported type {t}")


def image_of(row: dict) -> np.ndarray:
    return np.frombuffer(row["data"], dtype=np.uint8).reshape(row["height"], row["width"], 3)


def colour_stats(row: dict) -> list[tuple]:
    img = image_of(row)
    means = img.reshape(-1, 3).mean(axis=0)
    return [(row["file_id"], row["width"], row["height"], px.checksum(img), float(means[0]), float(means[1]), float(means[2]))]


COLOUR_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("checksum", T.LongType()),
    T.StructField("mean_b", T.DoubleType()), T.StructField("mean_g", T.DoubleType()),
    T.StructField("mean_r", T.DoubleType()),
])


def grey_stats(row: dict) -> list[tuple]:
    g = px.grey(image_of(row)).astype(np.float64)
    return [(row["file_id"], float(g.sum()), float(g.mean()), float((g < 64).mean()))]


GREY_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("grey_sum", T.DoubleType()),
    T.StructField("grey_mean", T.DoubleType()), T.StructField("dark_share", T.DoubleType()),
])


def crop_stats(row: dict) -> list[tuple]:
    img = image_of(row)
    out = []
    for b in row["boxes"]:
        crop = img[b["y"] : b["y"] + b["h"], b["x"] : b["x"] + b["w"]]
        out.append((b["box_id"], row["file_id"], b["w"], b["h"], px.checksum(crop), float(crop.mean())))
    return out


CROP_SCHEMA = T.StructType([
    T.StructField("box_id", T.LongType()), T.StructField("file_id", T.LongType()),
    T.StructField("w", T.IntegerType()), T.StructField("h", T.IntegerType()),
    T.StructField("checksum", T.LongType()), T.StructField("mean", T.DoubleType()),
])


def blur_image(img: np.ndarray, boxes: list[dict], kernel: np.ndarray) -> np.ndarray:
    """Blur each box's crop alone, in order; overlapping parts are blurred again."""
    out = img.copy()
    for b in boxes:
        px.blur_box(out, b["x"], b["y"], b["w"], b["h"], kernel)
    return out


def blur_stats(ksize: int = 99, sigma: float = 30.0) -> Callable[[dict], list[tuple]]:
    kernel = px.gaussian_kernel(ksize, sigma)

    def run(row: dict) -> list[tuple]:
        out = blur_image(image_of(row), row["boxes"], kernel)
        return [(row["file_id"], len(row["boxes"]), float(px.checksum(out)))]

    return run


BLUR_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("faces", T.IntegerType()),
    T.StructField("checksum", T.DoubleType()),
])


def paste_faces(img: np.ndarray, boxes: list[dict], patches: Iterable[np.ndarray]) -> np.ndarray:
    """Overwrite each box with its patch (channel-first RGB floats in [-1, 1]), in order.

    Patches become bytes (``floor((v + 1) * 127.5)``), BGR, and are resized to the box
    without antialiasing; a later box wins an overlap.  No more patches are taken than there are boxes.
    """
    out = img.copy()
    for b, patch in zip(boxes, patches):
        bgr = px.from_tensor(patch)[:, :, ::-1]
        out[b["y"] : b["y"] + b["h"], b["x"] : b["x"] + b["w"]] = px.resize(bgr, b["w"], b["h"], antialias=False)
    return out


def coverage_mask(shape: tuple[int, int], boxes: list[dict]) -> np.ndarray:
    mask = np.zeros(shape, dtype=bool)
    for b in boxes:
        mask[b["y"] : b["y"] + b["h"], b["x"] : b["x"] + b["w"]] = True
    return mask


def outside_checksum(img: np.ndarray, mask: np.ndarray) -> int:
    weights = np.arange(1, img.size + 1, dtype=np.int64).reshape(img.shape)
    keep = ~mask[:, :, None]
    return int((img.astype(np.int64) * weights * keep).sum())
