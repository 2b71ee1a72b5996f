"""Jobs over photo folders and face detections: listing, decoding, routing, audits, redaction."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions import pixels as px
from sparkveil.functions.boxes import box_kept, box_xywh, clip_box
from sparkveil.operators import photos as ops
from sparkveil.operators.inference import LATENT_SIZE, generate_patches, latent_vector
from sparkveil.session import release_dir, small_batches
from sparkveil.sources.csv_files import new_version
from sparkveil.sources.image_source import needs_image_source
from sparkveil.sources.media_files import file_writer, mark_complete
from sparkveil.sources.photos import decode_photos, folder_of, is_earlier_output, is_listed, output_path
from sparkveil.tables import read_table

PHOTOS, BOXES, CLIPS = "photo_files", "face_boxes", "clips"
DEFAULT_SEED = 42
#: Faces that go through the generator at a time.
CALL_FACES = 64


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PHOTOS)


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BOXES)


def list_photo_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folder, name, extension and profile listing of every photo file."""
    return ops.listing(_files(spark, data_dir))


def decode_photo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, format, size and stored channels of every listed photo; bad files reported."""
    files = _files(spark, data_dir).where(is_listed(F.col("path")))
    return decode_photos(files, with_pixels=False).drop("data")


def _decoded_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _files(spark, data_dir).where(is_listed(F.col("path")))
    return decode_photos(files).where(F.col("status") == "ok")


def photo_color_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-channel BGR fingerprint and channel means of every decodable listed photo."""
    return ops.map_images(_decoded_listed(spark, data_dir), ops.colour_stats, ops.COLOUR_SCHEMA)


def grey_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grey-level sum, mean and dark share of every decodable listed photo."""
    return ops.map_images(_decoded_listed(spark, data_dir), ops.grey_stats, ops.GREY_SCHEMA)


def duplicate_photo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-identical photo files, their group's first id and size, and split leakage."""
    return ops.byte_duplicates(_files(spark, data_dir))


def rerun_output_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier redaction outputs sitting in input folders, with their source file."""
    return ops.earlier_outputs(_files(spark, data_dir))


def name_redacted_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output path of every listed photo that is not itself an earlier output."""
    files = _files(spark, data_dir).where(is_listed(F.col("path")) & ~is_earlier_output(F.col("path")))
    return files.select("file_id", output_path(F.col("path")).alias("output_path"))


def _dims_of_boxed(spark: SparkSession, data_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Decode status and size of the photos that have detections (no pixels)."""
    files = _files(spark, data_dir) if files is None else files
    boxed = _boxes(spark, data_dir).where(F.col("file_id").isNotNull()).select("file_id").distinct()
    return decode_photos(files.join(boxed, "file_id", "left_semi"), with_pixels=False)


def normalize_face_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detection as x, y, w, h clipped to its photo or clip frame, with ``kept``."""
    boxes = _boxes(spark, data_dir)
    photo_dims = _dims_of_boxed(spark, data_dir).select(
        "file_id", (F.col("status") == "ok").alias("_decodes"), F.col("width").alias("_pw"), F.col("height").alias("_ph")
    )
    clip_dims = read_table(spark, data_dir, CLIPS).select(
        "clip_id", F.col("width").alias("_cw"), F.col("height").alias("_ch")
    )
    joined = boxes.join(photo_dims, "file_id", "left").join(clip_dims, "clip_id", "left")
    is_photo = F.col("file_id").isNotNull()
    width = F.when(is_photo, F.col("_pw")).otherwise(F.col("_cw"))
    height = F.when(is_photo, F.col("_ph")).otherwise(F.col("_ch"))
    usable = F.when(is_photo, F.coalesce("_decodes", F.lit(False))).otherwise(F.col("_cw").isNotNull())
    clipped = clip_box(box_xywh(), width, height)
    out = joined.withColumn("_c", clipped).withColumn("kept", usable & F.coalesce(box_kept(F.col("_c")), F.lit(False)))
    parts = [F.when(F.col("kept"), F.col(f"_c.{n}")).cast("int").alias(n) for n in ("x", "y", "w", "h")]
    return out.select("box_id", "file_id", "clip_id", "frame_no", *parts, "kept")


def _routed(spark: SparkSession, data_dir: str, files: DataFrame, with_pixels: bool = False) -> DataFrame:
    """Decode ``files`` and attach the kept boxes of each file's latest detection run."""
    decoded = decode_photos(files, with_pixels=with_pixels)
    boxes = ops.photo_boxes(_boxes(spark, data_dir), decoded.select("file_id", "status", "width", "height"), True)
    return ops.route(decoded, ops.kept_box_arrays(boxes))


def gate_redaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every listed photo to ok (readable with a face), no_face or error."""
    files = _files(spark, data_dir).where(is_listed(F.col("path")))
    return _routed(spark, data_dir, files).select("file_id", "status", "faces")


def redaction_status_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redaction outcomes and face counts per inbox folder."""
    files = ops.inbox_candidates(_files(spark, data_dir))
    routed = _routed(spark, data_dir, files).join(files.select("file_id", folder_of(F.col("path")).alias("folder")), "file_id")
    return routed.groupBy("folder", "status").agg(F.count(F.lit(1)).alias("files"), F.sum("faces").cast("long").alias("faces"))


def photo_face_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per photo with detections: runs, latest run's detector, raw, kept, dropped and clipped boxes."""
    boxes = _boxes(spark, data_dir).where(F.col("file_id").isNotNull())
    runs = boxes.groupBy("file_id").agg(F.count_distinct("detected_at").cast("int").alias("runs"))
    dims = _dims_of_boxed(spark, data_dir).select("file_id", "status", "width", "height")
    latest = ops.photo_boxes(boxes, dims, latest_only=True)
    resized = F.col("kept") & ((F.col("clipped.w") != F.col("box.w")) | (F.col("clipped.h") != F.col("box.h")))
    per_file = latest.groupBy("file_id").agg(
        F.max("detector").alias("detector"),
        F.count(F.lit(1)).cast("int").alias("raw_boxes"),
        F.count_if("kept").cast("int").alias("kept_boxes"),
        F.count_if(resized).cast("int").alias("clipped_boxes"),
        F.coalesce(F.max("decodes"), F.lit(False)).alias("decodes"),
    )
    return per_file.join(runs, "file_id").select(
        "file_id", "runs", "detector", "raw_boxes", "kept_boxes",
        (F.col("raw_boxes") - F.col("kept_boxes")).alias("dropped_boxes"), "clipped_boxes", "decodes",
    )


def _with_pixels_and_boxes(spark: SparkSession, data_dir: str, files: DataFrame, latest_only: bool) -> DataFrame:
    decoded = decode_photos(files).where(F.col("status") == "ok")
    boxes = ops.photo_boxes(_boxes(spark, data_dir), decoded.select("file_id", "status", "width", "height"), latest_only)
    return decoded.join(ops.kept_box_arrays(boxes), "file_id")


def crop_face_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each kept face box's pixel block (every detection run)."""
    boxed = _boxes(spark, data_dir).where(F.col("file_id").isNotNull()).select("file_id").distinct()
    files = _files(spark, data_dir).join(boxed, "file_id", "left_semi")
    return ops.map_images(_with_pixels_and_boxes(spark, data_dir, files, False), ops.crop_stats, ops.CROP_SCHEMA)


def face_latents(boxes: DataFrame, seed: int) -> DataFrame:
    """Number each file's kept boxes from 0 by ``box_id`` and draw each one's latent vector."""
    numbered = boxes.where("kept").withColumn(
        "face_no", (F.row_number().over(Window.partitionBy("file_id").orderBy("box_id")) - 1).cast("int")
    )
    return numbered.withColumn("latent", latent_vector(seed, [F.col("file_id"), F.col("face_no")]))


def draw_face_latents(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The seeded 100-value noise vector of each kept face box (latest run per photo)."""
    dims = _dims_of_boxed(spark, data_dir).select("file_id", "status", "width", "height")
    boxes = ops.photo_boxes(_boxes(spark, data_dir), dims, latest_only=True)
    return face_latents(boxes, seed).select("file_id", "face_no", "latent")


def generate_face_patches(
    spark: SparkSession, data_dir: str, generator: Callable[[np.ndarray], np.ndarray], seed: int = DEFAULT_SEED
) -> DataFrame:
    """The 64 x 64 face patch the generator makes from each kept face box's latent vector.

    Rows are ``file_id, face_no`` with the patch as channel-last RGB bytes, its
    fingerprint and the generator's raw value range; the latents are those of
    :func:`draw_face_latents`, so a rerun yields the same patches.
    """
    latents = draw_face_latents(spark, data_dir, seed)
    return generate_patches(latents, generator, ["file_id", "face_no"])


def blur_photo_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blur every kept face box of inbox photos (99-tap Gaussian, sigma 30) and fingerprint them."""
    files = ops.inbox_candidates(_files(spark, data_dir))
    return ops.map_images(_with_pixels_and_boxes(spark, data_dir, files, True), ops.blur_stats(), ops.BLUR_SCHEMA)


REPLACE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("faces", T.IntegerType()),
    T.StructField("covered", T.LongType()), T.StructField("outside_checksum", T.LongType()),
    T.StructField("encoded", T.BinaryType()),
])


def _pixels_of(row: dict) -> tuple[str, np.ndarray] | None:
    """Format and BGR pixels of an image that comes as pixels or as its file; None for a damaged file."""
    if row["data"] is not None:
        return row["format"], ops.image_of(row)
    try:
        fmt, stored, _ = px.decode(row["content"] or b"")
        return fmt, px.to_bgr3(fmt, stored)
    except Exception:  # files fail in many ways, and the decoding job reports each of them
        return None


def replace_faces(images: DataFrame, generator: Callable[[np.ndarray], np.ndarray], encode: bool | Callable[[str, bytes], None]) -> DataFrame:
    """Paste generated faces over each image's boxes in one Arrow pass.

    ``images`` has ``file_id, format, width, height, data`` and ``boxes`` (each with a
    ``latent``), and may have ``content``, from which an image is decoded where ``data`` is null.  With a function
    as ``encode``, each encoded image goes to it with its ``path``, and none leaves the task.  Faces go
    through the generator ``CALL_FACES`` at a time, across images, and are pasted as they come, so a task
    holds few of them however many its photos have.
    """
    from collections.abc import Iterator

    import pyarrow as pa

    names = [f.name for f in REPLACE_SCHEMA.fields]
    arrow = pa.schema([("file_id", pa.int64()), ("faces", pa.int32()), ("covered", pa.int64()),
                       ("outside_checksum", pa.int64()), ("encoded", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latents = batch.column("boxes").flatten().field("latent").flatten().to_numpy(zero_copy_only=False)
            latents = latents.astype(np.float32).reshape(-1, LATENT_SIZE)
            calls = (generator(latents[at : at + CALL_FACES]) for at in range(0, len(latents), CALL_FACES))
            patches = (patch for call in calls for patch in call)
            out, size = {n: [] for n in names}, 0
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                boxes, found = r["boxes"], _pixels_of(r)
                if found is None:
                    for _ in zip(boxes, patches):  # the next image starts with its own faces
                        pass
                    continue
                fmt, img = found
                result = ops.paste_faces(img, boxes, patches)
                mask = ops.coverage_mask(img.shape[:2], boxes)
                encoded = px.encode(fmt, result) if encode else None
                if callable(encode):
                    encode(r["path"], encoded)
                    encoded = None
                for n, v in zip(names, (r["file_id"], len(boxes), int(mask.sum()), ops.outside_checksum(result, mask), encoded)):
                    out[n].append(v)
                size += len(encoded or b"")
                if size > ops.OUTPUT_BYTES:
                    yield pa.RecordBatch.from_pydict(out, schema=arrow)
                    out, size = {n: [] for n in names}, 0
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return images.mapInArrow(run, REPLACE_SCHEMA)


def _to_redact(files: DataFrame, boxes: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes of ``files``, their boxes, and the images that have any, as :func:`replace_faces` takes them.

    Photos are measured first and go on as files, to be decoded where their faces are pasted.  So pixels are
    neither shuffled nor held by several Python workers.  Only pictures of the image source come as pixels.
    """
    routed = needs_image_source(F.col("content"))
    plain, pictures = files.where(~routed), decode_photos(files.where(routed))
    sizes = decode_photos(plain, with_pixels=False).unionByName(pictures).select("file_id", "status", "width", "height").checkpoint(eager=True)
    found = ops.photo_boxes(boxes, sizes, latest_only=True)
    latents = face_latents(found, seed).select(
        "file_id",
        F.struct("box_id", F.col("clipped.x").alias("x"), F.col("clipped.y").alias("y"),
                 F.col("clipped.w").alias("w"), F.col("clipped.h").alias("h"), "latent").alias("b"),
    )
    arrays = latents.groupBy("file_id").agg(F.array_sort(F.collect_list("b")).alias("boxes"))
    pixels = pictures.where(F.col("status") == "ok").select("file_id", "format", "width", "height", "data")
    images = plain.select("file_id", "content").unionByName(pixels, allowMissingColumns=True)
    paths = files.select("file_id", output_path(F.col("path")).alias("path"))
    return sizes, found, images.join(arrays.join(paths, "file_id"), "file_id")


def redact_files(files: DataFrame, boxes: DataFrame, generator, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Redact ``files`` (already the inbox candidates) against ``boxes``.

    Writes the ok images below ``folder``, encoded in their input format, and returns a status row
    per file (ok / no_face / error, faces, output path for ok files).
    """
    with small_batches(files.sparkSession):
        sizes, found, images = _to_redact(files, boxes, seed)
        replace_faces(images, generator, file_writer(files.sparkSession, folder)).count()
    paths = files.select("file_id", output_path(F.col("path")).alias("output_path"))
    return ops.route(sizes, ops.kept_box_arrays(found)).join(paths, "file_id").select(
        "file_id", "status", "faces", F.when(F.col("status") == "ok", F.col("output_path")).alias("output_path")
    )


def replace_photo_faces(spark: SparkSession, data_dir: str, generator, seed: int = DEFAULT_SEED,
                        out_dir: str | None = None) -> DataFrame:
    """Paste generated faces over the kept boxes of inbox photos and write the images; outside pixels unchanged."""
    version = new_version(out_dir or release_dir(spark, "replace_photo_faces"))
    with small_batches(spark):
        _, _, images = _to_redact(ops.inbox_candidates(_files(spark, data_dir)), _boxes(spark, data_dir), seed)
        replaced = replace_faces(images, generator, file_writer(spark, version)).checkpoint(eager=True)
    mark_complete(spark, version)
    return replaced.drop("encoded")


def redact_photo_folder(spark: SparkSession, data_dir: str, generator, seed: int = DEFAULT_SEED,
                        out_dir: str | None = None) -> DataFrame:
    """Redact inbox photos: write ok images under their output names, report every file.

    Images go to their output paths in a new version below ``out_dir`` (default: the job's release
    folder), never into an input folder; no_face and error files write nothing.  Earlier outputs
    are never inputs.
    """
    files = ops.inbox_candidates(_files(spark, data_dir))
    version = new_version(out_dir or release_dir(spark, "redact_photo_folder"))
    report = redact_files(files, _boxes(spark, data_dir), generator, version, seed).checkpoint(eager=True)
    report.write.parquet(os.path.join(version, "status.parquet"))
    mark_complete(spark, version)
    return report
