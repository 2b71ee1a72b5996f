"""Jobs preparing generator training data and evaluating logged critic scores."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions import pixels as px
from sparkveil.operators import training as ops
from sparkveil.operators.inference import latent_vector, score_latents, score_tensors
from sparkveil.operators.photos import map_images
from sparkveil.session import job_dir, release_dir
from sparkveil.sources.csv_files import new_version
from sparkveil.sources.media_files import mark_complete, write_files
from sparkveil.sources.photos import EXTENSIONS_TRAINING, decode_photos, folder_of, is_listed, name_of
from sparkveil.tables import read_table

PHOTOS, SCORES = "photo_files", "critic_scores"


def training_files(files: DataFrame) -> DataFrame:
    """Files directly in a ``train`` or ``val`` folder with a training extension; ``split`` added."""
    parent = F.substring_index(folder_of(F.col("path")), "/", -1)
    return files.where(parent.isin("train", "val") & is_listed(F.col("path"), EXTENSIONS_TRAINING)).withColumn(
        "split", parent
    )


def _decoded_training(spark: SparkSession, data_dir: str, with_pixels: bool = True) -> tuple[DataFrame, DataFrame]:
    """Decoded training files, split into readable and unreadable ones, with ``split`` and ``path``."""
    files = training_files(read_table(spark, data_dir, PHOTOS))
    decoded = decode_photos(files, with_pixels, carry=("split", "path"))
    return decoded.where(F.col("status") == "ok"), decoded.where(F.col("status") != "ok")


def training_tensors(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """``file_id, tensor`` of the readable photos of one split, normalized, 3 x 64 x 64."""
    files = training_files(read_table(spark, data_dir, PHOTOS)).where(F.col("split") == split)
    results = map_images(decode_photos(files, carry=("split", "path")), ops.tensor_or_error, ops.TENSOR_OR_ERROR_SCHEMA)
    return results.where("error IS NULL").select("file_id", "tensor")


def build_gan_training_set(
    spark: SparkSession, data_dir: str, profile: str = "A", epochs: int = 3, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Normalized 64 x 64 RGB tensors of the train and val folders, written by split.

    Each file is decoded once: one Arrow pass gives a tensor or an error per file, and that
    result is checkpointed and then split. Undecodable files go to a quarantine table with
    their path, and the epoch batch assignment is written as a separate table. Returns the
    written tensors.
    """
    files = training_files(read_table(spark, data_dir, PHOTOS))
    decoded = decode_photos(files, carry=("split", "path"))
    results = map_images(decoded, ops.tensor_or_error, ops.TENSOR_OR_ERROR_SCHEMA).checkpoint(eager=True)
    root = out_dir or job_dir(spark, "gan_training_set")
    good = results.where(F.col("error").isNull())
    tensors = good.select("file_id", "split", "tensor")
    tensors.write.partitionBy("split").parquet(os.path.join(root, "tensors"))
    results.where(F.col("error").isNotNull()).select("file_id", "path", "error").write.parquet(
        os.path.join(root, "quarantine")
    )
    batches = ops.epoch_batches(good.select("file_id", "split", "path"), ops.PROFILES[profile]["batch"], epochs, seed)
    batches.write.partitionBy("split").parquet(os.path.join(root, "batches"))
    return tensors


def training_folder_summary(spark: SparkSession, data_dir: str, samples: int = 5) -> DataFrame:
    """Entries, accepted files and the first accepted names of the train and val folders."""
    files = read_table(spark, data_dir, PHOTOS)
    split = F.regexp_extract(F.col("path"), r"^[^/]+/[^/]+/(train|val)/[^/]+$", 1)
    rows = files.select("path", split.alias("split")).where(F.col("split") != "")
    accepted = is_listed(F.col("path"), EXTENSIONS_TRAINING)
    counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("entries"), F.count_if(accepted).alias("accepted"))
    # First names by path: top-k per hash bucket, then top-k of those few candidates.
    cand = rows.where(accepted).withColumn("_bucket", F.pmod(F.xxhash64("path"), F.lit(64)))
    from pyspark.sql import Window

    cand = cand.withColumn("_r", F.row_number().over(Window.partitionBy("split", "_bucket").orderBy("path")))
    top = cand.where(F.col("_r") <= samples).groupBy("split").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("path", name_of(F.col("path")).alias("name")))), 1, samples)
        .alias("_top")
    )
    return counts.join(top, "split", "left").select(
        "split", "entries", "accepted",
        F.coalesce(F.transform("_top", lambda s: s["name"]), F.array().cast("array<string>")).alias("sample_names"),
    )


def resize_photos_64(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel means of every decodable training photo resized to 64 x 64 RGB."""
    ok, _ = _decoded_training(spark, data_dir)
    return map_images(ok.select("file_id", "width", "height", "data"), ops.resized_means, ops.MEANS_SCHEMA)


def tensor_bytes_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tensors turned back into BGR bytes: fingerprint and values one below the source."""
    ok, _ = _decoded_training(spark, data_dir)
    return map_images(ok.select("file_id", "width", "height", "data"), ops.roundtrip_rows, ops.ROUNDTRIP_SCHEMA)


def assign_epoch_batches(spark: SparkSession, data_dir: str, profile: str = "A", epochs: int = 3, seed: int = 42) -> DataFrame:
    """Per epoch, shuffled train batches and in-order val batches of the profile's size."""
    files = training_files(read_table(spark, data_dir, PHOTOS))
    ok = decode_photos(files, with_pixels=False).where(F.col("status") == "ok").select("file_id")
    images = files.join(ok, "file_id").select("file_id", "split", "path")
    return ops.epoch_batches(images, ops.PROFILES[profile]["batch"], epochs, seed)


def batch_adversarial_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critic and generator loss of every logged training batch."""
    return ops.batch_losses(read_table(spark, data_dir, SCORES))


def epoch_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and last-batch losses per run and epoch."""
    return ops.epoch_summary(ops.batch_losses(read_table(spark, data_dir, SCORES)))


def critic_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, nulls, out-of-range and saturated critic scores per run and phase."""
    return ops.score_quality(read_table(spark, data_dir, SCORES))


def epoch_sample_sheets(
    spark: SparkSession, data_dir: str, generator=None, seed: int = 42, every: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Geometry of the sample sheet of every tenth epoch; with a generator, also write the sheets.

    Each sheet is drawn from seeded latents of its samples, scaled by the joint minimum and
    maximum of its patches, and written as one PNG per run and epoch.
    """
    samples = ops.sheet_samples(read_table(spark, data_dir, SCORES), every)
    geometry = ops.sheet_geometry(samples)
    if generator is None:
        return geometry
    with_latents = samples.join(geometry.select("run_id", "epoch", "per_row"), ["run_id", "epoch"]).withColumn(
        "latent", latent_vector(seed, [F.col("run_id"), F.col("epoch"), F.col("sample_id")])
    )

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sample_id")
        patches = generator(np.stack(pdf["latent"].to_numpy()).astype(np.float32))
        sheet = ops.contact_sheet(patches, int(pdf["per_row"].iloc[0]))
        png = px.encode_png(np.ascontiguousarray(sheet[:, :, ::-1]))
        return pd.DataFrame({"run_id": [pdf["run_id"].iloc[0]], "epoch": [pdf["epoch"].iloc[0]], "image": [png]})

    schema = T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("epoch", T.IntegerType()), T.StructField("image", T.BinaryType())
    ])
    # A sheet holds at most one batch of samples, so each group is bounded by the batch size.
    sheets = with_latents.groupBy("run_id", "epoch").applyInPandas(draw, schema)
    version = new_version(out_dir or release_dir(spark, "epoch_sample_sheets"))
    name = F.format_string("run-%d/epoch-%04d.png", "run_id", "epoch")
    write_files(sheets.select(name.alias("path"), F.col("image").alias("content")), version)
    mark_complete(spark, version)
    return geometry


def score_realism(
    spark: SparkSession, data_dir: str, generator, critic, seed: int = 42, samples_per_image: int = 1
) -> DataFrame:
    """The critic's probability of being real for every training tensor and generated sample.

    Real rows are the normalized 64 x 64 tensors of the train and val folders. Generated
    rows are drawn from seeded latents, ``samples_per_image`` per training image, so the
    two sets grow together. Each row is ``kind`` (``real`` or ``generated``),
    ``file_id``, ``sample_no`` (null for real rows), ``split`` and ``score``.
    """
    ok, _ = _decoded_training(spark, data_dir)
    tensors = ops.to_tensors(ok.select("file_id", "split", "width", "height", "data"))
    real = score_tensors(tensors, critic, ["file_id", "split"]).select(
        F.lit("real").alias("kind"), "file_id", F.lit(None).cast("int").alias("sample_no"), "split", "score"
    )
    images = training_files(read_table(spark, data_dir, PHOTOS)).select("file_id", "split")
    drawn = images.withColumn("sample_no", F.explode(F.sequence(F.lit(0), F.lit(samples_per_image - 1)))).withColumn(
        "latent", latent_vector(seed, [F.lit("sample"), F.col("file_id"), F.col("sample_no")])
    )
    generated = score_latents(drawn, generator, critic, ["file_id", "sample_no", "split"]).select(
        F.lit("generated").alias("kind"), "file_id", "sample_no", "split", "score"
    )
    return real.unionByName(generated)
