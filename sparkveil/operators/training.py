"""Training data for the face generator and evaluation of its logged critic scores.

Image tensors are built in one Arrow pass per file (decode, RGB, antialiased resize to
64 x 64, normalize).  Epoch shuffling assigns each image a position per epoch from a
seeded hash; positions are dense and computed without putting an epoch in one task:
images are counted per hash bucket, bucket offsets come from the small count table,
and the position is the offset plus the rank inside the bucket.  Losses are
conditional averages per batch over the critic's logged probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions import pixels as px
from sparkveil.operators.photos import image_of, map_images

IMAGE_SIZE = 64
#: Batch size and real-label value of the two training profiles.
PROFILES = {"A": {"batch": 128, "real_label": 0.9}, "B": {"batch": 64, "real_label": 1.0}}
#: Sample sheet tiling per profile: tiles kept (None = all) and tiles per row.
SHEETS = {"A": {"limit": None, "per_row": 8}, "B": {"limit": 25, "per_row": 5}}
LOG_FLOOR = -100.0
TILE, PAD = 64, 2


def _rgb64(row: dict) -> np.ndarray:
    return px.resize(image_of(row)[:, :, ::-1], IMAGE_SIZE, IMAGE_SIZE, antialias=True)


def tensor_rows(row: dict) -> list[tuple]:
    tensor = px.to_tensor(_rgb64(row))
    return [(row["file_id"], row["split"], tensor.reshape(-1))]


TENSOR_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("split", T.StringType()),
    T.StructField("tensor", T.ArrayType(T.FloatType())),
])


def tensor_or_error(row: dict) -> list[tuple]:
    """For any decoded row: ``(file_id, split, path, tensor, error)``, the tensor null for a bad file."""
    if row["status"] != "ok":
        return [(row["file_id"], row["split"], row["path"], None, row["error"])]
    return [(row["file_id"], row["split"], row["path"], px.to_tensor(_rgb64(row)).reshape(-1), None)]


TENSOR_OR_ERROR_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("split", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("tensor", T.ArrayType(T.FloatType())),
    T.StructField("error", T.StringType()),
])


def resized_means(row: dict) -> list[tuple]:
    means = _rgb64(row).reshape(-1, 3).mean(axis=0)
    return [(row["file_id"], float(means[0]), float(means[1]), float(means[2]))]


MEANS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("mean_r", T.DoubleType()),
    T.StructField("mean_g", T.DoubleType()), T.StructField("mean_b", T.DoubleType()),
])


def roundtrip_rows(row: dict) -> list[tuple]:
    rgb = _rgb64(row)
    back = px.from_tensor(px.to_tensor(rgb))
    bgr = back[:, :, ::-1]
    off_by_one = int(((rgb.astype(np.int16) - back.astype(np.int16)) == 1).sum())
    return [(row["file_id"], px.checksum(bgr), off_by_one)]


ROUNDTRIP_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("checksum", T.LongType()),
    T.StructField("off_by_one", T.LongType()),
])


def to_tensors(decoded: DataFrame) -> DataFrame:
    """``(file_id, split, tensor)``: normalized channel-first 64 x 64 RGB floats."""
    return map_images(decoded, tensor_rows, TENSOR_SCHEMA)


def dense_positions(df: DataFrame, groups: list[str], order: Column, tie: str, bits: int = 10) -> DataFrame:
    """Add ``position``: 0-based rank by ``(order, tie)`` within ``groups``, computed per hash bucket.

    ``order`` must be a long (a hash); its top ``bits`` bits pick the bucket, so bucket
    order agrees with ``order`` and no group is ranked in a single task.
    """
    keyed = df.withColumn("_k", order).withColumn("_bucket", F.shiftright(F.col("_k"), 64 - bits))
    counts = keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.partitionBy(*groups).orderBy("_bucket")) - F.col("_n")
    ).drop("_n")
    rank = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy("_k", tie)) - 1
    return (
        keyed.join(offsets, [*groups, "_bucket"])
        .withColumn("position", (F.col("_offset") + rank).cast("long"))
        .drop("_k", "_bucket", "_offset")
    )


def ordered_positions(df: DataFrame, groups: list[str], order: list[str], slices: int | None = None) -> DataFrame:
    """Add ``position``: 0-based rank by ``order`` (unique within a group) inside ``groups``.

    Rows are range-partitioned on ``groups + order`` into ``slices`` sorted slices, so a
    group larger than any task is cut across many slices. Each slice ranks its rows
    locally, and per-slice counts (one small row per slice and group) give each slice's
    offset within its group.
    """
    n = slices or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    # Written once: a second evaluation could cut the slices elsewhere.
    ranged = df.repartitionByRange(n, *groups, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy(*groups, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.partitionBy(*groups).orderBy("_slice")) - F.col("_n")
    ).drop("_n")
    local = F.row_number().over(Window.partitionBy("_slice", *groups).orderBy(*order)) - 1
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), [*groups, "_slice"])
        .withColumn("position", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_slice", "_local", "_offset")
    )


def epoch_batches(images: DataFrame, batch_size: int, epochs: int, seed: int) -> DataFrame:
    """Per epoch: train shuffled by a seeded hash, val in path order; fixed-size batches.

    ``images`` has ``file_id, split, path``.  Every image appears once per epoch; the
    last batch of a split may be short.
    """
    with_epochs = images.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    train = dense_positions(
        with_epochs.where(F.col("split") == "train"),
        ["split", "epoch"],
        F.xxhash64(F.lit(seed), F.col("epoch"), F.col("file_id")),
        "file_id",
    )
    # Validation keeps path order, identical in every epoch: ranked once, then repeated.
    val_rank = ordered_positions(images.where(F.col("split") == "val"), ["split"], ["path", "file_id"])
    val = val_rank.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    cols = ["split", F.col("epoch").cast("int").alias("epoch"), "file_id", "position",
            (F.col("position") / F.lit(batch_size)).cast("long").alias("batch_no")]
    return train.select(*cols).unionByName(val.select(*cols))


def _bce(p: Column, y: Column) -> Column:
    log_p = F.when(p > 0, F.greatest(F.log(p), F.lit(LOG_FLOOR))).otherwise(F.lit(LOG_FLOOR))
    log_q = F.when(p < 1, F.greatest(F.log(F.lit(1.0) - p), F.lit(LOG_FLOOR))).otherwise(F.lit(LOG_FLOOR))
    return -(y * log_p + (F.lit(1.0) - y) * log_q)


def real_label(profile: Column) -> Column:
    return F.when(profile == "A", F.lit(PROFILES["A"]["real_label"])).otherwise(F.lit(PROFILES["B"]["real_label"]))


def batch_losses(scores: DataFrame) -> DataFrame:
    """Critic and generator loss of every ``(run_id, epoch, batch_no)``; repeats count once."""
    rows = scores.dropDuplicates(["score_id"])
    p, phase, r = F.col("score"), F.col("phase"), real_label(F.col("profile"))
    valid = p.isNotNull()
    real = F.avg(F.when(valid & (phase == "real"), _bce(p, r)))
    fake_d = F.avg(F.when(valid & (phase == "fake_d"), _bce(p, F.lit(0.0))))
    fake_g = F.avg(F.when(valid & (phase == "fake_g"), _bce(p, r)))
    return rows.groupBy("run_id", "epoch", "batch_no").agg(
        (real + fake_d).alias("loss_d"), fake_g.alias("loss_g"), F.count_if(~valid).alias("null_scores")
    )


def epoch_summary(losses: DataFrame) -> DataFrame:
    """Per run and epoch: batches, mean batch losses and the last batch's losses."""
    return losses.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("loss_d").alias("mean_loss_d"),
        F.avg("loss_g").alias("mean_loss_g"),
        F.max_by("loss_d", "batch_no").alias("last_loss_d"),
        F.max_by("loss_g", "batch_no").alias("last_loss_g"),
    )


def score_quality(scores: DataFrame) -> DataFrame:
    """Per run and phase: rows, repeated rows, null, out-of-range and saturated scores."""
    s = F.col("score")
    return scores.groupBy("run_id", "phase").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("score_id")).alias("repeated_rows"),
        F.count_if(s.isNull()).alias("null_scores"),
        F.count_if((s < 0) | (s > 1)).alias("out_of_range"),
        F.count_if((s == 0) | (s == 1)).alias("saturated"),
    )


def sheet_samples(scores: DataFrame, every: int = 10) -> DataFrame:
    """Samples tiled on each sheet: the last batch's synthesized images of every ``every``-th epoch.

    Profile B keeps the first 25 sample ids; the rank is taken inside one batch, a group
    bounded by the batch size.
    """
    rows = scores.where((F.col("epoch") % every == 0) & (F.col("phase") == "fake_g"))
    last = rows.groupBy("run_id", "epoch").agg(F.max("batch_no").alias("batch_no"))
    samples = rows.join(last, ["run_id", "epoch", "batch_no"]).select("run_id", "epoch", "profile", "sample_id").distinct()
    rank = F.row_number().over(Window.partitionBy("run_id", "epoch").orderBy("sample_id"))
    limit = F.when(F.col("profile") == "B", F.lit(SHEETS["B"]["limit"]))
    return samples.withColumn("_rank", rank).where(limit.isNull() | (F.col("_rank") <= limit)).drop("_rank")


def sheet_geometry(samples: DataFrame) -> DataFrame:
    """Tiles, tiles per row, rows and pixel size of each sheet (64 px tiles, 2 px padding)."""
    per_row_limit = F.when(F.col("profile") == "B", F.lit(SHEETS["B"]["per_row"])).otherwise(F.lit(SHEETS["A"]["per_row"]))
    g = samples.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).cast("int").alias("tiles"), F.max("profile").alias("profile")
    )
    per_row = F.least(per_row_limit, F.col("tiles"))
    rows = F.ceil(F.col("tiles") / per_row).cast("int")
    return g.select(
        "run_id", "epoch", "tiles", per_row.cast("int").alias("per_row"), rows.alias("sheet_rows"),
        (per_row * (TILE + PAD) + PAD).cast("int").alias("width"), (rows * (TILE + PAD) + PAD).cast("int").alias("height"),
    )


def contact_sheet(patches: np.ndarray, per_row: int) -> np.ndarray:
    """Tile channel-first patches into one RGB sheet, scaled by their joint min and max."""
    lo, hi = float(patches.min()), float(patches.max())
    scaled = (patches - lo) / max(hi - lo, 1e-5)
    n = len(patches)
    rows = -(-n // per_row)
    sheet = np.zeros((rows * (TILE + PAD) + PAD, per_row * (TILE + PAD) + PAD, 3), dtype=np.uint8)
    for i, patch in enumerate(scaled):
        y, x = PAD + (i // per_row) * (TILE + PAD), PAD + (i % per_row) * (TILE + PAD)
        sheet[y : y + TILE, x : x + TILE] = np.clip(np.transpose(patch, (1, 2, 0)) * 255 + 0.5, 0, 255).astype(np.uint8)
    return sheet
