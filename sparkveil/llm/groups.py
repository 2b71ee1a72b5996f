"""Working on groups of rows inside tasks, with groups of any size split over several tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.session import job_dir, ship_package


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, which cuts its lineage.

    The written copy outlives lost executors and has known sizes, so that Spark picks
    broadcast joins only where the table is below its broadcast threshold.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ready(df: DataFrame) -> SparkSession:
    """The session of ``df``, with this package importable in its Python workers."""
    ship_package(df.sparkSession)
    return df.sparkSession


def split_large_groups(rows: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Deal the rows of every group to tasks so that all pairs of a group still meet.

    A group of at most ``limit`` rows stays whole.  A larger one is cut into parts by a hash
    of ``member``, and every pair of parts becomes a group of its own.  ``group`` is replaced
    by the dealt group's key, and ``side`` says which rows to compare: all of them where it
    is 0, and rows of side 1 with rows of side 2 otherwise.  So each pair meets exactly once.
    """
    large = stored(
        rows.groupBy(group).count().where(F.col("count") > limit)
        .select(group, F.ceil(F.col("count") / limit).cast("int").alias("_parts")),
        "large_groups",
    )
    part = F.pmod(F.xxhash64(F.lit("part"), member), F.coalesce("_parts", F.lit(1))).cast("int")
    low, high = F.least("_part", "_other"), F.greatest("_part", "_other")
    return (
        rows.join(large, group, "left")
        .withColumn("_part", part)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
        .withColumn("side", F.when(low == high, 0).when(F.col("_part") == low, 1).otherwise(2).cast("int"))
        .withColumn(group, F.when(F.col("_parts").isNull(), F.col(group)).otherwise(F.xxhash64(group, low, high)))
        .drop("_parts", "_part", "_other")
    )


def bit_set(slots: DataFrame, size: int) -> bytes:
    """A set of ``size`` bits with those set that the only column of ``slots`` names; Spark puts the bits together.

    Bit ``n`` is bit ``n % 8`` of byte ``n // 8``.  The result has ``size / 8`` bytes however many rows there are.
    """
    slot = F.col(slots.columns[0]) + 1
    parts = slots.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
    bits = bytearray(max(size // 8, 4096))
    for bucket, part in parts.toLocalIterator():
        bits[(bucket - 1) * 4096 : bucket * 4096] = part
    return bytes(bits)


def pieces(batches: Iterable[pa.RecordBatch], text: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts in column ``text`` add up to about ``size`` bytes at most; no text is cut."""
    for batch in batches:
        ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            end = max(at + 1, int(np.searchsorted(ends, size + (ends[at - 1] if at else 0), side="right")))
            yield batch.slice(at, end - at)
            at = end


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a group, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        last = batch.column(key)[batch.num_rows - 1]
        if held[0].column(key)[0] == last:
            continue
        table = pa.Table.from_batches(held)
        same = np.asarray(pa.compute.equal(table[key], last))
        cut = len(same) - int(same.sum())
        yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        count = len(same) - cut
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Offsets at which runs of equal keys begin, with the length at the end."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def smallest_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..count-1 linked by the given pairs, the smallest node reachable from each."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[left], label[right])
        fresh = label.copy()
        np.minimum.at(fresh, left, low)
        np.minimum.at(fresh, right, low)
        np.minimum.at(fresh, label[left], low)
        np.minimum.at(fresh, label[right], low)
        fresh = fresh[fresh]
        if (fresh == label).all():
            return label
        label = fresh
