"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with cosine ``t`` are at squared distance ``2 - 2t``.  That distance is the sum of
the distances in any split of their rotated coordinates into blocks, so in at least one block it is
at most the block's proportional share.  Each block is range-joined on a grid whose cells are a few
times as wide as that share allows, so close vectors meet in a common cell of some block.  All that
meet are compared exactly, in double precision.

A pair can straddle a cell border in one block.  It is lost only if it does so in every block of
every rotation.  At the default settings that happens to about 1 in 10,000 pairs right at the
threshold, and to practically none of the closer ones.  Blocks have at most ``BLOCK_SIZE`` coordinates,
as more of them would each add borders.  So long vectors are joined on some of their rotated coordinates,
which hold their proportional share of any distance, and are lost no more often than short ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkveil.llm.components import connected_components
from sparkveil.llm.groups import group_bounds, ready, smallest_linked, split_large_groups, stored, whole_groups

#: Blocks that each rotation splits a vector into, and rotations.
BLOCKS, ROTATIONS = 8, 2
#: Most coordinates of a block.
BLOCK_SIZE = 8
#: Width of a cell, as a multiple of the greatest distance that a block's share allows.
CELL_WIDTH = 3.3
#: Vectors of a cell that one task compares with one another.
CELL_LIMIT = 2048
#: Of these, so many at a time are compared with the others, which keeps the table of their cosines small.
COMPARED_ROWS = 128


@cache
def _rotation(size: int, turn: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng([size, turn]).standard_normal((size, size)))[0]


def cells(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """A 32-bit cell code for each unit vector and each block of each rotation."""
    count, size = vectors.shape
    used = min(size, BLOCKS * BLOCK_SIZE)
    blocks = np.array_split(np.arange(used), min(BLOCKS, used))
    width = CELL_WIDTH * np.sqrt((2 - 2 * threshold) * used / size / len(blocks))
    codes = []
    for turn in range(ROTATIONS):
        shift = np.random.default_rng([size, turn, 1]).random(size)[:used]
        grid = np.floor(vectors @ _rotation(size, turn)[:, :used] / width + shift).astype(np.int64).view(np.uint64)
        for block in blocks:
            code = np.full(count, size, np.uint64)
            for column in block:
                code = (code ^ grid[:, column]) * np.uint64(0x9E3779B97F4A7C15)
                code ^= code >> np.uint64(29)
            codes.append((code >> np.uint64(32)).astype(np.uint32).view(np.int32))
    return np.column_stack(codes)


def _units(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as unit vectors in double precision; NaN for zero and not fully finite ones."""
    items = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    largest = np.abs(items).max(axis=1)
    norm = np.linalg.norm(items / np.maximum(largest, 1e-300)[:, None], axis=1) * largest
    return items / np.where((norm > 0) & np.isfinite(norm), norm, np.nan)[:, None]


def _place(vectors: DataFrame, threshold: float) -> DataFrame:
    """Each distinct vector once for every block: its cell there, all its cells, and itself."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, CELL_LIMIT) for b in batches for at in range(0, b.num_rows, CELL_LIMIT)):
            sizes = pa.compute.list_value_length(batch.column("embedding"))
            for size in filter(None, sizes.unique().to_pylist()):
                part = batch.filter(pa.compute.equal(sizes, size))
                units = _units(part.column("embedding"))
                usable = ~np.isnan(units[:, 0])
                part, codes = part.filter(pa.array(usable)), cells(units[usable], threshold)
                offsets = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(offsets, codes.ravel())], [*part.schema.names, "cells"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.mapInArrow(run, f"id long, copies long, embedding {kind}, cells array<int>")
    return placed.select("*", F.posexplode("cells").alias("block", "_code")).withColumn("cell", F.xxhash64("block", "_code", F.size("embedding"))).drop("_code")


def _close_pairs(units: np.ndarray, side: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors at a cosine of ``threshold`` or more, each pair once.

    Vectors of side 0 meet one another, and those of side 1 meet those of side 2.
    """
    whole = side[0] == 0
    one, two = (np.arange(len(units)),) * 2 if whole else (np.flatnonzero(side == 1), np.flatnonzero(side == 2))
    own, others = units[one], units[two]
    found = []
    for at in range(0, len(one), COMPARED_ROWS):
        start = at if whole else 0  # earlier vectors have met these already
        near = np.flatnonzero(own[at : at + COMPARED_ROWS] @ others[start:].T >= threshold)
        left, right = np.divmod(near, max(len(two) - start, 1))
        left, right = one[left + at], two[right + start]
        found.append((left[left < right], right[left < right]) if whole else (left, right))
    return tuple(np.concatenate(ends) for ends in zip(*found)) if found else (one, one)


def _compare(placed: DataFrame, threshold: float) -> DataFrame:
    """For each vector of a cell that links to others there: ``id, n_links, to_id``.

    A pair counts only in the first block where it shares a cell.  ``to_id`` is the smallest id reached.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids, copies, side, block = (table[c].to_numpy() for c in ("id", "copies", "side", "block"))
            codes, embedding = table["cells"].combine_chunks(), table["embedding"].combine_chunks()
            bounds = group_bounds(table["cell"].to_numpy())
            for a, b in zip(bounds, bounds[1:]):
                if b - a < 2:
                    continue
                left, right = _close_pairs(_units(embedding.slice(a, b - a)), side[a:b], threshold)
                if not len(left):
                    continue
                own = codes.slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                first = np.zeros(len(left), bool)
                for at in range(0, len(left), 100_000):
                    part = slice(at, at + 100_000)
                    first[part] = (own[left[part]] == own[right[part]]).argmax(axis=1) == block[a]
                left, right = left[first], right[first]
                order = np.argsort(ids[a:b], kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(b - a)
                lowest = ids[a:b][order][smallest_linked(b - a, rank[left], rank[right])][rank]
                links = np.bincount(left, copies[a:b][right], b - a) + np.bincount(right, copies[a:b][left], b - a)
                linked = links > 0
                yield pa.record_batch(
                    [pa.array(ids[a:b][linked]), pa.array(links[linked].astype(np.int64)), pa.array(lowest[linked])], ["id", "n_links", "to_id"]
                )

    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "id long, n_links long, to_id long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    Vectors link at a cosine of ``threshold`` or more.  ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable, and ``kept`` marks the row that bears it.
    Vectors that are null, empty or zero, or hold null or non-finite values, link with nothing, as do
    vectors of different lengths.  Equal vectors are compared once and counted as often as they occur.
    """
    ready(vectors)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    usable = (
        F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    hashed = stored(rows.select("vec_id", F.when(usable, F.struct(F.xxhash64("embedding"), F.hash("embedding"))).alias("same")), "vector_hashes")
    classes = hashed.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes.where("id is not null"), "vector_classes")
    distinct = classes.join(rows, F.col("id") == F.col("vec_id")).select("id", "copies", "embedding").dropDuplicates(["id"])
    placed = split_large_groups(stored(_place(distinct, threshold), "vector_cells"), "cell", "id", CELL_LIMIT)
    found = stored(_compare(placed, threshold), "vector_links")
    component = connected_components(found.select("id", "to_id")).withColumnRenamed("id", "_id")
    links = found.groupBy(F.col("id").alias("_linked")).agg(F.sum("n_links").alias("links"))
    classes = (
        classes.join(component, F.col("id") == F.col("_id"), "left")
        .join(links, F.col("id") == F.col("_linked"), "left")
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return hashed.join(classes, "same", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
