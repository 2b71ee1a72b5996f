"""Near-duplicate documents by SimHash fingerprints, found with a Gray-order hierarchical index.

Each document gets a 64-bit fingerprint of its word shingles.  Documents whose fingerprints
differ in at most ``max_bits`` bits are linked, and each group of linked documents is one
component.

The index is a forest over the distinct fingerprints.  The bits are cut into ``max_bits + 1``
fields, so two fingerprints within the limit agree on at least one field.  Each tree's top
nodes hold the fingerprints that share one value of one field.  Below them, fingerprints are
sorted by Gray rank, so neighbours share most leading bits, and runs of them form nodes
that hold the bits all members share.  Two nodes are compared by their shared bits first: once
these differ in more than ``max_bits`` places, all pairs below are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkveil.llm.components import connected_components
from sparkveil.llm.groups import group_bounds, ready, smallest_linked, split_large_groups, stored, whole_groups

BITS = 64
#: Members of a node, on each level of the index.
FAN_OUT = 8
#: Largest number of fingerprints below one top node that one task compares with one another.
NODE_LIMIT = 4096
#: The bits of each byte value, most significant first, and where each byte of a hash is counted.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text: bit i is 1 if it is set in over half of its shingles' XXH64 hashes.

    Only A-Z are lower-cased, and words end at space, tab, line feed, vertical tab, form feed
    or carriage return.  A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = [
        h for h in map(xxhash.xxh64_intdigest, (joined[a : b - 1] for a, b in zip(starts, ends[shingle_words - 1 :])), repeat(seed))
    ] or [xxhash.xxh64_intdigest(joined, seed)]
    data = np.array(hashes, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
    counts = np.bincount((data + BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256)
    majority = (counts @ BYTE_BITS).ravel() * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` per row of ``docs``; the fingerprint is a signed 64-bit integer."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    ready(docs)
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Each value's position in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(prints: np.ndarray, tops: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of fingerprints below the same top node that differ in at most ``max_bits`` bits.

    ``tops`` holds the offsets at which top nodes begin, with the length at the end; within
    each, fingerprints must be in Gray order.
    """
    # Each level: offsets of the top nodes, shared bits (mask) and their values, first child.
    levels = [(tops, np.full(len(prints), ~np.uint64(0)), prints, None)]
    while len(levels[-1][1]) > len(tops) - 1:
        bounds, mask, value, _ = levels[-1]
        runs = -(-np.diff(bounds) // FAN_OUT)
        above = np.concatenate([[0], np.cumsum(runs)])
        first = np.repeat(bounds[:-1], runs) + FAN_OUT * (np.arange(above[-1]) - np.repeat(above[:-1], runs))
        any_set, all_set = np.bitwise_or.reduceat(value, first), np.bitwise_and.reduceat(value, first)
        shared = np.bitwise_and.reduceat(mask, first) & ~(any_set ^ all_set)
        levels.append((above, shared, all_set & shared, np.append(first, len(value))))
    left = right = np.arange(len(tops) - 1)
    for depth in range(len(levels) - 1, 0, -1):
        first = levels[depth][3]
        _, mask, value, _ = levels[depth - 1]
        a, b = first[left + 1] - first[left], first[right + 1] - first[right]
        which = np.repeat(np.arange(len(left)), a * b)
        place = np.arange(len(which)) - np.repeat(np.cumsum(a * b) - a * b, a * b)
        new_left, new_right = first[left][which] + place // b[which], first[right][which] + place % b[which]
        differing = np.bitwise_count((value[new_left] ^ value[new_right]) & mask[new_left] & mask[new_right])
        keep = (differing <= max_bits) & ((new_left < new_right) if depth == 1 else (new_left <= new_right))
        left, right = new_left[keep], new_right[keep]
    return (left, right) if len(levels) > 1 else (left[:0], right[:0])


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(id, to_id)`` that connect all fingerprints within ``max_bits`` bits of one another.

    ``prints`` holds distinct ``fingerprint`` values, each with an ``id``.  Below each top node a
    task links each fingerprint to the smallest id it reaches, never one row per close pair.
    """
    edges = np.linspace(0, BITS, max_bits + 2).round().astype(int)
    fields = [
        F.xxhash64(F.lit(i), F.shiftrightunsigned("fingerprint", int(a)).bitwiseAND((1 << int(b - a)) - 1))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, side, ids = (table[c].to_numpy() for c in ("node", "side", "id"))
            values = table["fingerprint"].to_numpy().view(np.uint64)
            order = np.lexsort((gray_rank(values), node))
            node, side, ids, values = node[order], side[order], ids[order], values[order]
            bounds = group_bounds(node)
            weight = np.cumsum(np.diff(bounds) ** 2)
            # A few top nodes at a time, so that the pairs compared at once stay bounded.
            cuts = np.unique(np.concatenate([[0], np.searchsorted(weight, np.arange(4_000_000, weight[-1], 4_000_000)) + 1, [len(weight)]]))
            for a, b in zip(cuts, cuts[1:]):
                at = slice(bounds[a], bounds[b])
                left, right = close_pairs(values[at], bounds[a : b + 1] - bounds[a], max_bits)
                meets = (side[at][left] == 0) | (side[at][left] != side[at][right])
                left, right = left[meets], right[meets]
                by_id = np.argsort(ids[at], kind="stable")
                place = np.empty_like(by_id)
                place[by_id] = np.arange(len(by_id))
                lowest = ids[at][by_id][smallest_linked(len(by_id), place[left], place[right])][place]
                moved = lowest != ids[at]
                yield pa.record_batch([pa.array(ids[at][moved]), pa.array(lowest[moved])], ["id", "to_id"])

    nodes = prints.select("id", "fingerprint", F.explode(F.array(*fields)).alias("node"))
    nodes = split_large_groups(nodes, "node", "id", NODE_LIMIT)
    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(run, "id long, to_id long")


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest id reachable by links, the row's own included.  A null or
    empty text has the fingerprint 0 and links like any other.  Repeated rows come out
    repeated.  A row with a null id has a null component unless another row shares its
    fingerprint group.  Other columns of ``docs`` are not read.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null")
    found = connected_components(linked_fingerprints(distinct, max_bits))
    classes = distinct.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return rows.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest ``doc_id`` stays.

    Rows are numbered for this, so repeated rows and rows without a ``doc_id`` are told apart like any others: one of
    a group's rows stays, and one without a ``doc_id`` only if no row of the group has any.
    """
    number = "_row" + "_" * max(map(len, docs.columns))  # longer than any name in use
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered_documents")
    groups = simhash_components(rows, shingle_words, max_bits, id_col=number).select(F.col("doc_id").alias(number), "component_id")
    groups = groups.join(rows.select(number, "doc_id"), number)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", number)).alias("first"))
    dropped = groups.join(first, "component_id").where(F.col(number) != F.col("first")[number]).select(number)
    return rows.join(stored(dropped, "near_copies"), number, "left_anti").select(docs.columns)
