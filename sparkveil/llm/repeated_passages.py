"""Long passages that repeat anywhere in a corpus, found with run-length compressed Burrows-Wheeler indexes.

A byte repeats when a string of ``length`` bytes that covers it also starts somewhere else, in the
same text or in another one.

Texts are cut into overlapping passages, so that equal strings of ``length`` bytes always lie in
passages of one group: the positions where strings start are split wherever the smallest hash of the
32-byte grams inside the string changes, and that smallest hash names the group.  Groups are dealt to
tasks.  Each task sorts the suffixes of its passages, takes the transform's runs of equal letters, and
keeps samples at the run ends only: where two neighbours in suffix order are preceded by different
letters, and how far they agree.  Streaming the matching statistics from those samples gives every
other position, as a match that starts one letter later is one letter shorter.  Hence the samples of
``length`` bytes and more mark all bytes that repeat, however repetitive the texts are.

Equal passages are indexed once.  One that stands in several places repeats as a whole, and it is left out of the
index where its group holds no other passage that it could match.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.llm.groups import bit_set, group_bounds, pieces, ready, stored, whole_groups

#: Length of the hashed grams that name the groups of passages.
GRAM = 32
#: Slots of the bit set that keeps groups of one passage from being moved: 16 MB at most, whatever the corpus.
#: More groups than slots make it less selective, never less complete.
SLOTS = 2**27
#: Most starting positions in one passage; longer ranges are cut, which loses no string.
LONGEST_RANGE = 4096
#: Texts are hashed, and passages indexed, in lots of about so many bytes, which stay in a core's cache.
HASHED_BYTES, INDEXED_BYTES = 250_000, 60_000
#: Ends a passage in an index. UTF-8 text never holds this byte.
END = 0xFF


def text_key(text: str = "text"):
    """Column that tells texts apart: their MD5 digest, of the empty text where there is none."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number each."""
    out = np.empty(len(data) - 7, np.uint64)
    raw = data.tobytes()
    for shift in range(min(8, len(out))):
        count = (len(data) - shift) // 8
        out[shift::8] = np.frombuffer(raw, np.uint64, count, shift)
    return out


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    grams = _words(data)
    for shift in (8, 16):
        grams = grams[:-shift] * np.uint64(0x9E3779B97F4A7C15) + grams[shift:]
        grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    return grams ^ (grams >> np.uint64(32))


def start_ranges(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start (exclusive) and group of each passage, for texts that lie one after another in ``data``.

    ``ends`` holds where each text ends.  Only starts whose string lies within one text are covered.  The last
    result says whether the gram that names the group stands in the passage twice, so that it may repeat within itself.
    """
    grams = _gram_hashes(data)
    least = _slide(np.minimum, grams, length - GRAM + 1)
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    firsts = np.concatenate([[0], ends[:-1]])
    lasts = ends - length + 1  # first start that would leave the text
    cuts = np.unique(np.concatenate([[0], change, firsts, lasts]))
    cuts = cuts[(cuts >= 0) & (cuts < len(least))]
    stops = np.append(cuts[1:], len(least))
    text = np.searchsorted(ends, cuts, side="right")
    inside = cuts < lasts[np.minimum(text, len(lasts) - 1)]
    cuts, stops = cuts[inside], stops[inside]
    parts = (stops - cuts + LONGEST_RANGE - 1) // LONGEST_RANGE
    begin = np.repeat(cuts, parts) + LONGEST_RANGE * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    stop = np.minimum(begin + LONGEST_RANGE, np.repeat(stops, parts))
    group = least[begin]
    windows = np.lib.stride_tricks.sliding_window_view(grams, length - GRAM + 1)
    first = begin + (windows[begin] == group[:, None]).argmax(axis=1)
    last = stop + length - GRAM - 1 - (windows[stop - 1, ::-1] == group[:, None]).argmax(axis=1)
    return begin, stop, group.view(np.int64), first < last


def _laid_out(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[list[bytes], bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys and joined bytes of the texts long enough to repeat, with the passages in them."""
    for batch in pieces(batches, "text", HASHED_BYTES):
        held = [(k, t) for k, t in zip(batch["key"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True) if t and len(t) >= length]
        if held:
            joined = b"".join(t for _, t in held)
            ends = np.cumsum([len(t) for _, t in held])
            yield [k for k, _ in held], joined, ends, *start_ranges(np.frombuffer(joined, np.uint8), ends, length)


def _group_counts(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, _, _, group, twice in _laid_out(batches, length):
            values, at = np.unique(group, return_inverse=True)
            count = np.bincount(at, 1 + twice)
            yield pa.record_batch({"group": values, "passages": np.minimum(count, 2).astype(np.int32)})

    return run


def _passages(length: int, kept: Broadcast):
    """Distinct passages of each batch, with the texts and places where they stand."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(kept.value, np.uint8)
        for keys, joined, ends, begin, stop, group, _ in _laid_out(batches, length):
            slot = group % SLOTS
            keep = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
            begin, stop, group = begin[keep], stop[keep], group[keep]
            text = np.searchsorted(ends, begin, side="right")
            start = begin - np.concatenate([[0], ends])[text]
            places: dict[bytes, list[int]] = defaultdict(list)
            for i, (a, b) in enumerate(zip(begin.tolist(), (stop + length - 1).tolist(), strict=True)):
                places[joined[a:b]].append(i)
            order = np.fromiter((i for own in places.values() for i in own), np.int64, len(begin))
            offsets = np.cumsum([0, *map(len, places.values())]).astype(np.int32)
            where = pa.StructArray.from_arrays([pa.array([keys[t] for t in text[order].tolist()], pa.binary()), pa.array(start[order].astype(np.int32))], ["key", "start"])
            yield pa.record_batch({
                "group": group[order[offsets[:-1]]],
                "id": pa.array([xxhash.xxh3_128_digest(p) for p in places], pa.binary()),
                "passage": pa.array(list(places), pa.binary()),
                "places": pa.ListArray.from_arrays(pa.array(offsets), where),
            })

    return run


def suffix_ranks(data: np.ndarray, ends: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's place in sorted order, and a rank by its first ``level`` bytes alone.

    ``ends`` gives, for each position, where its passage ends; the passages' ends sort last and differ from
    one another, so no suffix reaches into the next passage.  ``level`` is 8 times a power of two.
    """
    count = len(data)
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    first = _words(padded).byteswap()
    left = np.minimum(ends - np.arange(count) + 1, 8).astype(np.uint64)  # bytes up to the passage's end
    cut = np.uint64(8) * (np.uint64(8) - left)
    first = (first >> cut) << cut

    order = np.argsort(first)
    sorted_first = first[order]
    new = np.concatenate([[True], sorted_first[1:] != sorted_first[:-1]])
    starts = np.flatnonzero(new)
    rank = np.empty(count, np.int64)
    rank[order] = starts[np.cumsum(new) - 1]
    stops = np.flatnonzero(data == END)
    rank[stops] = count - len(stops) + np.arange(len(stops))
    size = np.bincount(rank, minlength=count)
    tied = np.flatnonzero(size[rank] > 1)
    known, at_level = 8, None
    while len(tied) or at_level is None:
        if known == level:
            at_level = rank.copy()
        key = (rank[tied] << 32) | rank[np.minimum(tied + known, ends[tied])]
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        group = np.concatenate([[True], key[1:] >> 32 != key[:-1] >> 32])[: len(key)]
        new = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
        place = np.arange(len(key))
        rank[tied] = (key >> 32) + (np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(group, place, 0)))
        alone = new & np.append(new[1:], True)[: len(key)]
        tied = tied[~alone]
        known *= 2
    return rank, at_level


def repeated_bytes(data: np.ndarray, length: int) -> np.ndarray:
    """Which bytes of the passages in ``data``, each closed by ``END``, a string covers that also starts elsewhere."""
    stops = np.flatnonzero(data == END)
    ends = np.repeat(stops, np.diff(stops, prepend=-1))
    level = 8
    while level * 2 <= length:
        level *= 2
    rank, at_level = suffix_ranks(data, ends, level)
    suffixes = np.empty(len(data), np.int64)
    suffixes[rank] = np.arange(len(data))

    # The transform, and the samples at the ends of its runs: neighbours that different letters precede.
    letters = data[suffixes - 1]
    sampled = np.flatnonzero((letters[1:] != letters[:-1]) | (letters[1:] == END))
    one, two = suffixes[sampled], suffixes[sampled + 1]
    room = np.minimum(ends[one] - one, ends[two] - two)
    fits = room >= length
    one, two, room = one[fits], two[fits], room[fits]
    agree = (at_level[one] == at_level[two]) & (at_level[one + length - level] == at_level[two + length - level])
    one, two, room = one[agree], two[agree], room[agree]

    # How far each sample's neighbours agree, read on from the length that is known.
    reach = np.full(len(one), length)
    open_ = np.arange(len(one))
    while len(open_):
        open_ = open_[reach[open_] < room[open_]]
        open_ = open_[data[one[open_] + reach[open_]] == data[two[open_] + reach[open_]]]
        reach[open_] += 1
    cover = np.zeros(len(data) + 1, np.int64)
    for start in (one, two):
        np.add.at(cover, start, 1)
        np.add.at(cover, start + reach, -1)
    return np.cumsum(cover[:-1]) > 0


def _lots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by group in lots of about ``INDEXED_BYTES``; a group is never cut."""
    for table in whole_groups(batches, "group", rows=1):
        firsts = group_bounds(np.asarray(table["group"]))
        size = np.append(0, np.cumsum(pa.compute.binary_length(table["passage"]).to_numpy()))
        lot = np.flatnonzero(np.diff(size[firsts[:-1]] // INDEXED_BYTES, prepend=-1))
        for first, stop in pairwise([*firsts[lot].tolist(), table.num_rows]):
            yield table.slice(first, stop - first)


def _indexed(length: int):
    """The repeated bytes of each distinct passage, from rows sorted by group."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _lots(batches):
            copies: dict[bytes, int] = defaultdict(int)
            about: dict[bytes, tuple[bytes, int]] = {}
            for name, group, passage, count in zip(*(table[c].to_pylist() for c in ("id", "group", "passage", "copies")), strict=True):
                copies[passage] += count
                about[passage] = name, group
            whole = [p for p, count in copies.items() if count > 1]
            several = Counter(group for _, group in about.values())
            texts = [p for p, (_, group) in about.items() if several[group] > 1 or copies[p] == 1]
            found = repeated_bytes(np.frombuffer(b"".join(p + b"\xff" for p in texts), np.uint8), length) if texts else np.empty(0, bool)
            edges = np.flatnonzero(np.diff(found.astype(np.int8), prepend=0, append=0))
            begins = np.cumsum([0, *(len(p) + 1 for p in texts)])
            owner = np.searchsorted(begins, edges[::2], side="right") - 1
            yield pa.record_batch({
                "id": pa.array([about[p][0] for p in whole] + [about[texts[o]][0] for o in owner.tolist()], pa.binary()),
                "first": np.append(np.zeros(len(whole)), edges[::2] - begins[owner]).astype(np.int32),
                "last": np.append([len(p) for p in whole], edges[1::2] - begins[owner]).astype(np.int32),
            })

    return run


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``key, spans``: for each text that holds repeated bytes, where they lie.

    ``key`` is :func:`text_key` of the column ``text``.  ``spans`` is an array of ``start, end`` in bytes of UTF-8,
    end exclusive, in order, and neighbouring or overlapping ones are joined.  Null and short texts hold none.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} bytes at least")
    spark = ready(docs)
    texts = docs.select(text_key().alias("key"), "text")
    groups = texts.mapInArrow(_group_counts(length), "group long, passages int").groupBy("group").agg(F.sum("passages").alias("passages"))
    kept = spark.sparkContext.broadcast(bit_set(groups.where("passages > 1").select(F.pmod("group", F.lit(SLOTS))), SLOTS))
    passages = stored(texts.mapInArrow(_passages(length, kept), "group long, id binary, passage binary, places array<struct<key: binary, start: int>>"), "passages")
    rows = passages.select("group", "id", "passage", F.least(F.size("places"), F.lit(2)).alias("copies"))
    marked = (
        rows.repartition("group").sortWithinPartitions("group")
        .mapInArrow(_indexed(length), "id binary, first int, last int")
        .groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("marks"))
    )
    placed = passages.select("id", F.explode("places").alias("place")).select("id", "place.key", "place.start").distinct()
    spans = placed.join(marked, "id").select("key", F.explode(F.transform("marks", lambda m: F.struct((F.col("start") + m.first).alias("start"), (F.col("start") + m.last).alias("end")))).alias("span"))
    return spans.groupBy("key").agg(F.array_sort(F.collect_set("span")).alias("spans")).withColumn("spans", joined_spans("spans"))


def joined_spans(spans: str):
    """Sorted spans with those that touch or overlap made one."""
    return F.aggregate(
        spans,
        F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1).end >= s.start),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1).start.alias("start"), F.greatest(F.element_at(done, -1).end, s.end).alias("end")))),
        ).otherwise(F.concat(done, F.array(s))),
    )


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        kept = []
        for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["repeats"].to_pylist(), strict=True):
            text, at, parts = text or b"", 0, []
            for span in spans:
                parts.append(text[at : span["start"]])
                at = span["end"]
            kept.append(b"".join([*parts, text[at:]]))
        yield batch.append_column("kept", pa.array(kept, pa.binary()))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``repeats``, the spans of its repeated bytes, and ``kept``, the bytes that are left.

    Every row stays, repeated rows too, whose texts repeat each other.  A null or empty text has no repeats and
    keeps no bytes.  Columns named ``repeats`` or ``kept`` are replaced; others pass unchanged.
    """
    docs = docs.drop("repeats", "kept")
    spans = repeated_spans(docs, length).select(F.col("key").alias("_key"), F.col("spans").alias("repeats"))
    found = docs.withColumn("_key", text_key()).join(spans, "_key", "left").drop("_key")
    found = found.withColumn("repeats", F.coalesce("repeats", F.expr("cast(array() as array<struct<start: int, end: int>>)")))
    return found.mapInArrow(_without, T.StructType([*found.schema, T.StructField("kept", T.BinaryType())]))
