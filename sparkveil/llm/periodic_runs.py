"""Stretches of a text in which a block of words repeats over and over, found in tiles per octave of periods.

A run is a stretch of words that has a smallest period q, is at least ``least_repeats`` periods and ``least_words``
words long, and that no neighbouring word extends.

For each octave of periods, P to 2P - 1, texts are cut into overlapping tiles around boundaries that lie
``(least_repeats - 1) * P`` words apart, so every run of such a period crosses one.  In a tile, the Z-function of the
words after the boundary, and that of the words before it read backwards, tell for each period how far the text agrees
with itself, moved by that period.  Tiles know nothing of each other: they give fragments, which are then shuffled by
text and period and stitched together.  Only fragments and finished runs are moved, never words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.llm.groups import pieces, ready
from sparkveil.llm.repeated_passages import text_key

#: Words of a text are hashed by two polynomials modulo this prime, so that stretches of any length compare at once.
#: Two unequal stretches pass as equal about once in 10^18 comparisons.
PRIME = np.uint64(2**31 - 1)
BASES = (np.uint64(1_103_515_245), np.uint64(716_387_521))
#: Texts are searched together up to about so many bytes, which keeps arrays in a core's cache.
SEARCHED_BYTES = 500_000
RUNS = "array<struct<start: long, length: long, period: long>>"


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``; ``size`` is a power of two."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        step = out[-1] * np.uint64(base) % PRIME
        out = np.concatenate([out, out * step % PRIME])
    return out


@cache
def _smallest_factors(size: int) -> np.ndarray:
    """The smallest prime factor of each number below ``size``."""
    out = np.arange(size)
    for n in range(2, int(size**0.5) + 1):
        if out[n] == n:
            own = out[n * n :: n]
            own[own == np.arange(n * n, size, n)] = n
    return out


class Stretches:
    """Compares stretches of a sequence of numbers."""

    def __init__(self, words: np.ndarray):
        size = 1 << len(words).bit_length()
        values = (words.astype(np.uint64) * np.uint64(2_654_435_761) + np.uint64(97)) % PRIME
        self.powers = [_powers(int(b), size) for b in BASES]
        self.sums = [np.concatenate([[np.uint64(0)], np.cumsum(values * p[: len(words)] % PRIME)]) for p in self.powers]

    def equal(self, one: np.ndarray, two: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` numbers from ``one`` on equal those from ``two`` on; ``two`` lies behind ``one``."""
        same = np.ones(len(one), bool)
        for sums, powers in zip(self.sums, self.powers, strict=True):
            left, right = (sums[one + length] - sums[one]) % PRIME, (sums[two + length] - sums[two]) % PRIME
            same &= left * powers[two - one] % PRIME == right
        return same

    def z(self, one: np.ndarray, shift: np.ndarray, most: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many numbers from ``one`` on (or before it) equal those ``shift`` places behind, up to ``most``."""
        low, high = np.zeros(len(one), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            start = one - middle if backwards else one
            same = self.equal(start, start + shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def fragments(words: np.ndarray, first: np.ndarray, end: np.ndarray, least_words: int, least_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Periods, starts and ends of what each tile knows of runs.

    ``first`` and ``end`` give for each word where its text begins and ends.  A fragment lies between two places where
    the words equal those one period later.  Periods that are multiples of a shorter one are left out.
    """
    stretches = None
    longest = int((end - first).max(initial=0))
    octave = 1
    while octave * least_repeats <= longest:
        step = (least_repeats - 1) * octave
        boundary = np.arange(0, len(words), step)
        boundary = boundary[end[boundary] - first[boundary] >= octave * least_repeats]
        # A run goes on next to the boundary, so most periods are ruled out by a few words.
        ahead = np.lib.stride_tricks.sliding_window_view(np.append(words, np.full(2 * octave, -1)), octave)[boundary + octave]
        row, column = np.nonzero(ahead == words[boundary][:, None])
        at, period = boundary[row], column + octave
        inside = at + period < end[at]
        at, period = at[inside], period[inside]
        after = np.minimum(at + 1, len(words) - 1)
        later = np.minimum(after + period, len(words) - 1)
        near = (words[after] == words[later]) | ((at > first[at]) & (words[at - 1] == words[at + period - 1]))
        at, period = at[near], period[near]
        if len(at):
            stretches = stretches or Stretches(words)
            back, ahead_ = np.minimum(at - first[at], step), np.minimum(end[at] - period - at, step)
            low, high = at - stretches.z(at, period, back, backwards=True), at + stretches.z(at, period, ahead_)
            # What ends within the tile is known whole; what leaves it may go on in the next one.
            whole = (low > at - step) & (high < at + step)
            enough = high - low >= np.maximum(least_words, least_repeats * period) - period
            keep = np.flatnonzero(enough | ~whole)
            keep = keep[high[keep] > low[keep]]
            low, high, period = low[keep], high[keep], period[keep]
            rest, primitive = period.copy(), np.ones(len(period), bool)
            factors = _smallest_factors(1 << (2 * octave).bit_length())
            while (rest > 1).any():
                factor = factors[rest]
                shorter = np.where(rest > 1, period // np.maximum(factor, 1), period)
                primitive &= ~((rest > 1) & stretches.equal(low, low + shorter, period - np.where(rest > 1, shorter, 0)) & (rest > 1))
                rest = np.where(rest > 1, rest // np.maximum(factor, 1), rest)
            yield period[primitive], low[primitive], high[primitive]
        octave *= 2


def _search(least_words: int, least_repeats: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SEARCHED_BYTES):
            numbers: dict[bytes, int] = defaultdict(count().__next__)
            texts = [t.split() if t else [] for t in batch["text"].cast(pa.binary()).to_pylist()]
            sizes = np.array([len(t) for t in texts], np.int64)
            words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
            ends = np.cumsum(sizes)
            first, end = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
            keys = batch["key"]
            for period, low, high in fragments(words, first, end, least_words, least_repeats):
                text = np.searchsorted(ends, low, side="right")
                yield pa.record_batch({"key": keys.take(pa.array(text)), "period": period, "low": low - first[low], "high": high - first[low]})

    return run


def periodic_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """``key, runs``: the runs of each text that has any, by start and period.

    Words end at space, tab, line feed, vertical tab, form feed and carriage return.  ``key`` is
    :func:`~sparkveil.llm.repeated_passages.text_key` of the column ``text``, so equal texts share one row.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")
    ready(docs)
    texts = docs.select(text_key().alias("key"), "text")
    found = texts.mapInArrow(_search(least_words, least_repeats), "key binary, period long, low long, high long").distinct()
    order = Window.partitionBy("key", "period").orderBy("low", "high")
    before = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("low") <= F.col("_before"), 0).otherwise(1)).over(order)
    stitched = found.withColumn("_before", before).withColumn("_stretch", stretch).groupBy("key", "period", "_stretch").agg(F.min("low").alias("start"), F.max("high").alias("high"))
    length = F.col("high") - F.col("start") + F.col("period")
    return (
        stitched.select("key", "start", length.alias("length"), "period")
        .where(F.col("length") >= F.greatest(F.lit(least_words), least_repeats * F.col("period")))
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
        .withColumn("runs", F.transform("runs", lambda r: F.struct(r.start.alias("start"), r.length.alias("length"), r.period.alias("period"))))
    )


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        out = []
        for text, runs in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["runs"].to_pylist(), strict=True):
            words, parts, at = text.split() if text else [], [], 0
            for start, stop in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs):
                parts += words[at:start]
                at = max(at, stop)
            out.append(b" ".join(parts + words[at:]))
        yield batch.append_column("collapsed", pa.array(out, pa.binary()).cast(pa.string()))


def collapse_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text with only the first period of each run left.

    A word stays unless some run holds it behind that run's first period; words are joined by one space.  A null or
    empty text has no runs and collapses to an empty one.  Repeated rows stay.  Columns named ``runs`` or ``collapsed``
    are replaced; others pass unchanged.
    """
    docs = docs.drop("runs", "collapsed")
    runs = periodic_runs(docs, least_words, least_repeats).withColumnRenamed("key", "_key")
    found = docs.withColumn("_key", text_key()).join(runs, "_key", "left").drop("_key").withColumn("runs", F.coalesce("runs", F.expr(f"cast(array() as {RUNS})")))
    return found.mapInArrow(_collapse, T.StructType([*found.schema, T.StructField("collapsed", T.StringType())]))


def longest_run(runs: str) -> Column:
    """The longest run as ``start, length, period``; of equally long ones the first, then the one with the shorter period.

    Null without runs.
    """
    best = F.array_max(F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    return F.when(F.size(runs) > 0, F.struct((-best.start).alias("start"), best.length.alias("length"), (-best.period).alias("period")))
