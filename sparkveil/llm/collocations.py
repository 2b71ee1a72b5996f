"""Phrases whose words belong together, mined shard by shard and then counted exactly.

Texts are split at punctuation and line ends into pieces, and those into words.  A phrase is two to ``longest`` words
in a row within a piece.  Everything is counted per language.

A phrase that ``support`` places hold in all has at least ``support / shards`` of them in one shard.  So each shard is
mined completely at that lower support, first for words and pairs, then for longer phrases made of frequent pairs.
The union of what any shard finds frequent holds every phrase looked for, and some others.  A last pass counts exactly
these in all texts, word for word.  Only the mining works on hashes: equal hashes can add a candidate, never hide one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pandas.util import hash_array
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkveil.llm.groups import bit_set, group_bounds, pieces, ready, stored, whole_groups

#: Bits that hold the hashes of phrases worth counting: 16 MB, whatever the corpus.
#: A fuller set lets more rare phrases through to the exact count, and never drops a frequent one.
SLOT_BITS = 27
#: Number of shards, each mined by many tasks; fewer shards are mined at a higher support.
SHARDS = 3
#: Texts are read together up to about so many bytes, and phrases counted per lot before they are shuffled.
COUNTED_BYTES = 10_000_000
#: Byte that stands for the end of a piece. UTF-8 text never holds it.
BREAK = b"\xff"
#: Lower-cases A-Z and turns what ends a piece into BREAK.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else 0xFF if c in b".,;:!?\n\v\f\r" else c for c in range(256))


def _numbered(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words only, and each word's hash, which is the same in every task."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    ids = coded.indices.to_numpy().astype(np.int64)
    return ids, hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[ids]


def _read(batches: Iterable[pa.RecordBatch], longest: int) -> Iterator[tuple[str, list[bytes], np.ndarray, list[np.ndarray], list[np.ndarray]]]:
    """Language, words, their numbers, and for each phrase length the phrases' hashes and which of them lie within a piece."""
    for batch in pieces(batches, "text", COUNTED_BYTES):
        for lang in batch["lang"].unique().to_pylist():
            texts = batch.filter(pa.compute.equal(batch["lang"], lang))["text"].cast(pa.binary()).to_pylist()
            words = (BREAK + BREAK.join(t for t in texts if t) + BREAK).translate(LETTERS).replace(BREAK, b" \xff ").split()
            ids, own = _numbered(words)
            inside = ids != ids[0]  # the first word is a BREAK
            phrase = own ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
            phrases, whole = [phrase], [inside]
            for more in range(1, longest):
                phrase = phrase[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[more:]
                phrase ^= phrase >> np.uint64(31)
                phrases.append(phrase)
                whole.append(whole[-1][:-1] & inside[more:])
            yield lang, words, ids, phrases, whole


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _pairs_frequent(bits: np.ndarray, phrases: list[np.ndarray], whole: list[np.ndarray]) -> list[np.ndarray]:
    """For each phrase length, the phrases all of whose word pairs may be frequent."""
    pair = whole[1] & _has(bits, phrases[1])
    out = [whole[0], pair]
    for _ in phrases[2:]:
        out.append(out[-1][:-1] & pair[len(pair) - len(out[-1]) + 1 :])
    return out


def _mine(longest: int, shards: int, bits: int, pairs: Broadcast | None):
    """Hashes of phrases with their counts in a shard: words and pairs, or longer phrases if ``pairs`` are known.

    The first ``bits`` bits of a hash name its bucket, and the next 32 are kept: one packed row for each bucket.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same partition holds the same rows whenever its task is run again.
        shard = TaskContext.get().partitionId() % shards
        buckets = 1 << bits
        bounds = np.arange(1, buckets, dtype=np.uint64) << np.uint64(64 - bits)
        for _, _, _, phrases, whole in _read(batches, longest if pairs else 2):
            if pairs:
                whole = _pairs_frequent(np.frombuffer(pairs.value, np.uint8), phrases, whole)[2:]
                phrases = phrases[2:]
            found, places = np.unique(np.concatenate([p[w] for p, w in zip(phrases, whole, strict=True)]), return_counts=True)
            cuts = [0, *np.searchsorted(found, bounds).tolist(), len(found)]
            found = (found >> np.uint64(32 - bits)).astype(np.uint32)
            parts = [(i, found[a:b].tobytes(), places[a:b].astype(np.int32).tobytes()) for i, (a, b) in enumerate(pairwise(cuts)) if a < b]
            yield pa.record_batch({
                "bucket": pa.array([i for i, _, _ in parts], pa.int32()), "shard": np.full(len(parts), shard, np.int32),
                "phrases": pa.array([p for _, p, _ in parts], pa.binary()), "places": pa.array([c for _, _, c in parts], pa.binary()),
            })

    return run


def _frequent(least: int, bits: int):
    """Slots of the phrases that some shard holds in ``least`` places, from packed rows sorted by bucket and shard."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", rows=1):
            group = np.asarray(table["bucket"]).astype(np.int64) << 32 | np.asarray(table["shard"])
            for first, stop in pairwise(group_bounds(group).tolist()):
                part = table.slice(first, stop - first)
                phrase = np.frombuffer(b"".join(part["phrases"].to_pylist()), np.uint32)
                places = np.frombuffer(b"".join(part["places"].to_pylist()), np.int32)
                order = np.argsort(phrase)
                phrase = phrase[order]
                starts = group_bounds(phrase)[:-1]
                total = np.add.reduceat(places[order], starts) if len(phrase) else places
                kept = phrase[starts[total >= least]] if len(phrase) else phrase
                yield pa.record_batch({"slot": (group[first] >> 32 << 32 | kept.astype(np.int64)) >> (bits + 32 - SLOT_BITS)})

    return run


def _count(longest: int, kept: Broadcast):
    """Exact counts of the candidates in each lot; the empty phrase counts all words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(kept.value, np.uint8)
        for lang, words, ids, phrases, whole in _read(batches, longest):
            yield pa.record_batch({"lang": [lang], "phrase": [""], "words": np.zeros(1, np.int32), "places": np.array([whole[0].sum()], np.int64)})
            paired = _pairs_frequent(bits, phrases, whole)
            same = ids  # equal numbers for equal phrases, so that no two phrases are counted as one
            for size, (hashed, fits) in enumerate(zip(phrases, paired, strict=True), 1):
                at = np.flatnonzero(fits & _has(bits, hashed))
                if size == 1:
                    named = same
                else:
                    # phrases of this length start with one of the length before, which is numbered already
                    named = np.full(len(hashed), -1, np.int64)
                    key = (same[at] << 32) | ids[at + size - 1]
                    named[at] = np.unique(key, return_inverse=True)[1]
                    at = at[same[at] >= 0]
                _, first, places = np.unique(named[at], return_index=True, return_counts=True)
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(first), pa.string()),
                    "phrase": pa.array([b" ".join(words[i : i + size]) for i in at[first].tolist()], pa.binary()).cast(pa.string()),
                    "words": np.full(len(first), size, np.int32), "places": places.astype(np.int64),
                })
                same = named

    return run


def phrase_counts(docs: DataFrame, support: int = 30, longest: int = 4, shards: int = SHARDS) -> DataFrame:
    """``lang, phrase, words, places``: all words and phrases that at least ``support`` places hold.

    The empty phrase, of no words, says how many words its language has in all.
    """
    spark = ready(docs)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    local = -(-support // shards)  # one of the shards holds at least this many of the places
    # A bucket for each task that counts; at most so many that a packed row is worth its while.
    bits = min(14, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())

    def mined(pairs: Broadcast | None) -> DataFrame:
        found = texts.mapInArrow(_mine(longest, shards, bits, pairs), "bucket int, shard int, phrases binary, places binary")
        return found.repartition("bucket").sortWithinPartitions("bucket", "shard").mapInArrow(_frequent(local, bits), "slot long")

    kept = bit_set(mined(None), 2**SLOT_BITS)
    if longest > 2:
        more = bit_set(mined(spark.sparkContext.broadcast(kept)), 2**SLOT_BITS)
        kept = (np.frombuffer(kept, np.uint8) | np.frombuffer(more, np.uint8)).tobytes()
    counted = texts.mapInArrow(_count(longest, spark.sparkContext.broadcast(kept)), "lang string, phrase string, words int, places long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("places").alias("places")).where((F.col("places") >= support) | (F.col("words") == 0))


def _part(first: Column, size: Column) -> Column:
    """``size`` words of the phrase from word ``first`` on, the first being 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, covered_percent: int = 80, top: int = 2000, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most, as ``lang, rank, phrase, a, l, r, n, score``.

    Cutting a phrase after its first k words leaves two parts, with ``l`` and ``r`` places; ``a`` is the phrase's own
    count and ``n`` the language's words.  The score is two million times ``a`` divided by ``l + r``, rounded down, at the
    cut where that is lowest.  A phrase is left out if a longer one that holds it has ``covered_percent`` of its places.
    Null texts count as empty ones, null languages as ``und``; repeated rows count as often as they stand there.
    Without texts the result is empty.  Equal scores are ranked by ``a``, then by the phrase's bytes.
    """
    counts = stored(phrase_counts(docs, support, longest, shards), "phrase_counts")
    phrases = counts.where("words > 1").withColumnRenamed("places", "a")
    inner = phrases.select(
        "lang", "a", F.explode(F.expr("flatten(transform(sequence(1, words), i -> transform(sequence(1, words - i + 1), k -> struct(i as first, k as size))))")).alias("cut"), "phrase", "words",
    ).where("cut.size > 1 and cut.size < words")
    covered = inner.select("lang", _part(F.col("cut.first"), F.col("cut.size")).alias("phrase"), F.col("a").alias("_longer")).groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    left = phrases.join(covered, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_longer").cast("decimal(20,0)") < covered_percent * F.col("a").cast("decimal(20,0)"), F.lit(True)))

    cuts = left.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    part = counts.where("words > 0").select("lang", F.col("phrase").alias("_part"), F.col("places"))
    cuts = cuts.withColumn("_part", _part(F.lit(1), F.col("k"))).join(part.withColumnRenamed("places", "l"), ["lang", "_part"]).drop("_part")
    cuts = cuts.withColumn("_part", _part(F.col("k") + 1, F.col("words") - F.col("k"))).join(part.withColumnRenamed("places", "r"), ["lang", "_part"]).drop("_part")
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Each part of a language gives its first phrases before the language's are ranked together.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    near = lowest.withColumn("_share", share).withColumn("_place", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*best))).where(F.col("_place") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("places").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
