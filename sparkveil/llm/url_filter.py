"""Allow and block lists for URLs, held in cascades of Bloom filters.

A cascade answers membership exactly for every key that the corpus can ask about.  Its first filter
encodes the listed keys, the second one the corpus's other keys that the first lets through by
mistake, the third one the listed keys that the second lets through, and so on until none are left.
A key is listed if the first filter that lacks it is an even one.  The filters travel with the query
as constants, so URLs are judged where they are read: no join and no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkveil.llm.groups import stored

#: Largest filter that is sent with a query; about 40 million keys.
MOST_BYTES = 64 << 20
VERDICTS = ("block", "allow")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path.  Both are empty for null and for URLs without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rules that could fit: the host and its parent domains, each with the path's beginnings; longest first."""
    names = F.split(host, r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.struct((-F.length(d) - F.length(p)).alias("rank"), F.concat(d, p).alias("key")))))
    return F.when(host != "", F.transform(F.array_sort(keys), lambda k: k.key)).otherwise(F.array().cast("array<string>"))


class Cascade:
    """Filters over a set of keys, exact within a known universe of keys."""

    def __init__(self) -> None:
        self.filters: list[tuple[bytes, int]] = []

    def _bits(self, key: Column, level: int, size: int, hashes: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size * 8)) for i in range(hashes)]

    def add(self, keys: DataFrame, count: int, rate: float) -> None:
        """Append a filter of the ``count`` keys that lets other keys through at about the given rate."""
        hashes = max(1, round(-math.log2(rate)))
        size = max(8, math.ceil(count * hashes / math.log(2) / 8))
        if size > MOST_BYTES:
            raise ValueError(f"a list of {count} keys needs a filter of {size} bytes; the limit is {MOST_BYTES}")
        bits = F.explode(F.array(*self._bits(F.col("key"), len(self.filters), size, hashes))).alias("bit")
        rows = keys.select(bits).groupBy(F.floor(F.col("bit") / 8).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))")).alias("byte"))
        data = bytearray(size)
        for at, byte in rows.toLocalIterator():
            data[at] = byte
        self.filters.append((bytes(data), hashes))

    def _in_filter(self, key: Column, level: int) -> Column:
        data, hashes = self.filters[level]
        held = F.lit(True)
        for bit in self._bits(key, level, len(data), hashes):
            byte = F.conv(F.hex(F.substring(F.lit(data), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
            held = held & (F.get(F.array(*[F.floor(byte / (1 << i)) % 2 for i in range(8)]), (bit % 8).cast("int")) == 1)
        return held

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(~self._in_filter(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def build_cascade(universe: DataFrame) -> Cascade:
    """The cascade for ``universe``: distinct keys ``key`` with a boolean ``listed``."""
    cascade = Cascade()
    sides = [universe.where("listed").select("key"), universe.where("not listed").select("key")]
    counts = [side.count() for side in sides]
    while counts[0]:
        first = not cascade.filters
        rate = min(0.5, max(1e-6, counts[0] * math.sqrt(0.5) / max(1, counts[1]))) if first else 0.5
        cascade.add(sides[0], counts[0], rate)
        through = sides[1].where(cascade._in_filter(F.col("key"), len(cascade.filters) - 1))
        sides, counts = [through, sides[0]], [through.count(), counts[0]]
    return cascade


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``block`` or ``allow``).  A rule fits its host and all
    subdomains if the path starts with its path; the longest one decides, and of equally long ones
    the one that sorts first.  URLs that no rule fits get ``default`` and a null rule.  A rule listed under both
    verdicts blocks.  Rules with a null part are ignored.  Rows stay as they are; columns with the new
    names are replaced.
    """
    rules = rules.where("host is not null and path is not null").where(F.col("verdict").isin(*VERDICTS))
    listed = rules.select(F.concat("host", "path").alias("rule_key"), "verdict").distinct()
    # One number for each length that a rule's path has.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    host, path = url_parts(F.col(url_col))
    split = pages.withColumns({"host": host, "path": path})
    if not lengths:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = _keys(F.col("host"), F.col("path"), lengths)
    asked = stored(split.select(F.explode(keys).alias("key")).distinct(), "url_keys")
    cascades = []
    for verdict in VERDICTS:
        mine = listed.where(F.col("verdict") == verdict).select("rule_key")
        universe = asked.join(mine, F.col("key") == F.col("rule_key"), "left").select("key", F.col("rule_key").isNotNull().alias("listed"))
        cascades.append(build_cascade(stored(universe, "url_universe")))

    def code(key: Column) -> Column:
        """1 or more, the place of the key's verdict, or 0 if no rule lists it."""
        found = F.lit(0)
        for place, cascade in reversed(list(enumerate(cascades, 1))):
            found = F.when(cascade.holds(key), place).otherwise(found)
        return found

    judged = F.transform(keys, lambda k: F.struct(k.alias("key"), code(k).alias("code")))
    best = F.get(F.filter(judged, lambda k: k.code > 0), F.lit(0))
    verdict = F.get(F.array(*map(F.lit, VERDICTS)), F.col("_best.code") - 1)
    return split.withColumn("_best", best).withColumns({"rule": F.col("_best.key"), "verdict": F.coalesce(verdict, F.lit(default))}).drop("_best")
