"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens (words) raised to an exponent and normalised: 1 keeps
the natural mix and 0 gives all sources the same weight.  The exponent is found by bisection, as
flat as a limit on repetition allows, or just flat enough to reach an entropy.  The weights are then
realised on blocks: each pass over a source is a fresh permutation of its blocks, and the last pass
stops where the source's token budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkveil.llm.groups import stored

#: Blocks that each source is dealt into; so block tables hold this many rows a source, at any size.
BLOCKS = 64


def _even(*values: object) -> Column:
    """A repeatable even number in [0, 1) drawn from the values."""
    return F.pmod(F.xxhash64(*[v if isinstance(v, Column) else F.lit(v) for v in values]), F.lit(1 << 40)) / float(1 << 40)


def _block() -> Column:
    return F.floor(_even("block", F.col("doc_id")) * BLOCKS).cast("int")


def find_exponent(sources: DataFrame, max_repeats: float, entropy: float | None, budget: float | None) -> tuple[float, float]:
    """The exponent, and the tokens of the whole mix, for ``sources`` with a positive ``tokens`` column.

    Each step of the bisection is one aggregation, so the number of sources has no limit.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    share = F.col("tokens") / F.lit(float(total))

    def measure(exponent: float) -> tuple[float, float, float]:
        """Entropy of the weights, tokens of the mix, and the most often that a source is repeated."""
        power = F.pow(share, F.lit(exponent))
        norm, slope, least, most = sources.agg(
            F.sum(power), F.sum(power * F.log(power)), F.min(power / share), F.max(power / share)
        ).first()
        size = budget or total * norm / least
        return math.log(norm) - slope / norm, size, most / norm * size / total

    def flat_enough(exponent: float) -> bool:
        found, _, repeats = measure(exponent)
        return found >= entropy if entropy is not None else repeats > max_repeats

    # ``flat_enough`` holds below the sought exponent and not above it.
    low, high = 0.0, 1.0
    if not flat_enough(low):
        high = low
    while high - low > 1e-4:
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    exponent = low if entropy is not None else high
    return exponent, measure(exponent)[1]


def mixing_plan(docs: DataFrame, max_repeats: float, entropy: float | None, budget: float | None) -> DataFrame:
    """Which blocks each pass takes: ``source, block, pass, part, mix_order``.

    ``part`` is the share of the block's documents taken, below 1 only where a budget ends.
    ``mix_order`` runs from 0 to 1 over each source's blocks, so sorting all documents by it
    interleaves the sources at their weights from start to end.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("double")
    blocks = stored(docs.groupBy("source", _block().alias("block")).agg(F.sum(tokens).alias("tokens")), "mixing_blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    worded = stored(sources.where("tokens > 0"), "mixing_sources")
    if worded.isEmpty():
        weighted = sources.withColumn("repeats", F.lit(1.0))
    else:
        exponent, size = find_exponent(worded, max_repeats, entropy, budget)
        norm = worded.agg(F.sum(F.pow("tokens", F.lit(exponent)))).first()[0]
        repeats = F.when(F.col("tokens") > 0, size * F.pow("tokens", F.lit(exponent)) / norm / F.col("tokens")).otherwise(1.0)
        weighted = sources.withColumn("repeats", F.round(repeats, 9))
    weighted = weighted.withColumnRenamed("tokens", "source_tokens").withColumnRenamed("source", "_source")
    passes = (
        blocks.join(weighted, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("repeats").cast("int"), F.lit(1)) - 1)))
        .withColumn("_place", _even("order", F.col("source"), F.col("pass"), F.col("block")))
    )
    before = Window.partitionBy("source", "pass").orderBy("_place", "block").rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("tokens").over(before), F.lit(0.0))
    left = F.least(F.lit(1.0), F.col("repeats") - F.col("pass")) * F.col("source_tokens") - F.col("_used")
    part = F.when(F.col("tokens") > 0, F.least(F.lit(1.0), left / F.col("tokens"))).otherwise((F.col("pass") == 0).cast("double"))
    order = (F.col("pass") * F.col("source_tokens") + F.col("_used")) / F.greatest(F.col("repeats") * F.col("source_tokens"), F.lit(1.0))
    return (
        passes.withColumn("_used", used)
        .withColumn("part", F.when(part > 1 - 1e-6, 1.0).otherwise(part))
        .where("part > 1e-6")
        .select("source", "block", "pass", "part", order.alias("mix_order"))
    )


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, budget: float | None = None) -> DataFrame:
    """``docs`` in the mix: each row once per pass that takes it, with ``pass`` (from 0) and ``mix_order``.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  The exponent is the flattest one that repeats no source
    more than ``max_repeats`` times or, if ``entropy`` (in nats) is given, the nearest to the natural mix
    that reaches it.  ``budget`` is the size of the mix in words; by default it is the least at which
    every source is used in full, so no document is left out.  Sorting by ``mix_order`` gives the
    training order.  A null source is a source of its own.  Texts that are null or without words
    count no tokens and come once.  Columns of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("pass", "mix_order")
    plan = stored(mixing_plan(docs, max_repeats, entropy, budget), "mixing_plan")
    plan = plan.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "pass", F.col("part").alias("_part"), "mix_order")
    placed = docs.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (_block() == F.col("_block")))
    taken = (F.col("_part") >= 1) | (_even("part", F.col("pass"), F.col("doc_id")) < F.col("_part"))
    return placed.where(taken).select(*[docs[c] for c in docs.columns], "pass", "mix_order")
