"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkveil.llm.groups import stored


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link what surrounds each node to the smallest node around it.

    Both ways, larger neighbours move to the smallest one; one way, smaller ones do.
    """
    if both_ways:
        links = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = links.select(F.col("high").alias("node"), F.col("low").alias("next"))
    least = around.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least"))
    moved = around.join(least, "node")
    if both_ways:
        moved = moved.where("next > node").select(F.col("next").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.where("next != least").select(F.col("next").alias("high"), F.col("least").alias("low"))
        moved = moved.union(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for each id that a link names; component is the smallest id reachable.

    ``links`` has two long columns, in any direction, with repeats and self-links allowed;
    links with a null end are ignored.  Alternating large-star and small-star steps turn each
    component into a star around its smallest id in a logarithmic number of rounds.  Each
    round is written to the shared folder, so lineage stays short.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.where(a.isNotNull() & b.isNotNull() & (a != b))
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    before = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    roots = links.select(F.col("low").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
