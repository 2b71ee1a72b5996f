"""Group people so that their shared traits single nobody out.

The traits (an age, a date) are cut recursively into ranges.  A group is cut where both halves keep at least ``k``
persons, as evenly as possible, until no such cut is left.  Large groups are cut by Spark jobs: one aggregation per
level gives, for each possible cut, how many persons have a row on either side of it.  Groups that fit in a task are
then finished there.  Both follow the same rule, so their sizes only decide where the work is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkveil.session import ship_package

#: Stands for a missing trait, which sorts below all others.
MISSING = -(2**31)


def best_cut(person: np.ndarray, traits: np.ndarray, k: int) -> tuple[int, int] | None:
    """The trait and value after which a group splits most evenly, or None if no cut leaves ``k`` persons on both sides."""
    _, person = np.unique(person, return_inverse=True)
    persons, best = person.max() + 1, (k - 1, 0, 0)
    for trait, values in enumerate(traits):
        low, high = np.full(persons, np.iinfo(np.int64).max), np.full(persons, np.iinfo(np.int64).min)
        np.minimum.at(low, person, values)
        np.maximum.at(high, person, values)
        at = np.unique(values)
        fewer = np.minimum(np.searchsorted(np.sort(low), at, side="right"), persons - np.searchsorted(np.sort(high), at, side="right"))
        if fewer.max() > best[0]:
            best = int(fewer.max()), trait, int(at[fewer.argmax()])
    return best[1:] if best[0] >= k else None


def split_fully(person: np.ndarray, traits: np.ndarray, k: int) -> np.ndarray:
    """The number of the final group that each row falls in."""
    part, groups = np.zeros(len(person), np.int64), 0
    waiting = [np.arange(len(person))]
    while waiting:
        rows = waiting.pop()
        cut = best_cut(person[rows], traits[:, rows], k)
        if cut is None:
            part[rows] = groups
            groups += 1
        else:
            above = traits[cut[0], rows] > cut[1]
            waiting += [rows[above], rows[~above]]
    return part


def _cuts(rows: DataFrame, traits: list[str], k: int) -> DataFrame:
    """``group, trait, value``: where each group is cut next; groups that cannot be cut are left out."""
    spans = rows.groupBy("group", "person").agg(*[F.struct(F.min(t).alias("low"), F.max(t).alias("high")).alias(t) for t in traits])
    ends = [F.struct(F.lit(i).alias("trait"), F.col(t)[side].alias("value"), F.lit(side == "low").alias("is_low")) for i, t in enumerate(traits) for side in ("low", "high")]
    per_value = spans.select("group", F.explode(F.array(*ends)).alias("end")).groupBy("group", "end.trait", "end.value").agg(
        F.count_if("end.is_low").alias("lows"), F.count_if(~F.col("end.is_low")).alias("highs")
    )
    # One row per distinct value of a trait, so these windows stay small however many people there are.
    up_to = Window.partitionBy("group", "trait").orderBy("value")
    above = F.sum("highs").over(Window.partitionBy("group", "trait")) - F.sum("highs").over(up_to)
    fewer = per_value.select("group", "trait", "value", F.least(F.sum("lows").over(up_to), above).alias("fewer")).where(F.col("fewer") >= k)
    best = F.max(F.struct("fewer", (-F.col("trait")).alias("trait"), (-F.col("value")).alias("value")))
    return fewer.groupBy("group").agg(best.alias("best")).select("group", (-F.col("best.trait")).alias("trait"), (-F.col("best.value")).alias("cut"))


def join_groups(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Join rows with a short list of groups.

    The list goes to the rows: dealt out by group, all rows of a large group would meet in one task.
    """
    return rows.join(F.broadcast(groups), "group", how)


def one_group_per_task(rows: DataFrame) -> DataFrame:
    """The same rows, each group in a partition of its own, so that a task's memory depends on the size of one group only."""
    numbers = rows.select("group").distinct().withColumn("task", F.row_number().over(Window.orderBy("group")) - 1).checkpoint(eager=True)
    return join_groups(rows, numbers, "inner").repartitionById(max(numbers.count(), 1), "task").drop("task")


def group_people(rows: DataFrame, person: str, traits: list[str], k: int, rows_per_task: int = 200_000) -> DataFrame:
    """``person``, ``traits`` and, for each trait, ``<trait>_from`` and ``<trait>_to``: the range of the row's group.

    One row per distinct person and traits; the traits are whole numbers.  A missing trait sorts below all others and
    stands as null in ranges.  Rows without a person count as one person together.  Every group holds at least ``k``
    persons and cannot be cut in two that both do.  With fewer than ``k`` persons in all, the result is empty.
    ``rows_per_task`` says up to which size a group is finished in one task, and never changes what holds for groups.
    """
    spark = rows.sparkSession
    ship_package(spark)
    known = [F.coalesce(F.col(t).cast("long"), F.lit(MISSING)).alias(t) for t in traits]
    id_ = F.struct(F.col(person).isNull().alias("none"), F.coalesce(F.col(person).cast("string"), F.lit("")).alias("id")).alias("person")
    waiting = rows.select(id_, *known).distinct().withColumn("group", F.lit("")).checkpoint(eager=True)
    if waiting.select("person").distinct().limit(k).count() < k:
        waiting = waiting.limit(0)
    final: list[DataFrame] = []  # groups too large for a task that cannot be cut, level by level
    small: list[DataFrame] = []
    while True:
        large = waiting.groupBy("group").count().where(F.col("count") > rows_per_task).select("group").checkpoint(eager=True)
        small.append(join_groups(waiting, large, "left_anti"))
        if large.isEmpty():
            break
        waiting = join_groups(waiting, large, "left_semi")
        cut = join_groups(waiting, _cuts(waiting, traits, k), "left").checkpoint(eager=True)
        final.append(cut.where("trait IS NULL").drop("trait", "cut"))
        above = F.get(F.array(*traits), F.col("trait")) > F.col("cut")
        waiting = cut.where("trait IS NOT NULL").withColumn("group", F.concat("group", F.when(above, "1").otherwise("0"))).drop("trait", "cut")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            names = batch["group"].to_pylist()
            start = 0
            for i, name in enumerate(names):
                if i == start and held and held[0]["group"][0].as_py() != name or i > start and names[i - 1] != name:
                    if i > start:
                        held.append(batch.slice(start, i - start))
                    yield whole(held)
                    held, start = [], i
            held.append(batch.slice(start))
        if held:
            yield whole(held)

    def whole(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids = table["person"].combine_chunks().field("id").to_numpy(zero_copy_only=False)
        ids = np.where(table["person"].combine_chunks().field("none").to_numpy(zero_copy_only=False), "n", np.char.add("p", ids.astype(str)))
        part = split_fully(ids, np.array([table[t].to_numpy() for t in traits]), k)
        names = pa.array([f"{table['group'][0].as_py()}/{p}" for p in part.tolist()], pa.string())
        return table.set_column(table.column_names.index("group"), "group", names).to_batches()[0]

    unfinished = small[0]
    for more in small[1:]:
        unfinished = unfinished.unionByName(more)
    grouped = one_group_per_task(unfinished).sortWithinPartitions("group").mapInArrow(finish, unfinished.schema)
    for more in final:
        grouped = grouped.unionByName(more)
    grouped = grouped.checkpoint(eager=True)

    def shown(value: Column) -> Column:
        return F.nullif(value, F.lit(MISSING).cast("long"))

    ranges = grouped.groupBy("group").agg(
        F.count_distinct("person").alias("persons"),
        *[f(t).alias(f"{t}_{end}") for t in traits for f, end in ((F.min, "from"), (F.max, "to"))],
    )
    least = ranges.agg(F.min("persons")).first()[0]
    if least is not None and least < k:
        raise RuntimeError(f"a group holds {least} persons, fewer than {k}")
    return grouped.join(ranges, "group").select(
        F.when(~F.col("person.none"), F.col("person.id")).alias(person), *[shown(F.col(t)).alias(t) for t in traits],
        *[shown(F.col(f"{t}_{end}")).alias(f"{t}_{end}") for t in traits for end in ("from", "to")],
    )
