"""Every group of the released roster holds k people and cannot be cut further."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sparkveil.operators.grouping import group_people, join_groups, one_group_per_task
from sparkveil.plans import members

LOWEST = -1


def assert_groups(rows, k):
    """``rows``: person, traits and ranges, the ranges being those of the row's group."""
    groups = defaultdict(list)
    for person, traits, ranges in rows:
        groups[ranges].append((person, traits))
    for ranges, own in groups.items():
        assert len({p for p, _ in own}) >= k
        for trait in range(len(own[0][1])):
            values = sorted({t[trait] for _, t in own})
            assert ranges[trait] == (values[0], values[-1])
            for cut in values[:-1]:
                low, high = ({p for p, t in own if side(t[trait])} for side in (lambda v: v <= cut, lambda v: v > cut))
                assert len(low) < k or len(high) < k, "the group could be cut"
    return groups


@pytest.mark.parametrize("rows_per_task", [10_000, 40])
@pytest.mark.parametrize("k", [2, 5])
def test_groups_hold_k_people_and_are_as_small_as_possible(spark, k, rows_per_task):
    rng = random.Random(k)
    rows = [(rng.choice([None, *map(str, range(150))]), rng.choice([None, *range(40)]), rng.choice([None, 7, *range(100, 400)])) for _ in range(300)]
    rows += [(f"copy {i}", 50, 50) for i in range(60)] + rows[:5]
    got = group_people(spark.createDataFrame(rows, "who string, age int, day int"), "who", ["age", "day"], k, rows_per_task).collect()
    assert {(r.who, r.age, r.day) for r in got} == set(rows)
    shown = lambda v: LOWEST if v is None else v
    ranges = lambda r: tuple((shown(r[f"{t}_from"]), shown(r[f"{t}_to"])) for t in ("age", "day"))
    # Groups may share their ranges' bounds in one trait only, so a pair of ranges names one group.
    assert len(assert_groups([(r.who, (shown(r.age), shown(r.day)), ranges(r)) for r in got], k)) > 300 // (8 * k)


def test_too_few_people_give_no_rows(spark):
    rows = [("a", 1), ("a", 2), ("b", 1), (None, 3), (None, 4)]
    assert not group_people(spark.createDataFrame(rows, "who string, age int"), "who", ["age"], 4).collect()


def test_no_task_holds_more_than_one_group_or_all_of_a_large_one(spark):
    rows = spark.range(0, 4000, 1, 4).select("id", F.lit("").alias("group")).checkpoint()
    large = rows.groupBy("group").count().checkpoint()
    for how in ("left_semi", "left"):
        parts = join_groups(rows, large, how).groupBy(F.spark_partition_id().alias("part")).count().collect()
        assert [r["count"] for r in parts] == [1000] * 4
    several = one_group_per_task(rows.withColumn("group", (F.col("id") % 9).cast("string")))
    parts = several.groupBy(F.spark_partition_id().alias("part")).agg(F.count_distinct("group").alias("groups"), F.count("*").alias("rows")).collect()
    assert [r.groups for r in parts] == [1] * 9 and sum(r.rows for r in parts) == 4000


def test_released_roster(spark, sf_tiny):
    released = {r.record_id: r for r in members.release_roster_in_groups(spark, sf_tiny).collect()}
    roster = spark.read.parquet(f"{sf_tiny}/member_roster.parquet").withColumn("day", members.whole_date("joined")).collect()
    assert len(released) == len(roster) == len({r.record_id for r in roster})
    start = min(r.day for r in roster if r.day).toordinal()
    age, day = (lambda v: LOWEST if v is None else v), (lambda v: LOWEST if v is None else v.toordinal() - start)
    rows = []
    for r in roster:
        out = released[r.record_id]
        rows.append((r.member_no, (age(r.age), day(r.day)), ((age(out.age_from), age(out.age_to)), (day(out.joined_from), day(out.joined_to)))))
    assert_groups(rows, 5)


def test_dates_are_read_as_written(spark):
    texts = ["2024-02-29", "2023-02-29", "2024/2/9", "2024-2/9", "24-1-1", "", None, "soon"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, joined string").select("i", members.whole_date("joined").cast("string").alias("d")).collect()
    assert [r.d for r in sorted(got)] == ["2024-02-29", None, "2024-02-09", None, None, None, None, None]
