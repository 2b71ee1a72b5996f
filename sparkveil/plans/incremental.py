"""Incremental re-release of the anonymized roster.

Each run releases the roster rows updated after the previous run's high-water mark: it writes them
as a delta folder of its own, then commits a mark that names this delta.  Only named deltas count.
A run that fails between the two leaves a delta that no mark names, and the next run releases the
same rows again.  A run without new rows commits nothing.  The released table is, per
``record_id``, its row from the newest delta; rows released earlier and unchanged are never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.operators.anonymize import anonymize
from sparkveil.operators.policy import column_catalog, effective_policy, policy_for
from sparkveil.sources.batches import committed_paths, read_batches, write_batch_once

MARK_SCHEMA = T.StructType([T.StructField("high_water", T.TimestampNTZType()), T.StructField("delta", T.StringType())])


def high_water(spark: SparkSession, root: str):
    """The committed high-water mark (None before the first run)."""
    return read_batches(spark, root, "marks", MARK_SCHEMA).agg(F.max("high_water")).first()[0]


def release_increment(
    spark: SparkSession, roster: DataFrame, rules: DataFrame, catalog: dict[str, DataFrame], root: str,
    salt: str, table: str = "member_roster", until=None,
) -> int:
    """Release rows updated after the mark (and up to ``until`` if given); returns rows written."""
    mark = high_water(spark, root)
    rows = roster if mark is None else roster.where(F.col("updated_at") > F.lit(mark))
    if until is not None:
        rows = rows.where(F.col("updated_at") <= F.lit(until))
    policy = policy_for(effective_policy(rules, column_catalog(spark, catalog)), table)
    run = len(committed_paths(spark, root, "marks"))
    delta = f"{root.rstrip('/')}/deltas/{uuid.uuid4().hex}"
    anonymize(rows, policy, salt).withColumn("_run", F.lit(run)).write.parquet(delta)
    written, newest = spark.read.parquet(delta).agg(F.count(F.lit(1)), F.max("updated_at")).first()
    if written and not write_batch_once(spark.createDataFrame([(newest, delta)], MARK_SCHEMA), root, "marks", run):
        raise RuntimeError(f"another run has released increment {run} meanwhile; run again")
    return written


def released_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Current release: per ``record_id`` the row of the newest delta holding it."""
    # One path for each run that released rows.
    deltas = [row.delta for row in read_batches(spark, root, "marks", MARK_SCHEMA).collect()]
    if not deltas:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("_run", T.IntegerType())])).parquet(*deltas)
    newest = F.row_number().over(Window.partitionBy("record_id").orderBy(F.col("_run").desc()))
    return rows.withColumn("_n", newest).where(F.col("_n") == 1).drop("_n", "_run")
