"""Mask one CSV file of any size into one CSV file in the same order."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions.csv_records import NA_TOKENS, split_records
from sparkveil.functions.text import apply_method
from sparkveil.operators.uploads import csv_field, header_names, inferred_kind, text_as, type_counts
from sparkveil.session import job_dir
from sparkveil.sources.large_csv import read_records, write_one_file


@F.pandas_udf(T.ArrayType(T.StringType()))
def record_fields(records: pd.Series) -> pd.Series:
    """The fields of each record; null for a blank line."""
    return records.map(lambda text: next(split_records(text))[3])


def mask_csv_file(spark: SparkSession, source: str, target: str, policy: dict[str, str], salt: str) -> DataFrame:
    """Write ``source`` to ``target`` with the columns in ``policy`` masked by their method.

    Nulls, column names and types are those of a default pandas load, and a value's text follows its column's type.
    A masked null has the text ``nan``; others are empty fields.  Returns ``row_no, start_byte, record`` for each
    record written.  ``ValueError`` is raised, and nothing is written, if the file has no header, a record has more
    fields than the header, or the policy names a column that the file lacks.
    """
    folder = job_dir(spark, "mask_csv_file")
    records = read_records(spark, source).withColumn("fields", record_fields("text")).where("fields IS NOT NULL").drop("text")
    records.write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    header = records.orderBy("block", "no").limit(1).select(F.lit(0).alias("upload_id"), F.lit("header").alias("kind"), "fields", "block", "no")
    first = header.collect()
    if not first:
        raise ValueError(f"{source} has no header")
    names = [r.final_name for r in header_names(spark.createDataFrame(first, header.schema)).orderBy("position").collect()]
    if missing := sorted(set(policy) - set(names)):
        raise ValueError(f"policy names columns the file lacks: {missing}")

    data = records.where((F.col("block") != first[0].block) | (F.col("no") != first[0].no))
    raw = [F.get("fields", F.lit(i)) for i in range(len(names))]
    values = [F.when(v.isin(*NA_TOKENS), F.lit(None)).otherwise(v) for v in raw]
    facts = data.agg(F.coalesce(F.max(F.size("fields")), F.lit(0)).alias("widest"), *[c for i, v in enumerate(values) for c in type_counts(v, f"_{i}")])
    kinds = facts.select("widest", *[c.alias(f"{n}_{i}") for i in range(len(names)) for n, c in zip(("kind", "booleans"), inferred_kind(f"_{i}"), strict=True)]).first()
    if kinds.widest > len(names):
        raise ValueError(f"{source} has a record of {kinds.widest} fields under a header of {len(names)}")

    def written(i: int, name: str):
        text = text_as(values[i], F.lit(kinds[f"kind_{i}"]), F.lit(kinds[f"booleans_{i}"]))
        return csv_field(apply_method(text, T.StringType(), policy[name], salt) if name in policy else text)

    masked = data.select("block", "no", F.concat_ws(",", *[written(i, n) for i, n in enumerate(names)]).alias("text"))
    titles = spark.createDataFrame([(names,)], "names array<string>").select(
        F.lit(first[0].block).alias("block"), F.lit(first[0].no).alias("no"), F.concat_ws(",", F.transform("names", csv_field)).alias("text")
    )
    titles.union(masked).write.parquet(f"{folder}/masked")
    return write_one_file(spark.read.parquet(f"{folder}/masked"), target)
