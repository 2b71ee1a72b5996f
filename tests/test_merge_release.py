"""Releases of merges whose rows far outnumber those of their tables."""

import os

import pytest
from pyspark.sql import functions as F

from sparkveil.plans import members
from sparkveil.session import release_dir, shared_dir
from sparkveil.sources.csv_files import latest_version, read_csv_text


def stored_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder.removeprefix("file:")) for name in names)


@pytest.mark.parametrize("job,name", [(members.merge_member_tables, "merge_members"), (members.merge_and_release_members, "merge_and_release_members")])
def test_merge_of_repeated_keys_takes_little_disk(spark, tmp_path, job, name):
    rows = spark.range(300).withColumn("member_no", F.when(F.col("id") < 5, F.concat(F.lit("M"), "id")))
    named = rows.withColumn("name", F.when(F.col("id") % 2 == 0, F.concat(F.lit("Name "), "id")))
    named.withColumnRenamed("id", "record_id").write.parquet(f"{tmp_path}/member_roster.parquet")
    visits = named.where("id <> 3").withColumn("amount", F.col("id") / 4)
    visits.withColumnRenamed("id", "visit_id").write.parquet(f"{tmp_path}/visit_log.parquet")
    before = stored_bytes(shared_dir(spark))
    merged = job(spark, str(tmp_path))
    assert merged.count() == 295 * 295 + 5
    assert stored_bytes(shared_dir(spark)) - before < 10 * merged.count()
    written = read_csv_text(spark, latest_version(spark, os.path.join(release_dir(spark, name), "release")), merged.columns)
    text = merged.select(*[F.col(c).cast("string").alias(c) for c in merged.columns])
    assert not written.exceptAll(text).count() and not text.exceptAll(written).count()
