"""Release the visit log continuously under the effective masking policy.

The policy is resolved once when the stream starts.  Rows go through the same single
projection as the batch release and are appended by the parquet file sink, whose commit
log makes output exactly-once: a restart from the checkpoint neither loses nor repeats
rows.  There is no watermark or state, so late rows are released whenever they arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkveil.operators.anonymize import anonymize
from sparkveil.operators.policy import column_catalog, effective_policy, policy_for
from sparkveil.streaming.common import run_available


def release_stream(
    spark: SparkSession, stream: DataFrame, table: str, rules: DataFrame, catalog_tables: dict[str, DataFrame],
    salt: str, out_root: str,
) -> DataFrame:
    """Run the masked release of ``stream`` into ``out_root`` until caught up; return the released rows."""
    policy = policy_for(effective_policy(rules, column_catalog(spark, catalog_tables)), table)
    released = anonymize(stream, policy, salt)
    out = os.path.join(out_root, "released")
    run_available(released.writeStream.format("parquet").option("path", out).outputMode("append"),
                  os.path.join(out_root, "checkpoint"))
    return spark.read.parquet(out)


def stream_visit_anonymize(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Release the visit log as a stream under the effective masking policy; return the released rows."""
    from sparkveil.plans.members import ROSTER, RULES, TOOL_SALT, VISITS
    from sparkveil.session import job_dir
    from sparkveil.streaming.common import table_stream
    from sparkveil.tables import read_table

    tables = {ROSTER: read_table(spark, data_dir, ROSTER), VISITS: read_table(spark, data_dir, VISITS)}
    root = out_root or job_dir(spark, "stream_visit_anonymize")
    return release_stream(spark, table_stream(spark, data_dir, VISITS), VISITS, read_table(spark, data_dir, RULES),
                          tables, TOOL_SALT, root)
