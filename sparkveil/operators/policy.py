"""Masking policy: resolve rules into the one method in force per table column.

Rules arrive as rows ``(rule_id, table_name, column_name, method, set_at)``.  A rule is
valid when its table is known, its column exactly names a column of that table (case
matters) and its method is exactly one of the four labels (case and padding matter).
Among valid rules of one column the latest ``set_at`` wins; a tie goes to the larger
``rule_id``.  The rules table is small, but nothing here assumes it: resolution is an
aggregation, and only the resolved policy (at most one row per column) reaches the
Spark driver when a table is anonymized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.functions.text import METHODS


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name)`` for every column of the given tables (schema only)."""
    rows = [(name, col) for name, df in tables.items() for col in df.columns]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def classify_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid rule, else why it cannot be applied."""
    known_tables = catalog.select("table_name").distinct().withColumn("_table_known", F.lit(True))
    known_columns = catalog.withColumn("_column_known", F.lit(True))
    # The catalog has one row per column of the named tables, so broadcasting it is bounded.
    tagged = (
        rules.join(F.broadcast(known_tables), "table_name", "left")
        .join(F.broadcast(known_columns), ["table_name", "column_name"], "left")
    )
    reason = (
        F.when(F.col("_table_known").isNull(), F.lit("unknown_table"))
        .when(F.col("_column_known").isNull(), F.lit("unknown_column"))
        .when(~F.col("method").isin(*METHODS), F.lit("unknown_method"))
    )
    return tagged.withColumn("reason", reason).drop("_table_known", "_column_known")


def policy_rejects(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per rule that cannot be applied, with its reason."""
    return (
        classify_rules(rules, catalog)
        .where(F.col("reason").isNotNull())
        .select("rule_id", "table_name", "column_name", "method", "reason")
    )


def effective_policy(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per ruled column: the method of its latest valid rule."""
    latest = F.max(F.struct("set_at", "rule_id", "method")).alias("latest")
    return (
        classify_rules(rules, catalog)
        .where(F.col("reason").isNull())
        .groupBy("table_name", "column_name")
        .agg(latest)
        .select("table_name", "column_name", F.col("latest.method").alias("method"), F.col("latest.rule_id").alias("rule_id"))
    )


def policy_for(policy: DataFrame, table_name: str) -> dict[str, str]:
    """The resolved policy of one table as ``{column: method}``.

    The resolved policy has at most one row per column of the table, so collecting it is
    bounded by the table's width, not its length.
    """
    rows = policy.where(F.col("table_name") == table_name).select("column_name", "method").collect()
    return {r["column_name"]: r["method"] for r in rows}
