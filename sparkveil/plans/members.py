"""Jobs over the member roster, the visit log and the masking rules.

Each job takes the session and the folder holding the tables and returns a DataFrame.
Jobs that release data also write it (a CSV folder under the shared work folder) and
return the released rows from a checkpoint, so the work is done once.  Merges return their rows
without one, as they can make far more rows than their tables hold.  Each run adds a version
to the job's release folder, and readers take the newest one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.functions.text import METHOD_KEEP2, METHOD_SHA256, NULL_TEXT, mask_prefix, salted_sha256, value_text
from sparkveil.operators.anonymize import anonymize
from sparkveil.operators.grouping import group_people
from sparkveil.operators.merge import common_columns, key_profile, merge, merge_provenance, rows_per_input_row
from sparkveil.operators.policy import column_catalog, effective_policy, policy_for, policy_rejects
from sparkveil.operators.profiling import (
    approx_distinct_per_group,
    duplicate_rows,
    free_text_phone_leaks,
    heavy_hitters,
    mask_collisions,
    prefix_mask_leaks,
    singling_out,
    token_linkage,
)
from sparkveil.session import release_dir
from sparkveil.sources.csv_files import new_version, python_text_columns, read_csv_text, write_csv
from sparkveil.tables import read_table

#: Salt the original masking tool prepends before hashing; tokens match it only with this salt.
TOOL_SALT = "password"

ROSTER, VISITS, RULES = "member_roster", "visit_log", "mask_rules"
MERGE_KEY = "member_no"

#: From this many merged rows per row of the tables, a merge is written as gzip files, which hold repeated values only once.
COMPRESS_FROM = 10


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, ROSTER), read_table(spark, data_dir, VISITS)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    roster, visits = _tables(spark, data_dir)
    return column_catalog(spark, {ROSTER: roster, VISITS: visits})


def effective_mask_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one masking method in force per table column, from the latest valid rule."""
    return effective_policy(read_table(spark, data_dir, RULES), _catalog(spark, data_dir))


def mask_policy_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masking rules that cannot be applied: unknown table, column or method label."""
    return policy_rejects(read_table(spark, data_dir, RULES), _catalog(spark, data_dir))


def _release(spark: SparkSession, df: DataFrame, job: str, extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Cut lineage once, write the release CSV (and side tables), return the released rows."""
    root = release_dir(spark, job)
    released = df.checkpoint(eager=True)
    write_csv(python_text_columns(released), new_version(os.path.join(root, "release")))
    for name, side in (extra or {}).items():
        write_csv(python_text_columns(side), new_version(os.path.join(root, name)))
    return released


def _release_merged(
    spark: SparkSession, left: DataFrame, right: DataFrame, job: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Write the merge of two tables as CSV and return its rows, each after ``finish``.

    A key's rows pair up, so a merge can outgrow any disk while its tables are small.  It is therefore
    stored once, as the CSV; the returned rows are merged again when they are read.  Values
    become text before they are paired, once per row of the tables.
    """
    compression = "gzip" if rows_per_input_row(left, right, MERGE_KEY) >= COMPRESS_FROM else "none"
    texts = merge(python_text_columns(left), python_text_columns(right), MERGE_KEY)
    write_csv(finish(texts), new_version(os.path.join(release_dir(spark, job), "release")), compression)
    return finish(merge(left, right, MERGE_KEY))


def release_with_policy(spark: SparkSession, data_dir: str, table: str, salt: str = TOOL_SALT) -> DataFrame:
    """Apply the effective masking policy to ``table``, write it as CSV with the rule rejects."""
    rules = read_table(spark, data_dir, RULES)
    catalog = _catalog(spark, data_dir)
    policy = policy_for(effective_policy(rules, catalog), table)
    released = anonymize(read_table(spark, data_dir, table), policy, salt)
    rejects = policy_rejects(rules, catalog)
    return _release(spark, released, f"release_{table}", {"rejected_rules": rejects})


def anonymize_member_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the member roster under the effective masking policy."""
    return release_with_policy(spark, data_dir, ROSTER)


def roster_singling_out_risk(spark: SparkSession, data_dir: str, salt: str = TOOL_SALT) -> DataFrame:
    """Released roster rows whose masked name, age and join date belong to one person only."""
    roster = read_table(spark, data_dir, ROSTER)
    policy = policy_for(effective_policy(read_table(spark, data_dir, RULES), _catalog(spark, data_dir)), ROSTER)
    released = anonymize(roster.withColumn("_row", F.col("record_id")), policy, salt)
    risk = singling_out(released, ["name", "age", "joined"], MERGE_KEY)
    return risk.select(F.col("_row").alias("record_id"), "people", "group_rows", "singled_out")


def whole_date(text: str) -> Column:
    """A date written year, month, day with ``-`` or ``/``; null for any other text."""
    plain = F.when(F.col(text).rlike(r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}$"), F.translate(text, "/", "-"))
    return F.try_to_date(plain, "y-M-d")


def release_roster_in_groups(spark: SparkSession, data_dir: str, k: int = 5, salt: str = TOOL_SALT) -> DataFrame:
    """Release the roster with ages and join dates as ranges that at least ``k`` people share, and without names."""
    roster = read_table(spark, data_dir, ROSTER)
    policy = policy_for(effective_policy(read_table(spark, data_dir, RULES), _catalog(spark, data_dir)), ROSTER)
    days = F.date_diff(whole_date("joined"), F.lit("1970-01-01").cast("date"))
    traits = roster.select(F.col("record_id").alias("_row"), F.col(MERGE_KEY).alias("_person"), F.col("age").alias("_age"), days.alias("_days"))
    groups = group_people(traits, "_person", ["_age", "_days"], k)
    same = [traits[c].eqNullSafe(groups[c]) for c in ("_person", "_age", "_days")]
    placed = traits.join(groups, same[0] & same[1] & same[2]).select("_row", *[c for c in groups.columns if c.endswith(("_from", "_to"))])
    policy = {c: m for c, m in policy.items() if c not in ("name", "age", "joined")}
    released = anonymize(roster.withColumn("_row", F.col("record_id")), policy, salt).join(placed, "_row")
    date = lambda c: F.date_add(F.lit("1970-01-01").cast("date"), F.col(c).cast("int"))
    text = {f.name: value_text(F.col(f.name), f.dataType, None).alias(f.name) for f in released.schema.fields if f.name in ("balance", "is_member")}
    return _release(spark, released.select(
        "record_id", MERGE_KEY, F.lit("**").alias("name"), "phone",
        F.col("_age_from").cast("int").alias("age_from"), F.col("_age_to").cast("int").alias("age_to"),
        date("_days_from").alias("joined_from"), date("_days_to").alias("joined_to"), text["balance"], text["is_member"], "note", "updated_at",
    ), "roster_in_groups")


def anonymize_visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the visit log under the effective masking policy (repeated rows kept)."""
    return release_with_policy(spark, data_dir, VISITS)


def roster_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text each roster value is masked or hashed from, null as ``nan``."""
    roster = read_table(spark, data_dir, ROSTER)
    return roster.select(
        "record_id",
        *[value_text(F.col(f.name), f.dataType).alias(f.name) for f in roster.schema.fields if f.name != "record_id"],
    )


def mask_roster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster name under both prefix masks (2 and 3 code points, two stars)."""
    roster = read_table(spark, data_dir, ROSTER)
    name = F.coalesce(F.col("name"), F.lit(NULL_TEXT))
    return roster.select("record_id", mask_prefix(name, 2).alias("mask2"), mask_prefix(name, 3).alias("mask3"))


def hash_member_numbers(spark: SparkSession, data_dir: str, salt: str = TOOL_SALT) -> DataFrame:
    """Salted SHA-256 token of every card number in both tables."""
    roster, visits = _tables(spark, data_dir)
    token = salted_sha256(F.coalesce(F.col(MERGE_KEY), F.lit(NULL_TEXT)), salt).alias("token")
    return roster.select(F.lit("roster").alias("source"), F.col("record_id").alias("row_id"), token).unionByName(
        visits.select(F.lit("visit").alias("source"), F.col("visit_id").alias("row_id"), token)
    )


def masked_value_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster values a prefix mask of the effective policy leaves fully readable."""
    rules = read_table(spark, data_dir, RULES)
    policy = policy_for(effective_policy(rules, _catalog(spark, data_dir)), ROSTER)
    return prefix_mask_leaks(read_table(spark, data_dir, ROSTER), "record_id", policy)


def mask_collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct names and rows collapse onto each 3-character masked name."""
    return mask_collisions(read_table(spark, data_dir, ROSTER), "name", keep=3)


def token_linkage_check(spark: SparkSession, data_dir: str, salt: str = TOOL_SALT) -> DataFrame:
    """Pairs linked by clear card numbers versus by their tokens."""
    roster, visits = _tables(spark, data_dir)
    return token_linkage(roster, visits, MERGE_KEY, salt)


def free_text_phone_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster notes and visit memos that still contain phone numbers."""
    roster, visits = _tables(spark, data_dir)
    return free_text_phone_leaks([("roster", roster, "record_id", "note"), ("visit", visits, "visit_id", "memo")])


def merge_member_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer merge of roster and visits on the card number, released as a CSV folder."""
    roster, visits = _tables(spark, data_dir)
    return _release_merged(spark, roster, visits, "merge_members")


def merge_members_nulls_apart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full outer merge where a null card number matches nothing."""
    roster, visits = _tables(spark, data_dir)
    return merge(roster, visits, MERGE_KEY, match_nulls=False)


def merge_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names both tables share (the merge key choices), with position and type match."""
    roster, visits = _tables(spark, data_dir)
    rows = [
        (name, roster.columns.index(name) + 1, roster.schema[name].dataType == visits.schema[name].dataType)
        for name in common_columns(roster, visits)
    ]
    return spark.createDataFrame(rows, "column_name string, position int, same_type boolean")


def merge_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card number: rows on each side, merged rows and share of the merge."""
    roster, visits = _tables(spark, data_dir)
    return key_profile(roster, visits, MERGE_KEY)


def merge_row_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows by origin: both sides, left only, right only, null-to-null."""
    roster, visits = _tables(spark, data_dir)
    return merge_provenance(roster, visits, MERGE_KEY)


def merge_and_release_members(spark: SparkSession, data_dir: str, salt: str = TOOL_SALT) -> DataFrame:
    """Merge roster and visits, then release card tokens, masked names and ids."""
    roster, visits = _tables(spark, data_dir)
    # Masked once per row of the tables; the clear card number stays beside its token as the key.
    policy = {"token": METHOD_SHA256, "name": METHOD_KEEP2}
    roster = anonymize(roster.select(MERGE_KEY, F.col(MERGE_KEY).alias("token"), "record_id", "name"), policy, salt)
    visits = anonymize(visits.select(MERGE_KEY, F.col(MERGE_KEY).alias("token"), "visit_id", "name", "amount"), policy, salt)

    def finish(merged: DataFrame) -> DataFrame:
        names = [F.coalesce(n, mask_prefix(F.lit(NULL_TEXT), 2)).alias(n) for n in ("name_x", "name_y")]
        return merged.select(F.coalesce("token_x", "token_y").alias(MERGE_KEY), "record_id", names[0], "visit_id", names[1], "amount")

    return _release_merged(spark, roster, visits, "merge_and_release_members", finish)


def export_roster_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the roster as header CSV in the original tool's value text; return it read back."""
    roster = read_table(spark, data_dir, ROSTER)
    path = new_version(os.path.join(release_dir(spark, "export_roster"), "roster"))
    write_csv(python_text_columns(roster), path)
    return read_csv_text(spark, path, roster.columns)


def duplicate_visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit ids delivered more than once, with copy count and whether copies are identical."""
    return duplicate_rows(read_table(spark, data_dir, VISITS), "visit_id")


def approx_distinct_members_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct cards per site."""
    return approx_distinct_per_group(read_table(spark, data_dir, VISITS), "site", MERGE_KEY)


def approx_member_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers carrying at least 1% of all visits with a card."""
    return heavy_hitters(read_table(spark, data_dir, VISITS), MERGE_KEY, min_share=0.01)
