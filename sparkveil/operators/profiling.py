"""Release-risk checks over member and visit tables.

All of these are aggregations with map-side partial aggregation, so a hot key (the
guest card, the null key) collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions.text import NULL_TEXT, PREFIX_KEEP, mask_prefix, salted_sha256, value_text

#: A phone number: exactly 11 ASCII digits starting 010, not touching another digit.
PHONE_PATTERN = r"(?<![0-9])010[0-9]{8}(?![0-9])"


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` value occurring more than once: ``copies`` and whether all are equal.

    Rows are compared null-safely over all columns via the smallest and largest whole
    row, which keeps constant state per key however many copies it has.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
        .where(F.col("copies") > 1)
        .select(key, "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))
    )


def approx_distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per ``group``.

    At ``rsd=0.01`` the sketch has 2^14 registers, so counts under a few hundred are in the
    linear-counting regime and practically exact; larger counts stay within a few percent.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("distinct_members"))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows, with count and share.

    Counts are exact (partial aggregation keeps the shuffle to one row per key per task).
    """
    rows = df.where(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("visits"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("visits") >= total * F.lit(min_share)).select(
        key, "visits", (F.col("visits") / total).alias("share")
    )


def phone_hits(text: Column) -> Column:
    """Number of phone numbers in a free-text column (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(PHONE_PATTERN)), F.lit(0)).cast("int")


def free_text_phone_leaks(sources: list[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Rows whose free text still contains phone numbers.

    ``sources`` holds ``(source_name, table, row_id_column, text_column)``.  Re-delivered
    rows are equal copies, so grouping by ``(source, row_id)`` counts them once.
    """
    parts = []
    for name, df, row_id, text in sources:
        part = (
            df.select(F.col(row_id).alias("row_id"), F.col(text).alias("text"))
            .where(F.col("text").rlike("[0-9]{11}"))
            .select(F.lit(name).alias("source"), "row_id", phone_hits(F.col("text")).alias("hits"))
            .where(F.col("hits") > 0)
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("source", "row_id").agg(F.max("hits").alias("hits"))


def mask_collisions(df: DataFrame, column: str, keep: int = 3, null_text: str = NULL_TEXT) -> DataFrame:
    """Per masked value: distinct original values mapping to it and rows giving it."""
    masked = mask_prefix(F.coalesce(F.col(column), F.lit(null_text)), keep)
    return df.groupBy(masked.alias("masked")).agg(
        F.count_distinct(column).alias("distinct_names"), F.count(F.lit(1)).alias("rows")
    )


def prefix_mask_leaks(df: DataFrame, id_column: str, policy: dict[str, str]) -> DataFrame:
    """Values a prefix mask leaves fully readable (text no longer than the kept prefix)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for column, method in sorted(policy.items()):
        keep = PREFIX_KEEP.get(method)
        if keep is None:
            continue
        text = value_text(F.col(f"`{column}`"), fields[column], null_text=None)
        parts.append(
            df.select(
                F.col(id_column).alias(id_column),
                F.lit(column).alias("column_name"),
                F.lit(keep).cast("int").alias("kept"),
                F.char_length(text).cast("int").alias("value_chars"),
            ).where(F.col("value_chars") <= keep)
        )
    if not parts:
        schema = T.StructType(
            [
                T.StructField(id_column, df.schema[id_column].dataType),
                T.StructField("column_name", T.StringType()),
                T.StructField("kept", T.IntegerType()),
                T.StructField("value_chars", T.IntegerType()),
            ]
        )
        return df.sparkSession.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def token_linkage(left: DataFrame, right: DataFrame, key: str, salt: str, null_text: str = NULL_TEXT) -> DataFrame:
    """Pairs linked by equal clear keys (null matching null) versus by equal tokens.

    Equal clear keys always give equal tokens, so clear links are a subset of token
    links and ``mismatched_pairs`` is their difference.  Everything is counted from
    per-(token, key) counts; no pair is produced.
    """
    token = salted_sha256(F.coalesce(F.col(key), F.lit(null_text)), salt)
    lc = left.groupBy(token.alias("token"), F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("m"))
    rc = right.groupBy(token.alias("token"), F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    clear = lc.join(rc, (lc["token"] == rc["token"]) & lc["k"].eqNullSafe(rc["k"]), "inner").select(
        (F.col("m") * F.col("n")).alias("pairs")
    )
    lt = lc.groupBy("token").agg(F.sum("m").alias("m"))
    rt = rc.groupBy("token").agg(F.sum("n").alias("n"))
    by_token = lt.join(rt, "token", "inner").select((F.col("m") * F.col("n")).alias("pairs"))
    clear_pairs = clear.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("long")).scalar()
    token_pairs = by_token.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("long")).scalar()
    return left.sparkSession.range(1).select(
        clear_pairs.alias("clear_pairs"),
        token_pairs.alias("token_pairs"),
        (token_pairs - clear_pairs).alias("mismatched_pairs"),
    )


def singling_out(df: DataFrame, known: list[str], person: str) -> DataFrame:
    """Add ``people``, ``group_rows`` and ``singled_out`` for rows alike in the ``known`` columns.

    Nulls are alike, and rows without a ``person`` count as one person.  Rows are first counted per
    group and person, so a large group reaches the shuffle as a few counts.
    """
    per_person = df.groupBy(*known, person).agg(F.count(F.lit(1)).alias("_rows"))
    groups = per_person.groupBy(*[F.col(c).alias(f"_k_{c}") for c in known]).agg(
        F.count(F.lit(1)).alias("people"), F.sum("_rows").alias("group_rows")
    )
    alike = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in known])
    return df.join(groups, alike).withColumn("singled_out", F.col("people") == 1).drop(*[f"_k_{c}" for c in known])
