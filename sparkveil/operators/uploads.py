"""Header renaming, shape checks, rejection, cells and type inference for uploaded CSVs.

All steps work on the record table of :func:`sparkveil.sources.uploads.upload_records`
(one row per physical record).  Per-file facts (header size, first over-long record)
are small aggregates joined back on ``upload_id``; adaptive execution broadcasts them
when they are small and splits a file that holds a large share of all records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions.csv_records import NA_TOKENS
from sparkveil.functions.text import apply_method, float_text

_INT = r"^[+-]?[0-9]+$"
_FLOAT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$"
_BOOL = ("True", "TRUE", "true", "False", "FALSE", "false")


def header_names(records: DataFrame) -> DataFrame:
    """Header fields with final names: ``Unnamed: i`` for empty, ``.1``, ``.2`` for repeats."""
    raw = records.where(F.col("kind") == "header").select(
        "upload_id", F.posexplode("fields").alias("position", "raw_name")
    )
    # A header is a handful of names, so these windows are small groups.
    seen = F.row_number().over(Window.partitionBy("upload_id", "raw_name").orderBy("position")) - 1
    final = (
        F.when(F.col("raw_name") == "", F.concat(F.lit("Unnamed: "), F.col("position").cast("string")))
        .when(seen == 0, F.col("raw_name"))
        .otherwise(F.concat(F.col("raw_name"), F.lit("."), seen.cast("string")))
    )
    named = raw.withColumn("final_name", final)
    clash = F.count(F.lit(1)).over(Window.partitionBy("upload_id", F.lower("final_name"))) > 1
    return named.select(
        "upload_id", F.col("position").cast("int").alias("position"), "raw_name", "final_name", clash.alias("case_clash")
    )


def file_shapes(records: DataFrame) -> DataFrame:
    """Per upload: header size, data/short/long rows, blank lines, first over-long record, status."""
    headers = records.where(F.col("kind") == "header").select("upload_id", F.size("fields").alias("_cols"))
    n = F.size("fields")
    is_data = F.col("kind") == "data"
    long_row = is_data & (n > F.col("_cols"))
    first_long = F.min(F.when(long_row, F.struct(F.col("line_no").alias("line_no"), n.alias("fields"))))
    shapes = (
        records.join(headers, "upload_id", "left")
        .groupBy("upload_id")
        .agg(
            F.max("_cols").cast("int").alias("columns"),
            F.count_if(is_data).alias("data_rows"),
            F.count_if(is_data & (n < F.col("_cols"))).alias("short_rows"),
            F.count_if(long_row).alias("long_rows"),
            F.count_if(F.col("kind") == "blank").alias("blank_lines"),
            first_long.alias("first_long"),
        )
    )
    status = F.when((F.col("long_rows") > 0) | F.col("columns").isNull(), "rejected").otherwise("accepted")
    return shapes.withColumn("status", status)


def file_rejects(uploads: DataFrame, shapes: DataFrame) -> DataFrame:
    """Uploads the load refuses: ``overlong_row`` (with line and field count) or ``no_header``."""
    reason = F.when(F.col("columns").isNull(), "no_header").otherwise("overlong_row")
    return (
        shapes.where(F.col("status") == "rejected")
        .join(uploads.select("upload_id", "path"), "upload_id")
        .select(
            "upload_id",
            "path",
            reason.alias("reason"),
            F.col("first_long.line_no").cast("long").alias("line_no"),
            F.col("first_long.fields").cast("int").alias("fields"),
        )
    )


def raw_cells(records: DataFrame, shapes: DataFrame, names: DataFrame) -> DataFrame:
    """One row per cell of accepted files, short rows padded, with the raw field text.

    ``raw`` is null only for padding cells; ``value`` is null for padding and NA tokens.
    """
    accepted = shapes.where(F.col("status") == "accepted").select("upload_id", "columns")
    header = names.groupBy("upload_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "final_name"))).alias("_names")
    )
    data = records.where(F.col("kind") == "data").join(accepted, "upload_id").join(header, "upload_id")
    cells = data.select(
        "upload_id",
        F.col("record_no").alias("row_no"),
        F.posexplode(F.col("_names")).alias("position", "_name"),
        "fields",
    ).select(
        "upload_id",
        "row_no",
        "position",
        F.col("_name.final_name").alias("column_name"),
        F.get(F.col("fields"), F.col("position")).alias("raw"),
    )
    value = F.when(F.col("raw").isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(F.col("raw"))
    return cells.withColumn("value", value)


def type_counts(v: Column, mark: str = "") -> list[Column]:
    """Aggregates that :func:`inferred_kind` decides a column's type from; ``mark`` ends their names."""
    present = v.isNotNull()
    counts = {
        "nulls": ~present,
        "_values": present,
        "_not_bool": present & ~v.isin(*_BOOL),
        "_not_int": present & (~v.rlike(_INT) | v.try_cast("bigint").isNull()),
        "_not_float": present & ~v.rlike(_FLOAT),
    }
    return [F.count_if(found).alias(name + mark) for name, found in counts.items()]


def inferred_kind(mark: str = "") -> tuple[Column, Column]:
    """The type a default pandas load gives a column, and whether all its values are booleans."""
    nulls, values, not_bool, not_int, not_float = (F.col(c + mark) for c in ("nulls", "_values", "_not_bool", "_not_int", "_not_float"))
    kind = (
        F.when(values == 0, "double")
        .when(not_bool == 0, F.when(nulls == 0, "boolean").otherwise("string"))
        .when(not_int == 0, F.when(nulls == 0, "bigint").otherwise("double"))
        .when(not_float == 0, "double")
        .otherwise("string")
    )
    return kind, (values > 0) & (not_bool == 0)


def infer_types(cells: DataFrame, shapes: DataFrame, names: DataFrame) -> DataFrame:
    """Column types a default pandas load infers from the cells, with null counts.

    Every column of an accepted file has a row; one without any cells counts as all null.
    ``only_booleans`` is true where every value is one, also if nulls make the column a string.
    """
    agg = cells.groupBy("upload_id", "column_name").agg(*type_counts(F.col("value")))
    accepted = shapes.where(F.col("status") == "accepted").select("upload_id")
    columns = names.join(accepted, "upload_id").select("upload_id", F.col("final_name").alias("column_name")).distinct()
    agg = columns.join(agg, ["upload_id", "column_name"], "left").na.fill(0)
    kind, only_booleans = inferred_kind()
    return agg.select(
        "upload_id", "column_name", kind.alias("inferred_type"), "nulls", only_booleans.alias("only_booleans")
    )


def text_as(v: Column, kind: Column, only_booleans: Column) -> Column:
    """A value's text as the original tool prints it for a column of type ``kind``."""
    return (
        F.when(only_booleans, F.initcap(v))
        .when(kind == "bigint", v.try_cast("bigint").cast("string"))
        .when(kind == "double", float_text(v.try_cast("double")))
        .otherwise(v)
    )


def tool_text(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Cells with ``value`` as the original tool prints it for its column's inferred type."""
    text = text_as(F.col("value"), F.col("inferred_type"), F.col("only_booleans"))
    typed = cells.join(types.drop("nulls"), ["upload_id", "column_name"])
    return typed.select("upload_id", "row_no", "position", "column_name", text.alias("value"))


def mask_cells(cells: DataFrame, methods: dict[str, str], salt: str) -> DataFrame:
    """Mask the cells of columns named in ``methods`` (lower case).

    Case, outer spaces and the ``.1``, ``.2`` of repeated headers do not keep a column readable.
    """
    base = F.lower(F.regexp_replace("column_name", r"(?s)^\s*(.*?)\s*(\.[0-9]+)*\s*$", "$1"))
    masked = F.col("value")
    for name, method in methods.items():
        masked = F.when(base == name, apply_method(F.col("value"), T.StringType(), method, salt)).otherwise(masked)
    return cells.withColumn("value", masked)


def csv_field(c: Column) -> Column:
    """A value as a CSV field, quoted only where it has to be: around commas, quotes, line ends and outer spaces."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(c.rlike('[,"\\r\\n]|^ | $'), quoted).otherwise(c), F.lit(""))


def csv_lines(cells: DataFrame, names: DataFrame) -> DataFrame:
    """``upload_id, row_no, line``: each file's header as row 0, then its rows, as CSV text.

    Every field is quoted but nulls, which are empty.
    """
    def quoted(c: Column) -> Column:
        return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))

    files = cells.select("upload_id").distinct()
    header = names.join(files, "upload_id").select(
        "upload_id", F.lit(0).cast("long").alias("row_no"), "position", quoted(F.col("final_name")).alias("field")
    )
    body = cells.select(
        "upload_id", "row_no", "position", F.coalesce(quoted(F.col("value")), F.lit("")).alias("field")
    )
    fields = F.array_sort(F.collect_list(F.struct("position", "field")))
    return header.unionByName(body).groupBy("upload_id", "row_no").agg(
        F.array_join(F.transform(fields, lambda f: f["field"]), ",").alias("line")
    )


def null_token_counts(cells: DataFrame) -> DataFrame:
    """Per final column name and NA spelling: cells holding it and distinct uploads."""
    return (
        cells.where(F.col("raw").isin(*NA_TOKENS))
        .groupBy("column_name", F.col("raw").alias("token"))
        .agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("upload_id").alias("files"))
    )


def latest_per_path(uploads: DataFrame) -> DataFrame:
    """Newest upload per path (ties to the larger id), version count and replaced ids."""
    newest = F.max(F.struct("uploaded_at", "upload_id")).alias("newest")
    grouped = uploads.groupBy("path").agg(
        newest, F.count(F.lit(1)).alias("versions"), F.collect_list("upload_id").alias("_ids")
    )
    return grouped.select(
        "path",
        F.col("newest.upload_id").alias("upload_id"),
        F.col("newest.uploaded_at").alias("uploaded_at"),
        "versions",
        F.array_sort(F.array_remove("_ids", F.col("newest.upload_id"))).alias("replaced_ids"),
    )
