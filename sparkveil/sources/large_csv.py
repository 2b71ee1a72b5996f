"""Read one CSV file in parallel although its records may span lines, and write one file from many tasks.

**Reading.**  Spark cuts a large text file into ranges of bytes, and nothing in a range says whether it begins
inside a quoted field.  A first pass counts the lines with an odd number of quotes per range.  A prefix sum over
the ranges then tells where each begins, and a second pass puts lines together to records.  A record that crosses
the border of a range comes in parts, which are joined afterwards: one record per range at most.

**Writing.**  Every range's size is known before the first byte is written, so each task writes its rows to their
place in the same file.  The file gets its name once all tasks are done: it is whole or absent.

Both keep one small row per range on Spark's driver, and no text.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.session import ship_package
from sparkveil.sources.media_files import open_folder, qualified

RECORDS = "block long, no long, text string"


def _range_starts(odd_lines: list[tuple[int, int]]) -> dict[int, tuple[bool, int]]:
    """For each range, whether it begins inside quotes, and the range in which that record began."""
    starts, inside, owner = {}, False, 0
    for block, odd in sorted(odd_lines):
        starts[block] = inside, owner
        if odd and (inside + odd) % 2:
            owner = block  # the record that is open at the range's end began here
        inside = bool((inside + odd) % 2)
    return starts


def _records(starts: dict[int, tuple[bool, int]]):
    """Records that lie within a range, and the parts of those that cross a border (``owner`` is set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, no, inside, owner, held = None, 0, False, None, []
        for batch in batches:
            out: list[tuple] = []
            for start, line in zip(batch["block"].to_pylist(), batch["value"].to_pylist()):
                if start != block:
                    if held:
                        out.append((block, no, "\n".join(held), owner if owner is not None else block))
                    block, no, held = start, 0, []
                    inside, first = starts[start]
                    owner = first if inside else None
                held.append(line)
                inside ^= line.count('"') % 2 == 1
                if not inside:
                    out.append((block, no, "\n".join(held), owner))
                    no, owner, held = no + 1, None, []
            yield _batch(out)
        if held:
            yield _batch([(block, no, "\n".join(held), owner if owner is not None else block)])

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"block": pa.int64(), "no": pa.int64(), "text": pa.string(), "owner": pa.int64()}
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the CSV file at ``path`` as ``block, no, text``, in file order by ``block`` and ``no``.

    Quotes are expected around whole fields, with those inside doubled.  Lines end in LF or CRLF, and the text
    leaves out the record's own line end.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd = lines.groupBy("block").agg(F.count_if(quotes % 2 == 1)).collect()
    parts = lines.mapInArrow(_records(_range_starts([tuple(r) for r in odd])), RECORDS + ", owner long")
    # Only parts of records that cross a border are shuffled.
    crossing = parts.where("owner IS NOT NULL").groupBy("owner").agg(
        F.max(F.when(F.col("block") == F.col("owner"), F.col("no"))).alias("no"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "text"))), lambda p: p.text), "\n").alias("text"),
    )
    whole = parts.where("owner IS NULL").select("block", "no", "text").union(crossing.select("owner", "no", "text"))
    return whole.withColumn("text", F.regexp_replace("text", "\r$", ""))


def _local_path(uri: str) -> str:
    return "/" + uri[len("file:") :].lstrip("/")


def write_one_file(rows: DataFrame, path: str) -> DataFrame:
    """Write ``text`` of each row, followed by a line feed, to the one file ``path``, in order of ``block`` and ``no``.

    Returns ``row_no, start_byte, record``: each row's number from 0 and its place in the file.  ``rows`` is read
    twice and must give the same rows both times; a block is written by one task.  On a file system that all tasks
    can write to in place, they share the file.  Elsewhere each block becomes a part, and the file system joins the parts.
    """
    spark = rows.sparkSession
    ship_package(spark)
    target = qualified(spark, path)
    folder, name = target.rsplit("/", 1)
    new = f"{folder}/.{name}.{uuid.uuid4().hex}"
    shared = target.startswith("file:")
    sizes = rows.groupBy("block").agg(F.count(F.lit(1)), F.sum(F.octet_length("text") + 1)).collect()
    places, row_no, at = {}, 0, 0
    for block, count, size in sorted(sizes):
        places[block] = row_no, at
        row_no, at = row_no + count, at + size
    if shared:
        os.makedirs(_local_path(folder), exist_ok=True)
        open(_local_path(new), "xb").close()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, stream, row, byte = None, None, 0, 0
        for batch in batches:
            numbers, starts = [], []
            for own, text in zip(batch["block"].to_pylist(), batch["text"].to_pylist()):
                if own != block:
                    if stream:
                        stream.close()
                    block, (row, byte) = own, places[own]
                    stream = _open_at(new, byte, shared)
                data = text.encode() + b"\n"
                stream.write(data)
                numbers.append(row)
                starts.append(byte)
                row, byte = row + 1, byte + len(data)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(starts, pa.int64()), batch["text"]], names=["row_no", "start_byte", "record"])
        if stream:
            stream.close()

    ordered = rows.select("block", "no", "text").repartition("block").sortWithinPartitions("block", "no")
    report = ordered.mapInArrow(run, "row_no long, start_byte long, record string").checkpoint(eager=True)
    if shared:
        os.replace(_local_path(new), _local_path(target))
    elif places:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = hpath(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        first, *others = [hpath(f"{new}/{byte:020d}") for _, byte in sorted(places.values())]
        if others:
            parts = spark.sparkContext._gateway.new_array(hpath, len(others))
            for i, part in enumerate(others):
                parts[i] = part
            fs.concat(first, parts)
        if not fs.rename(first, hpath(target)):
            raise OSError(f"{path} could not be put in place")
    return report


def _open_at(uri: str, byte: int, shared: bool):
    """A stream that writes from ``byte`` on into the shared file, or into a part named by its place."""
    if shared:
        stream = open(_local_path(uri), "r+b")
        stream.seek(byte)
        return stream
    fs, inner = open_folder(uri)
    fs.create_dir(inner, recursive=True)
    return fs.open_output_stream(f"{inner}/{byte:020d}")
