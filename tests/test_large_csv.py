"""One CSV file, read in byte ranges and written by several tasks, equals a plain pass over it."""

import csv
import hashlib
import io
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkveil.functions.text import METHOD_KEEP2, METHOD_SHA256
from sparkveil.operators.uploads import csv_field
from sparkveil.plans.large_csv import mask_csv_file
from sparkveil.sources.large_csv import read_records, write_one_file


@pytest.fixture
def small_ranges(spark):
    """Cut files into ranges of a few bytes, so that records cross their borders."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def made_up_rows(seed: int, count: int) -> list[list[str]]:
    rng = random.Random(seed)
    words = ["a", "", "x,y", 'say "hi"', "two\nlines", "\n\n" * 60, "ü", "crlf\r\nend", " spaced ", '"', '""\n"']
    return [["id", "name", "note"], *[[str(i), rng.choice(words), "".join(rng.choices(words, k=rng.randrange(3)))] for i in range(count)]]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_across_ranges_equal_one_pass(spark, small_ranges, tmp_path, line_end):
    rows = made_up_rows(1, 150)
    text = io.StringIO()
    csv.writer(text, lineterminator=line_end).writerows(rows)
    (tmp_path / "in.csv").write_bytes(text.getvalue().encode())
    records = read_records(spark, str(tmp_path / "in.csv"))
    assert records.select("block").distinct().count() > 20
    got = [r.text for r in sorted(records.collect(), key=lambda r: (r.block, r.no))]
    assert [next(csv.reader(io.StringIO(r, newline=""))) for r in got] == rows


def test_one_file_from_many_tasks(spark, tmp_path):
    rows = [(b, n, f"{b}-{n} ü" * (n % 5)) for b in (0, 50, 7) for n in range(40)]
    report = write_one_file(spark.createDataFrame(rows, "block long, no long, text string").repartition(9), str(tmp_path / "one.txt"))
    data = (tmp_path / "one.txt").read_bytes()
    assert data.decode() == "".join(t + "\n" for _, _, t in sorted(rows))
    report = sorted(report.collect())
    assert [r.row_no for r in report] == list(range(120))
    assert all(data[r.start_byte :].startswith(r.record.encode() + b"\n") for r in report)
    assert [p.name for p in tmp_path.iterdir()] == ["one.txt"]
    assert spark.read.text(str(tmp_path / "one.txt")).count() == 120


def test_a_failed_write_leaves_no_file(spark, tmp_path):
    bad = spark.range(20).selectExpr("id % 4 AS block", "id AS no", "if(id = 19 AND rand() >= 0, null, 'x') AS text")
    with pytest.raises(Exception):
        write_one_file(bad, str(tmp_path / "one.txt"))
    assert not (tmp_path / "one.txt").exists()


def test_masked_file_equals_pandas(spark, small_ranges, tmp_path):
    rows = [["no", "name", "amount", "ok"], *[[f"00{i}", name, amount, ok] for i, (name, amount, ok) in enumerate([("Ann Lee", "7", "TRUE"), ("x, y", "", "false"), ('q"q', "1e-05", "True"), ("NA", "inf", "False")] * 12)]]
    with open(tmp_path / "in.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows(rows)
    mask_csv_file(spark, str(tmp_path / "in.csv"), str(tmp_path / "out.csv"), {"name": METHOD_KEEP2, "amount": METHOD_SHA256}, "salt")
    want = pd.read_csv(tmp_path / "in.csv")
    want["name"] = want["name"].map(lambda v: str(v)[:2] + "**")
    want["amount"] = want["amount"].map(lambda v: hashlib.sha256(f"salt{v}".encode()).hexdigest())
    assert (tmp_path / "out.csv").read_text() == want.to_csv(index=False, lineterminator="\n")


def test_bad_files_are_refused(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b\n1,2,3\n")
    (tmp_path / "empty.csv").write_text("")
    for name, policy in (("long.csv", {}), ("empty.csv", {}), ("long.csv", {"c": METHOD_KEEP2})):
        with pytest.raises(ValueError):
            mask_csv_file(spark, str(tmp_path / name), str(tmp_path / "out.csv"), policy, "salt")
    assert not (tmp_path / "out.csv").exists()


def test_fields_are_quoted_only_where_needed(spark):
    values = ["a b", " a", "a ", "a,b", 'a"b', "a\nb", "a\rb", "", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").select("i", csv_field(F.col("v")).alias("f"))
    assert [r.f for r in sorted(rows.collect())] == ["a b", '" a"', '"a "', '"a,b"', '"a""b"', '"a\nb"', '"a\rb"', "", ""]
