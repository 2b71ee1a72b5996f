"""Upload parsing agrees with a plain pandas load of each file (brute force, file by file)."""

import io
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from sparkveil.functions.csv_records import split_records
from sparkveil.plans import uploads as jobs

PANDAS_TYPES = {"int64": "bigint", "float64": "double", "bool": "boolean", "object": "string"}


def _pandas_view(content):
    """(frame as text, frame with inferred types) or the parser error."""
    text = content[1:] if content.startswith("﻿") else content
    try:
        raw = pd.read_csv(io.StringIO(text), dtype=str)
        typed = pd.read_csv(io.StringIO(text))
    except (pd.errors.ParserError, pd.errors.EmptyDataError) as err:
        return None, None, err
    return raw, typed, None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_cells_and_types_match_pandas(spark, folder):
    files = pq.read_table(os.path.join(folder, "upload_files.parquet")).to_pylist()
    cells = jobs.ingest_uploaded_csvs(spark, folder).toPandas()
    types = {(r.upload_id, r.column_name): r.inferred_type for r in jobs.infer_upload_schema(spark, folder).collect()}
    rejected = {r.upload_id for r in jobs.upload_file_rejects(spark, folder).collect()}
    for f in files:
        raw, typed, err = _pandas_view(f["content"])
        if err is not None:
            assert f["upload_id"] in rejected
            continue
        assert f["upload_id"] not in rejected
        mine = cells[cells.upload_id == f["upload_id"]]
        assert len(mine) == raw.shape[0] * raw.shape[1]
        for col in raw.columns:
            got = mine[mine.column_name == col].sort_values("row_no")["value"].tolist()
            want = [None if pd.isna(v) else v for v in raw[col].tolist()]
            assert got == want, (f["upload_id"], col)
            assert types[(f["upload_id"], col)] == PANDAS_TYPES[str(typed[col].dtype)], (f["upload_id"], col)


def test_header_names_match_pandas(spark, folder):
    files = pq.read_table(os.path.join(folder, "upload_files.parquet")).to_pylist()
    names = jobs.upload_header_names(spark, folder).toPandas()
    for f in files:
        raw, _, err = _pandas_view(f["content"])
        if err is not None:
            continue
        mine = names[names.upload_id == f["upload_id"]].sort_values("position")["final_name"].tolist()
        assert mine == list(raw.columns)


def test_split_records_lines_and_quotes():
    # made-up file text for the test: BOM, CRLF, quoted newline, blank lines
    text = '﻿a,b\r\n1,"x\r\ny"\r\n\r\n2,"say ""hi"""\n\n3\n'
    rows = list(split_records(text))
    assert rows == [
        ("header", 0, 1, ["a", "b"]),
        ("data", 1, 2, ["1", "x\r\ny"]),
        ("blank", None, 4, None),
        ("data", 2, 5, ["2", 'say "hi"']),
        ("blank", None, 6, None),
        ("data", 3, 7, ["3"]),
    ]
    assert list(split_records("")) == [("empty", None, None, None)]
    assert list(split_records("\n\n")) == [("blank", None, 1, None), ("blank", None, 2, None), ("empty", None, None, None)]


def test_shape_counts_short_long_and_blank(spark):
    # made-up uploads for the test
    rows = [
        (1, "p/a.csv", "a,a,,A\n1,2\n\n1,2,3,4\n"),
        (2, "p/b.csv", "x,y\n1,2,3\n4,5\n"),
        (3, "p/c.csv", "\n\n"),
    ]
    df = spark.createDataFrame(rows, "upload_id long, path string, content string")
    from sparkveil.operators.uploads import file_rejects, file_shapes, header_names
    from sparkveil.sources.uploads import upload_records

    rec = upload_records(df)
    shapes = {r.upload_id: r for r in file_shapes(rec).collect()}
    assert (shapes[1].columns, shapes[1].data_rows, shapes[1].short_rows, shapes[1].blank_lines, shapes[1].status) == (
        4, 2, 1, 1, "accepted")
    assert shapes[2].status == "rejected" and shapes[3].status == "rejected"
    rej = {r.upload_id: r for r in file_rejects(df, file_shapes(rec)).collect()}
    assert (rej[2].reason, rej[2].line_no, rej[2].fields) == ("overlong_row", 2, 3)
    assert rej[3].reason == "no_header" and rej[3].line_no is None
    names = [(r.final_name, r.case_clash) for r in header_names(rec).where("upload_id = 1").orderBy("position").collect()]
    assert names == [("a", True), ("a.1", False), ("Unnamed: 2", False), ("A", True)]
