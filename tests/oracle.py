"""Compare a Spark DataFrame with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "member_roster", "visit_log", "mask_rules", "upload_files", "photo_files", "face_boxes",
    "clips", "clip_frames", "critic_scores",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
