"""Value text, prefix masks, salted hashes, policy application and the full outer merge."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkveil.functions.text import float_text, mask_prefix, salted_sha256

# Mask and hash vectors: text, keep 2, keep 3, SHA-256 of 'password' + text.
VECTORS = [
    ("Alice", "Al**", "Ali**", "3809450ae93fc859d0a936a3f066d2b86df66c13c5d281ea607397c3f698c5ed"),
    ("홍길동", "홍길**", "홍길동**", "13589cfd69c768d3a53d56dd2c323befd08687ca7d643987f582209cdb9a8e3f"),
    ("A", "A**", "A**", "577e1ad5d48123667d6272f2e026e119d8d9391f6fd28ab08944b87a12e41a68"),
    ("😀😀😀x", "😀😀**", "😀😀😀**", "c61a2222b93f60a9029e50064a856399ec464151a8530debdbd9a32e9de19b32"),
    ("", "**", "**", "5e884898da28047151d0e56f8dc6292773603d0d6aabbdd62a11ef721d1542d8"),
    ("30.0", "30**", "30.**", "dedc5a82922345718e9450c2cdd138ca042ec8c9fcd64da39bc8708f82ebd6e8"),
    ("True", "Tr**", "Tru**", "78d8b12e2e386bffa9de84bf958e4bb5371ec00a49765275310227645f686f62"),
]


def test_mask_and_hash_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "text string")
    got = df.select(
        mask_prefix(F.col("text"), 2), mask_prefix(F.col("text"), 3), salted_sha256(F.col("text"), "password")
    ).collect()
    assert [tuple(r) for r in got] == [v[1:] for v in VECTORS]


def test_float_text_matches_python(spark):
    values = [30.0, 1e7, 1012345678.0, 0.0001, 1e-05, 1e16, float("inf"), float("-inf"), -0.5, 0.1 + 0.2, 5e-324]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    got = [r[0] for r in df.select(float_text(F.col("v"))).collect()]
    assert got == [repr(v) for v in values] + [None]


def _small(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, v string")
    right = spark.createDataFrame([(2, "x"), (2, "y"), (3, "z"), (None, "m"), (None, "n")], "k int, v string")
    return left, right
