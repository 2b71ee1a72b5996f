"""Column helpers that turn values into the text that is masked or hashed.

A masked or hashed value is always derived from the *text* of a value, so the text
rules decide every token: strings stay as they are, integers print in decimal, doubles
print the way Python prints a float (``30.0``, ``1e-05``, ``1e+16``, ``inf``), booleans
print ``True``/``False`` and a missing value prints ``nan``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The four masking method labels, exactly as the masking tool offers them.
METHOD_NONE = "None"
METHOD_KEEP2 = "Replace with **"
METHOD_KEEP3 = "Replace with ***"
METHOD_SHA256 = "SHA-256 Encrypt"
METHODS = (METHOD_NONE, METHOD_KEEP2, METHOD_KEEP3, METHOD_SHA256)

#: Characters kept by each prefix mask; both append exactly two stars.
PREFIX_KEEP = {METHOD_KEEP2: 2, METHOD_KEEP3: 3}

#: Text standing for a missing value before masking or hashing.
NULL_TEXT = "nan"


@F.pandas_udf(T.StringType())
def _python_float_text(values: pd.Series) -> pd.Series:
    return values.map(lambda v: repr(float(v)))


def float_text(col: Column) -> Column:
    """Shortest round-trip text of a double as Python prints it; null stays null.

    Spark's own cast prints exponents from 1e7 up (``1.0E7``), so this one column type
    goes through an Arrow-batched pandas function.
    """
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(_python_float_text(col))


def timestamp_text(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` only when the microseconds are non-zero."""
    whole = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    micro = F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.when(F.date_format(col, "SSSSSS") == "000000", whole).otherwise(micro)


def value_text(col: Column, dtype: T.DataType, null_text: str | None = NULL_TEXT) -> Column:
    """The text a value of type ``dtype`` is masked or hashed from.

    ``null_text`` replaces missing values (``None`` keeps them null).
    """
    if isinstance(dtype, T.StringType):
        text = col
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        text = col.cast("string")
    elif isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("True")).when(~col, F.lit("False"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = float_text(col.cast("double"))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = timestamp_text(col)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        raise TypeError(f"no text rule for type {dtype.simpleString()}")
    if null_text is not None:
        text = F.coalesce(text, F.lit(null_text))
    return text


def mask_prefix(text: Column, keep: int) -> Column:
    """First ``keep`` code points followed by two stars.

    A text no longer than ``keep`` stays fully readable; ``keep=3`` still appends two stars.
    """
    return F.concat(F.substring(text, 1, keep), F.lit("**"))


def salted_sha256(text: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``salt`` followed by the text.

    This is pseudonymization, not encryption: equal texts give equal tokens everywhere,
    and with the salt a small domain can be enumerated.
    """
    return F.sha2(F.concat(F.lit(salt), text), 256)


def apply_method(col: Column, dtype: T.DataType, method: str, salt: str, null_text: str | None = NULL_TEXT) -> Column:
    """One policy method applied to one column; ``None`` keeps the value and type."""
    if method == METHOD_NONE:
        return col
    text = value_text(col, dtype, null_text)
    if method in PREFIX_KEEP:
        return mask_prefix(text, PREFIX_KEEP[method])
    if method == METHOD_SHA256:
        return salted_sha256(text, salt)
    raise ValueError(f"unknown masking method {method!r}")
