"""Column expressions shared by the operators.

All are built-in Spark expressions and stay inside whole-stage code
generation, except ``nfc`` which needs Python's Unicode tables and runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Risk bands of a default probability: low below 0.3, medium below 0.7, else high.
RISK_LOW_BELOW = 0.3
RISK_HIGH_FROM = 0.7

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def clean_id(c: str | Column) -> Column:
    """Trimmed, upper-cased id; an empty id becomes null."""
    v = F.upper(trim_ws(c))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: str | Column) -> Column:
    """Unicode NFC form (composed characters), so that equal text compares equal."""
    return _nfc(col_of(c))


def clean_category(c: str | Column) -> Column:
    """Trimmed, lower-cased, NFC category; an empty category becomes null."""
    v = nfc(F.lower(trim_ws(c)))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so aggregates skip it the way they skip nulls."""
    v = col_of(c)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v.cast("double"))


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp, with no zone shift."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col_of(c))


def risk_level(score: str | Column) -> Column:
    """'low' below 0.3, 'medium' from 0.3 to below 0.7, 'high' from 0.7."""
    s = col_of(score)
    return (F.when(s < RISK_LOW_BELOW, "low")
            .when(s < RISK_HIGH_FROM, "medium")
            .when(s.isNotNull(), "high"))


def confidence(score: str | Column) -> Column:
    """``1 - 2 |0.5 - score|``: 1 at a score of 0.5 and 0 at 0 or 1.

    This is the serving layer's historical definition and is kept as is, even
    though it is highest where the model is least decided.
    """
    s = col_of(score)
    return F.lit(1.0) - F.lit(2.0) * F.abs(F.lit(0.5) - s)


def sha256_hex(*parts: str | Column, sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``sep``."""
    return F.sha2(F.concat_ws(sep, *[col_of(p).cast("string") for p in parts]), 256)


def hash_bucket_100(*parts: str | Column, sep: str = "|") -> Column:
    """First 8 hex digits of the SHA-256 of the joined parts, as an integer, mod 100.

    A stable per-row bucket that never depends on other rows or on row order.
    """
    h = sha256_hex(*parts, sep=sep)
    return F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("long"), F.lit(100)).cast("int")
