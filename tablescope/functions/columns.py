"""Column expressions shared by every operator.

Everything here builds JVM-side ``Column`` expressions, so callers keep their
plans inside whole-stage code generation.  The one exception is
``format_one_decimal``, an Arrow-batched helper applied only to small
result tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A value is blank when it is empty or made only of whitespace.  Java's
# Unicode ``\s`` matches the Unicode White_Space set (tab, line breaks,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000); the profiler also treats the separators U+001C-U+001F as space.
BLANK_PATTERN = r"(?U)\A[\s\x1c-\x1f]*\z"

# Text cells a delimited file reader treats as missing.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def q(name: str) -> Column:
    """Reference a column by name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_blank(c: Column) -> Column:
    return c.rlike(BLANK_PATTERN)


def blank_to_null_expr(c: Column) -> Column:
    """Null for empty or whitespace-only text; other text unchanged."""
    return F.when(~is_blank(c), c)


def nan_to_null_expr(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def kind_of_type(dt: T.DataType) -> str:
    """The profiler's class of a Spark type: numeric, categorical or other."""
    if is_numeric_type(dt):
        return "numeric"
    if isinstance(dt, T.StringType):
        return "categorical"
    return "other"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def round_half_even(c: Column, digits: int) -> Column:
    """Scale, round to the nearest integer with ties to even, unscale."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole in double precision; null when whole is zero."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def finite_double(c: Column) -> Column:
    """The value as a double, or null when it is missing or infinite."""
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def holdout_fraction(*parts: Column, seed: int = 42) -> Column:
    """Deterministic uniform number in [0, 1) from the MD5 of 'seed:part:part'.

    The first eight hex digits of the digest, read as an unsigned integer,
    are divided by 2**32.  It depends only on the key, never on
    partitioning or row order.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    head = F.substring(F.md5(key), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2 ** 32))


@F.pandas_udf(T.StringType())
def format_one_decimal(values: pd.Series) -> pd.Series:
    """Format doubles with one decimal, rounding the exact binary value half to even.

    Java's formatter rounds the shortest decimal form half up (6.25 becomes
    6.3); the report text needs the exact rounding, so this small helper
    runs on the handful of flagged columns only.
    """
    return values.map(lambda v: None if v is None or pd.isna(v) else f"{v:.1f}")


@F.pandas_udf(T.StringType())
def format_three_decimals(values: pd.Series) -> pd.Series:
    """Format doubles with three decimals, rounding the exact binary value half to even."""
    return values.map(lambda v: None if v is None or pd.isna(v) else f"{v:.3f}")
