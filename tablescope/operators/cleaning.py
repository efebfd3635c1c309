"""Table cleaning: the first step of every analysis.

* ``blank_to_null`` turns blank text and NaN into nulls, leaving other values
  untouched (text is never trimmed).
* ``drop_empty_columns`` keeps only columns that still hold a value.  It needs
  one aggregate over the table (a single row of counts comes back to the
  driver, one number per column), because the next plan's schema depends on it.
* ``normalize_name`` cleans header names the way the profiler does.

All of these are narrow projections; none shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    FLOAT_TYPES,
    blank_to_null_expr,
    is_numeric_type,
    nan_to_null_expr,
    q,
)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Make empty and whitespace-only strings and NaN doubles missing.

    Other strings (padded text, 'NA', 'n/a') and infinities stay as they are.
    Applying it twice gives the same table.
    """
    cols = []
    for f in df.schema.fields:
        c = q(f.name)
        if isinstance(f.dataType, T.StringType):
            c = blank_to_null_expr(c)
        elif isinstance(f.dataType, FLOAT_TYPES):
            c = nan_to_null_expr(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def non_null_counts(df: DataFrame) -> dict[str, int]:
    """Count the values of every column in one aggregate."""
    if not df.columns:
        return {}
    row = df.agg(*[F.count(q(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return {c: int(row[f"c{i}"]) for i, c in enumerate(df.columns)}


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Keep, in table order, each column with at least one value; never drop rows."""
    counts = non_null_counts(df)
    return df.select(*[q(c) for c in df.columns if counts[c] > 0])


def clean_table(df: DataFrame) -> DataFrame:
    """Blank text and NaN to null, then drop the columns left empty."""
    return drop_empty_columns(blank_to_null(df))


def select_by_kind(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep the numeric (integer, floating, decimal) or the string columns, in order."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    elif kind == "categorical":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"kind must be 'numeric' or 'categorical', not {kind!r}")
    return df.select(*[q(c) for c in keep])


def fill_numeric(df: DataFrame, value: int = 0) -> DataFrame:
    """Numeric columns only, each null replaced by zero of the column's type."""
    num = select_by_kind(df, "numeric")
    return num.select(*[F.coalesce(q(f.name), F.lit(value).cast(f.dataType)).alias(f.name)
                        for f in num.schema.fields])


def fill_categorical(df: DataFrame, value: str = "NA") -> DataFrame:
    """String columns only, each null replaced by the text 'NA'."""
    cat = select_by_kind(df, "categorical")
    return cat.select(*[F.coalesce(q(c), F.lit(value)).alias(c) for c in cat.columns])


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows that have a value in ``column``."""
    return df.where(q(column).isNotNull())


def normalize_name(name: str) -> str:
    """Clean one header name.

    Strip outer whitespace, replace the two characters backslash-n with a
    space, then replace each pair of spaces with one in a single left-to-right
    pass (so three spaces become two and a real line break survives).
    """
    return str(name).strip().replace("\\n", " ").replace("  ", " ")


def normalize_name_expr(c):
    """Column version of ``normalize_name`` (Python ``str.strip`` whitespace)."""
    stripped = F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    return F.replace(F.replace(stripped, F.lit("\\n"), F.lit(" ")), F.lit("  "), F.lit(" "))


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_name``; colliding names are kept."""
    return df.toDF(*[normalize_name(c) for c in df.columns])
