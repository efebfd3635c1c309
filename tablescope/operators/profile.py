"""Column profiles of a cleaned table: missing values, distinct values,
duplicates, quartiles, outliers, target candidates and quality findings.

Every function takes a table whose blank text and NaN are already null and an
optional list of ``group`` columns.  With no group the table is profiled as a
whole; with ``group=["dataset_id"]`` every upload is profiled on its own in the
same job, and a column counts as kept for an upload only if it holds a value
there.  Results are long tables (one row per column, or per group and column),
so their size follows the schema width, never the row count.

Cost model: per-column counts are one wide aggregate (partial aggregation
before the shuffle, one row per group after it); quartiles use
``exact_quantiles``; duplicates shuffle a 16-byte row fingerprint instead of
whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    FLOAT_TYPES,
    format_one_decimal,
    is_numeric_type,
    percent,
    q,
    round_half_even,
)
from tablescope.operators.quantiles import exact_quantiles
from tablescope.session import cut_lineage

MISSING_THRESHOLD = 30.0
OUTLIER_THRESHOLD = 1.0
IQR_FACTOR = 1.5


def _fields(df: DataFrame, group: Sequence[str]) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in group]


def join_on_group(left: DataFrame, right: DataFrame, group: Sequence[str], how: str = "inner"):
    """Join per-group results; with no group, ``right`` is a single row."""
    if group:
        return left.join(right, list(group), how)
    return left.crossJoin(F.broadcast(right))


def column_counts(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(group..., ordinal, column_name, dtype, kind, n_rows, n_missing)`` for kept columns.

    ``ordinal`` is the 1-based position among the columns that hold at least
    one value (in the group, when grouped).  One aggregate over the table.
    """
    group = list(group)
    fields = _fields(df, group)
    counts = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(q(f.name)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    cells = F.array(*[
        F.struct(
            F.lit(i + 1).alias("src_ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            F.lit(is_numeric_type(f.dataType)).alias("numeric"),
            F.col(f"c{i}").alias("n_values"),
        )
        for i, f in enumerate(fields)
    ])
    long = counts.select(*group, "n_rows", F.inline(cells)).where(F.col("n_values") > 0)
    w = Window.partitionBy(*group).orderBy("src_ordinal") if group else Window.orderBy("src_ordinal")
    return long.select(
        *group,
        F.row_number().over(w).cast("int").alias("ordinal"),
        "column_name",
        "dtype",
        "numeric",
        "n_rows",
        (F.col("n_rows") - F.col("n_values")).alias("n_missing"),
    )


def numeric_values(df: DataFrame, group: Sequence[str] = (), finite: bool = False) -> DataFrame:
    """Long table ``(group..., src_ordinal, column_name, v)`` of the non-null numeric values.

    With ``finite=True`` infinities are left out too.
    """
    group = list(group)
    fields = [f for f in _fields(df, group) if is_numeric_type(f.dataType)]
    all_fields = _fields(df, group)
    if not fields:
        schema = ", ".join([f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group]
                           + ["src_ordinal int", "column_name string", "v double"])
        return df.sparkSession.createDataFrame([], schema)
    cells = F.array(*[
        F.struct(
            F.lit(all_fields.index(f) + 1).alias("src_ordinal"),
            F.lit(f.name).alias("column_name"),
            q(f.name).cast("double").alias("v"),
        )
        for f in fields
    ])
    long = df.select(*group, F.inline(cells)).where(F.col("v").isNotNull())
    if finite:
        long = long.where((F.abs(F.col("v")) != F.lit(float("inf"))) & ~F.isnan(F.col("v")))
    return long


def iqr_fences(df: DataFrame, group: Sequence[str] = (), k: float = IQR_FACTOR) -> DataFrame:
    """Linearly interpolated quartiles and ``k``-IQR fences per numeric column."""
    group = list(group)
    keys = group + ["src_ordinal", "column_name"]
    quart = exact_quantiles(numeric_values(df, group), keys, "v", (0.25, 0.75),
                            broadcast_stats=not group)
    return quart.select(
        *keys,
        F.col("n"),
        F.col("q0").alias("q1"),
        F.col("q1").alias("q3"),
        (F.col("q1") - F.col("q0")).alias("iqr"),
        (F.col("q0") - F.lit(k) * (F.col("q1") - F.col("q0"))).alias("lower_fence"),
        (F.col("q1") + F.lit(k) * (F.col("q1") - F.col("q0"))).alias("upper_fence"),
    )


def outlier_counts(df: DataFrame, group: Sequence[str] = (), k: float = IQR_FACTOR) -> DataFrame:
    """Fences plus ``n_outliers`` (values strictly outside) and ``outlier_pct``.

    The share is over all rows of the table (or group), missing ones included.
    Columns whose IQR is zero are kept here with null counts; callers decide.
    """
    group = list(group)
    keys = group + ["src_ordinal", "column_name"]
    fences = iqr_fences(df, group, k)
    bounds = fences.select(*keys, "lower_fence", "upper_fence")
    values = numeric_values(df, group)
    joined = values.join(F.broadcast(bounds) if not group else bounds, keys)
    counted = joined.groupBy(*keys).agg(
        F.count_if((F.col("v") < F.col("lower_fence")) | (F.col("v") > F.col("upper_fence")))
        .alias("n_out")
    )
    n_rows = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows"))
    out = join_on_group(fences.join(counted, keys, "left"), n_rows, group)
    nonzero = F.col("iqr") != 0
    n_out = F.when(nonzero, F.coalesce(F.col("n_out"), F.lit(0)))
    return out.select(
        *keys, "n", "q1", "q3", "iqr", "lower_fence", "upper_fence", "n_rows",
        n_out.alias("n_outliers"),
        F.when(nonzero, percent(F.coalesce(F.col("n_out"), F.lit(0)), F.col("n_rows"))).alias("outlier_pct"),
    )


def row_fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """128-bit MD5 fingerprint of a whole row, with null equal to null.

    Values are serialized as JSON text (field names included, so a null is
    told apart from any value, and -0.0 is folded into 0.0 to compare numbers
    by value).  Shuffling 16 bytes per row instead of the row itself keeps
    duplicate detection cheap for wide rows with long text.
    """
    parts = []
    for name in columns:
        f = df.schema[name]
        c = q(name)
        if isinstance(f.dataType, FLOAT_TYPES):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = c.cast("string")  # JSON would keep milliseconds only
        parts.append(c.alias(f"c{len(parts)}"))
    return F.unhex(F.md5(F.to_json(F.struct(*parts))))


def duplicate_counts(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(group..., n_rows, n_duplicates)``: rows minus distinct rows, null equal to null.

    Columns left empty do not change row equality, so the whole row is
    compared.  Two aggregates: rows per fingerprint, then a sum per group.
    """
    group = list(group)
    fp = row_fingerprint(df, df.columns)
    per_row = df.select(*group, fp.alias("fp")).groupBy(*group, "fp").agg(F.count(F.lit(1)).alias("c"))
    return per_row.groupBy(*group).agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.col("c") - 1).alias("n_duplicates"),
    )


def distinct_counts(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(group..., column_name, n_distinct)``: exact distinct non-null values per column.

    Catalyst plans the many ``count_distinct`` calls as one expand plus two
    partially aggregated stages, so no group is ever buffered whole.
    """
    group = list(group)
    fields = _fields(df, group)
    agg = df.groupBy(*group).agg(*[F.count_distinct(q(f.name)).alias(f"d{i}") for i, f in enumerate(fields)])
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"d{i}").alias("n_distinct"))
        for i, f in enumerate(fields)
    ])
    return agg.select(*group, F.inline(cells))


def _canonical_text(df: DataFrame, name: str) -> Column:
    """A column's value as text that is equal exactly when the values are equal."""
    f = df.schema[name]
    c = q(name)
    if isinstance(f.dataType, FLOAT_TYPES):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    return c.cast("string")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct values per column from HyperLogLog++ sketches (``rsd`` relative error).

    The table is reshaped to ``(column, value)`` so that each column gets its
    own sketch (one wide aggregate of many high-precision sketches is far
    slower).  Columns whose estimate is at most ``exact_below`` are then
    counted exactly, which is cheap because few distinct values remain after
    the map-side combine.
    """
    names = df.columns
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), _canonical_text(df, c).alias("v"))
        for i, c in enumerate(names)
    ])
    long = df.select(F.inline(cells)).where(F.col("v").isNotNull())
    est = {r.ordinal: int(r.n) for r in
           long.groupBy("ordinal").agg(F.approx_count_distinct("v", rsd).alias("n")).collect()}
    small = [o for o in range(1, len(names) + 1) if est.get(o, 0) <= exact_below]
    exact = {}
    if small:
        exact = {r.ordinal: int(r.n) for r in
                 long.where(F.col("ordinal").isin(small)).select("ordinal", "v").distinct()
                 .groupBy("ordinal").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(o, c, exact.get(o, est.get(o, 0))) for o, c in enumerate(names, start=1)]
    return df.sparkSession.createDataFrame(rows, "ordinal int, column_name string, n_distinct bigint")


def two_valued_columns(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(group..., column_name, is_two, low, high)`` for every column.

    A column has exactly two distinct values when its minimum differs from
    its maximum and no value differs from both: two plain aggregates, with no
    distinct-value shuffle at all.
    """
    group = list(group)
    fields = [f for f in _fields(df, group) if not isinstance(
        f.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))]
    if not fields:
        return df.sparkSession.createDataFrame([], ", ".join(
            [f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group]
            + ["column_name string", "is_two boolean", "low string", "high string"]))
    bounds = df.groupBy(*group).agg(*[
        e for i, f in enumerate(fields)
        for e in (F.min(q(f.name)).alias(f"mn{i}"), F.max(q(f.name)).alias(f"mx{i}"))
    ])
    # One row per group: sent to the rows, which then don't have to move.
    bounds = F.broadcast(cut_lineage(bounds))
    joined = df.join(bounds, group) if group else df.crossJoin(bounds)
    others = joined.groupBy(*group).agg(*[
        F.count_if((q(f.name) != F.col(f"mn{i}")) & (q(f.name) != F.col(f"mx{i}"))).alias(f"o{i}")
        for i, f in enumerate(fields)
    ])
    others = others.join(bounds, group) if group else others.crossJoin(bounds)
    cells = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            ((F.col(f"mn{i}") != F.col(f"mx{i}")) & (F.col(f"o{i}") == 0)).alias("is_two"),
            F.col(f"mn{i}").cast("string").alias("low"),
            F.col(f"mx{i}").cast("string").alias("high"),
        )
        for i, f in enumerate(fields)
    ])
    return others.select(*group, F.inline(cells)).select(
        *group, "column_name", F.coalesce(F.col("is_two"), F.lit(False)).alias("is_two"), "low", "high")


def target_candidates(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Kept columns with exactly two distinct values; ``chosen`` marks the first."""
    group = list(group)
    kept = column_counts(df, group).select(*group, "ordinal", "column_name")
    two = two_valued_columns(df, group).where("is_two")
    cand = kept.join(two, group + ["column_name"])
    w = Window.partitionBy(*group).orderBy("ordinal") if group else Window.orderBy("ordinal")
    return cand.select(*group, "ordinal", "column_name", (F.row_number().over(w) == 1).alias("chosen"),
                       "low", "high")


def missing_profile(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Kept columns with ``n_missing`` and ``missing_pct`` (two decimals, ties to even)."""
    counts = column_counts(df, group)
    return counts.withColumn("missing_pct", round_half_even(percent(F.col("n_missing"), F.col("n_rows")), 2))


def outlier_label(name: Column, pct: Column) -> Column:
    """'NAME (P% outliers)' with P to one decimal, exact binary rounding."""
    return F.concat(name, F.lit(" ("), format_one_decimal(pct), F.lit("% outliers)"))


def quality_findings(df: DataFrame, group: Sequence[str] = (),
                     missing_threshold: float = MISSING_THRESHOLD,
                     outlier_threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Missingness, duplicate and outlier findings as ordered sentences.

    ``(group..., seq, kind, message)``; ``seq`` numbers only the findings
    present, in the fixed order missing, duplicates, outliers.  Column names
    are listed in table order.
    """
    group = list(group)
    miss = (
        missing_profile(df, group)
        .where(F.col("missing_pct") > missing_threshold)
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list(F.struct("ordinal", "column_name"))).alias("cols"))
        .where(F.size("cols") > 0)
        .select(*group, F.lit(1).alias("rank"), F.lit("missing").alias("kind"),
                F.concat(F.lit("High missingness (>30%) in columns: "),
                         F.array_join(F.transform("cols", lambda s: s["column_name"]), ", ")).alias("message"))
    )
    dups = (
        duplicate_counts(df, group)
        .where(F.col("n_duplicates") > 0)
        .select(*group, F.lit(2).alias("rank"), F.lit("duplicates").alias("kind"),
                F.concat(F.lit("Found "), F.col("n_duplicates").cast("string"), F.lit(" duplicate rows"))
                .alias("message"))
    )
    outs = outlier_counts(df, group)
    flagged = outs.where(F.col("outlier_pct") > outlier_threshold).select(
        *group, "src_ordinal", outlier_label(F.col("column_name"), F.col("outlier_pct")).alias("label"))
    outl = (
        flagged.groupBy(*group)
        .agg(F.sort_array(F.collect_list(F.struct("src_ordinal", "label"))).alias("items"))
        .where(F.size("items") > 0)
        .select(*group, F.lit(3).alias("rank"), F.lit("outliers").alias("kind"),
                F.concat(F.lit("Potential outlier columns: "),
                         F.array_join(F.transform("items", lambda s: s["label"]), ", ")).alias("message"))
    )
    allf = miss.unionByName(dups).unionByName(outl)
    w = Window.partitionBy(*group).orderBy("rank") if group else Window.orderBy("rank")
    return allf.select(*group, F.row_number().over(w).cast("int").alias("seq"), "kind", "message")
