"""Model features of a cleaned table: category indicators, feature list,
scaling statistics and the reproducible hold-out split.

Features follow the profiler's preparation: numeric columns (nulls as 0)
come first in table order, then one 0/1 indicator per distinct value of each
string column (nulls as 'NA'), values in code-point order, none dropped.
Booleans and timestamps are not features.

The indicator matrix is never materialized to compute its statistics: an
indicator's mean is its category's share ``k / n`` and its population
variance ``(k (1 - p)^2 + (n - k) p^2) / n``, so scaling needs only the
category counts (one aggregate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import holdout_fraction, is_numeric_type, q
from tablescope.operators.running import rank_within

HOLDOUT_SEED = 42
HOLDOUT_FRACTION = 0.2


def _group_fields(df: DataFrame, group: Sequence[str]) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in group]


def deviation(x: Column) -> Column:
    """Population deviation as an aggregate, exactly 0 for constant values.

    Merging the partial deviations of equal numbers may leave a rounding error, which must not be scaled by.
    """
    return F.when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(F.stddev_pop(x))


def category_counts(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(group..., src_ordinal, column_name, category, k)`` for every string column.

    Nulls count as the category 'NA'.
    """
    group = list(group)
    fields = _group_fields(df, group)
    strings = [(i + 1, f.name) for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
    if not strings:
        schema = ", ".join([f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group]
                           + ["src_ordinal int", "column_name string", "category string", "k bigint"])
        return df.sparkSession.createDataFrame([], schema)
    cells = F.array(*[
        F.struct(F.lit(o).alias("src_ordinal"), F.lit(n).alias("column_name"),
                 F.coalesce(q(n), F.lit("NA")).alias("category"))
        for o, n in strings
    ])
    long = df.select(*group, F.inline(cells))
    return long.groupBy(*group, "src_ordinal", "column_name", "category").agg(F.count(F.lit(1)).alias("k"))


def one_hot_slots(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(group..., src_ordinal, column_name, slot, category, feature_name, k)``."""
    group = list(group)
    counts = category_counts(df, group)
    ranked = rank_within(counts, group + ["src_ordinal"], "category", "slot")
    return ranked.select(
        *group, "src_ordinal", "column_name", "slot", "category",
        F.concat(F.col("column_name"), F.lit("_"), F.col("category")).alias("feature_name"), "k")


def feature_list(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(group..., position, feature_name, source_column, kind, category)`` in model order."""
    group = list(group)
    fields = _group_fields(df, group)
    numeric = [(i + 1, f.name) for i, f in enumerate(fields) if is_numeric_type(f.dataType)]
    spark = df.sparkSession
    num_rows = spark.createDataFrame(
        [(j + 1, n, o) for j, (o, n) in enumerate(numeric)],
        "num_pos int, column_name string, src_ordinal int")
    slots = one_hot_slots(df, group)
    sizes = slots.groupBy(*group, "src_ordinal").agg(F.max("slot").alias("n_slots"))
    before = Window.partitionBy(*group).orderBy("src_ordinal").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "src_ordinal",
                           F.coalesce(F.sum("n_slots").over(before), F.lit(0)).alias("offset"))
    cat = slots.join(offsets, group + ["src_ordinal"]).select(
        *group,
        (F.lit(len(numeric)) + F.col("offset") + F.col("slot")).cast("int").alias("position"),
        "feature_name", F.col("column_name").alias("source_column"),
        F.lit("indicator").alias("kind"), "category", "k")
    if group:
        keys = df.select(*group).distinct()
        num = keys.crossJoin(F.broadcast(num_rows))
    else:
        num = num_rows
    num = num.select(*group, F.col("num_pos").alias("position"), F.col("column_name").alias("feature_name"),
                     F.col("column_name").alias("source_column"), F.lit("numeric").alias("kind"),
                     F.lit(None).cast("string").alias("category"), F.lit(None).cast("long").alias("k"))
    return num.unionByName(cat)


def scaling(df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``(group..., position, feature_name, source_column, kind, category, mean, std)``.

    Mean and population deviation over all rows; a numeric feature holding an
    infinite value has null statistics.
    """
    group = list(group)
    fields = _group_fields(df, group)
    numeric = [f.name for f in fields if is_numeric_type(f.dataType)]
    inf = F.lit(float("inf"))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, n in enumerate(numeric):
        x = F.coalesce(q(n).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"m{i}"), deviation(x).alias(f"s{i}"),
                 F.bool_or(F.abs(q(n).cast("double")) == inf).alias(f"i{i}")]
    stats = df.groupBy(*group).agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(n).alias("source_column"),
                 F.when(~F.coalesce(F.col(f"i{i}"), F.lit(False)), F.col(f"m{i}")).alias("mean"),
                 F.when(~F.coalesce(F.col(f"i{i}"), F.lit(False)), F.col(f"s{i}")).alias("std"))
        for i, n in enumerate(numeric)
    ]) if numeric else None
    feats = feature_list(df, group)
    n_rows = stats.select(*group, "n_rows")
    cat = feats.where(F.col("kind") == "indicator")
    if group:
        cat = cat.join(n_rows, group)
    else:
        cat = cat.crossJoin(F.broadcast(n_rows))
    n = F.col("n_rows").cast("double")
    p = F.col("k") / n
    var = (F.col("k") * F.pow(F.lit(1.0) - p, 2) + (n - F.col("k")) * F.pow(p, 2)) / n
    cat = cat.select(*group, "position", "feature_name", "source_column", "kind", "category",
                     p.alias("mean"), F.sqrt(var).alias("std"))
    if cells is None:
        return cat
    num_stats = stats.select(*group, F.inline(cells))
    num = feats.where(F.col("kind") == "numeric").join(num_stats, group + ["source_column"]).select(
        *group, "position", "feature_name", "source_column", "kind", "category", "mean", "std")
    return num.unionByName(cat)


def with_zeros(n_rows: Column, n_values: Column, mean: Column, variance: Column) -> tuple[Column, Column]:
    """Mean and population deviation of ``n_values`` values with zeros added up to ``n_rows``.

    Deviations are combined, not squares subtracted: constant columns get
    exactly 0, and large means do not swallow small differences.
    """
    share = F.coalesce(n_values, F.lit(0)) / n_rows
    mean, variance = F.coalesce(mean, F.lit(0.0)), F.coalesce(variance, F.lit(0.0))
    return mean * share, F.sqrt(variance * share + mean * mean * share * (1 - share))


def is_test(dataset_id: Column, row_no: Column, fraction: float = HOLDOUT_FRACTION,
            seed: int = HOLDOUT_SEED) -> Column:
    """Held out when MD5('seed:dataset_id:row_no') maps below ``fraction``."""
    return holdout_fraction(dataset_id, row_no, seed=seed) < F.lit(fraction)
