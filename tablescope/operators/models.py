"""Baseline models per upload: L2 logistic regression and least squares.

Every upload gets its own features (its kept numeric columns with nulls as
0, then one indicator per category of its kept string columns), scaled by
the mean and population deviation over all its rows.  Centring is folded
into the unpenalized intercept: ``w . (x - mu) / sigma + b`` equals
``w . x / sigma + (b - w . mu / sigma)``, so the design stays sparse (one
non-zero per string column) and the coefficients ``w`` are unchanged.

Spark builds the design: statistics by aggregates, category slots by a
range-partitioned rank, and one sparse row per distinct row (rows equal in
``(dataset_id, row_no)`` are copies and become a weight).  Numbers and frequent categories are
looked up where a row lies; only its rare categories are joined with the feature table.  Each upload's
model is then fitted by an Arrow-batched pandas function (Newton steps for
the logistic objective, CGLS for the minimum-norm least-squares solution, which
large uploads take as Spark jobs), and held-out rows are scored back in Spark by joining the coefficient table,
so a stored coefficient table reproduces every prediction.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import is_numeric_type, q
from tablescope.operators import features, least_squares, profile
from tablescope.operators.running import rank_within
from tablescope.session import cut_lineage

INTERCEPT = "(intercept)"
#: Share of an upload's rows from which a category counts as frequent; a column has at most 50 of them.
FREQUENT = 0.02
COEF_SCHEMA = "key long, position int, coefficient double, converged boolean"
NOT_FITTED = pd.DataFrame({"key": [], "position": [], "coefficient": [], "converged": []})


@dataclass
class Design:
    """``rows``: ``key, row_no, dataset_id, weight, label, is_test, idx, val``.
    ``features``: ``key, position, feature_name, source_column, ordinal, category, mean, std``.
    ``uploads``: ``key, usable, target, n_features, low, high``.
    """

    rows: DataFrame
    features: DataFrame
    uploads: DataFrame


def build_design(keyed: DataFrame, key: str, target: str | None = None) -> Design:
    """Sparse standardized design per upload of a keyed, blank-nulled table.

    ``target=None`` picks each upload's first kept two-valued column and
    labels its values 0 and 1 in sorted order; a named target is used as a
    number for every upload.
    """
    fields = [f for f in keyed.schema.fields if f.name != key]
    order = {f.name: i + 1 for i, f in enumerate(fields)}
    spark = keyed.sparkSession
    kept = profile.column_counts(keyed, [key]).select(key, "column_name", "numeric", "dtype", "n_rows")
    src = spark.createDataFrame([(n, o) for n, o in order.items()], "column_name string, src_ordinal int")
    kept = F.broadcast(cut_lineage(kept.join(F.broadcast(src), "column_name")))

    numeric = [f.name for f in fields if is_numeric_type(f.dataType)]
    inf = F.lit(float("inf"))
    aggs = []
    for i, n in enumerate(numeric):
        x = F.coalesce(q(n).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"m{i}"), features.deviation(x).alias(f"s{i}"),
                 F.bool_or(F.abs(q(n).cast("double")) == inf).alias(f"i{i}")]
    stats = keyed.groupBy(key).agg(*aggs).select(key, F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"), F.coalesce(F.col(f"i{i}"), F.lit(False)).alias("has_inf"))
        for i, n in enumerate(numeric)])))
    num_feats = kept.where("numeric").join(stats, [key, "column_name"])
    num_pos = F.row_number().over(Window.partitionBy(key).orderBy("src_ordinal")).cast("int")
    num_feats = num_feats.select(
        key, num_pos.alias("position"), F.col("column_name").alias("feature_name"),
        F.col("column_name").alias("source_column"), F.col("src_ordinal").alias("ordinal"), F.lit(None).cast("string").alias("category"),
        "mean", "std", "has_inf")

    cats = features.category_counts(keyed, [key]).join(
        kept.where(F.col("dtype") == "string").select(key, "column_name", "n_rows"), [key, "column_name"])
    slots = rank_within(cats, [key, "src_ordinal"], "category", "slot")
    n_slots = slots.groupBy(key, "src_ordinal").agg(F.max("slot").alias("n_slots"))
    before = Window.partitionBy(key).orderBy("src_ordinal").rowsBetween(Window.unboundedPreceding, -1)
    offsets = n_slots.select(key, "src_ordinal", F.coalesce(F.sum("n_slots").over(before), F.lit(0)).alias("off"))
    n_num = num_feats.groupBy(key).agg(F.count(F.lit(1)).alias("n_num"))
    n = F.col("n_rows").cast("double")
    p = F.col("k") / n
    var = (F.col("k") * F.pow(F.lit(1.0) - p, 2) + (n - F.col("k")) * F.pow(p, 2)) / n
    cat_feats = slots.join(F.broadcast(offsets), [key, "src_ordinal"]).join(F.broadcast(n_num), key, "left").select(
        key, (F.coalesce(F.col("n_num"), F.lit(0)) + F.col("off") + F.col("slot")).cast("int").alias("position"),
        F.concat(F.col("column_name"), F.lit("_"), F.col("category")).alias("feature_name"),
        F.col("column_name").alias("source_column"), F.col("src_ordinal").alias("ordinal"), "category", p.alias("mean"), F.sqrt(var).alias("std"),
        F.lit(False).alias("has_inf"))
    # Rows and upload facts both derive from the feature table: store it once.
    feats = cut_lineage(num_feats.unionByName(cat_feats))
    num_feats = feats.where(F.col("category").isNull())
    cat_feats = feats.where(F.col("category").isNotNull())

    usable = feats.groupBy(key).agg(
        (~F.bool_or("has_inf")).alias("usable"), F.count(F.lit(1)).alias("n_features"))
    if target is None:
        tgt = profile.target_candidates(keyed, [key]).where("chosen").select(
            key, F.col("column_name").alias("target"), "low", "high")
    else:
        tgt = keyed.select(key).distinct().select(key, F.lit(target).alias("target"),
                                                  F.lit(None).cast("string").alias("low"),
                                                  F.lit(None).cast("string").alias("high"))
    uploads = cut_lineage(usable.join(tgt, key, "left"))

    # Per upload: the scaling of its numbers, and the entries of its frequent categories by column.
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    frequent = F.col("category").isNotNull() & (F.col("mean") >= FREQUENT)
    entry = F.struct("position", F.when(F.col("std") > 0, F.lit(1.0) / F.col("std")).alias("val"))
    scales = F.when(F.col("category").isNull(), F.struct("source_column", F.struct("position", "std")))
    lookups = feats.where(F.col("category").isNull() | frequent).groupBy(key).agg(
        F.map_from_entries(F.collect_list(scales)).alias("_scales"),
        *[F.map_from_entries(F.collect_list(F.when(frequent & (F.col("source_column") == c), F.struct("category", entry))))
          .alias(f"_s{i}") for i, c in enumerate(strings)])
    lookups = uploads.select(key, F.col("target").alias("_target"), F.col("low").alias("_low"), F.col("high").alias("_high")).join(lookups, key)

    def number(c: str):
        x, scale = F.coalesce(q(c).cast("double"), F.lit(0.0)), F.col("_scales")[c]
        return F.when((scale["std"] > 0) & (x != 0), F.struct(scale["position"].alias("position"), (x / scale["std"]).alias("val")))

    found = [F.element_at(f"_s{i}", F.coalesce(q(c), F.lit("NA"))) for i, c in enumerate(strings)]
    others = [f.name for f in fields if f.name != "row_no"]
    value = F.coalesce(*[F.when(F.col("_target") == c, q(c).cast("string")) for c in others])
    if target is None:
        label = F.when(value == F.col("_high"), 1.0).when(value == F.col("_low"), 0.0)
    else:
        label = value.cast("double")
    seen = keyed.join(F.broadcast(cut_lineage(lookups)), key).select(
        key, "row_no", F.col("dataset_id").alias("dataset_id"), label.alias("label"), F.lit(1).alias("copies"),
        F.filter(F.array(*map(number, numeric), *found), lambda e: e["val"].isNotNull()).alias("e"),
        F.filter(F.array(*[F.when(e.isNull(), F.struct(F.lit(c).alias("source_column"), F.coalesce(q(c), F.lit("NA")).alias("category")))
                           for c, e in zip(strings, found)]), lambda cell: cell.isNotNull()).alias("rare"))
    rare = seen.select(key, "row_no", F.inline("rare")).join(
        feats.where(F.col("category").isNotNull() & ~frequent & (F.col("std") > 0)).select(key, "source_column", "category", entry.alias("entry")),
        [key, "source_column", "category"]).select(key, "row_no", F.lit(0).alias("copies"), F.array("entry").alias("e"))

    # One row per distinct row, with its multiplicity.
    rows = seen.drop("rare").unionByName(rare, allowMissingColumns=True).groupBy(key, "row_no").agg(
        F.max("dataset_id").alias("dataset_id"), F.sum("copies").alias("weight"), F.max("label").alias("label"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("e")))).alias("e"))
    rows = rows.select(
        key, "row_no", "dataset_id", "weight", "label",
        features.is_test(F.col("dataset_id"), F.col("row_no")).alias("is_test"),
        F.col("e")["position"].alias("idx"), F.col("e")["val"].alias("val"))
    return Design(rows=rows, features=feats.drop("has_inf"), uploads=uploads)


def without_target(design: Design, key: str) -> Design:
    """The design without the features made from each upload's own target (its values, and 'NA')."""
    own = design.features.join(design.uploads.select(key, F.col("target").alias("source_column")), [key, "source_column"])
    listed = own.groupBy(key).agg(F.collect_set("position").alias("own"))
    others = F.filter(F.arrays_zip("idx", "val"), lambda e: ~F.array_contains("own", e["idx"]))
    rows = (design.rows.join(listed, key, "left")
            .withColumn("e", F.when(F.col("own").isNull(), F.arrays_zip("idx", "val")).otherwise(others))
            .withColumn("idx", F.col("e.idx")).withColumn("val", F.col("e.val")).drop("e", "own"))
    return Design(rows, design.features.join(own, [key, "position"], "left_anti"), design.uploads)


def _sparse(pdf: pd.DataFrame):
    lengths = pdf["idx"].map(len).to_numpy()
    rows = np.repeat(np.arange(len(pdf)), lengths)
    if lengths.sum():
        cols = np.concatenate(pdf["idx"].to_numpy()).astype(np.int64) - 1
        vals = np.concatenate(pdf["val"].to_numpy()).astype(np.float64)
    else:
        cols = np.zeros(0, dtype=np.int64)
        vals = np.zeros(0)
    return rows, cols, vals


def _sums_by(ids: np.ndarray, size: int):
    """A function that sums values by their id; ``ids`` are sorted and below ``size``."""
    starts = np.flatnonzero(np.diff(ids, prepend=-1))
    present = ids[starts]

    def sums(values: np.ndarray) -> np.ndarray:
        out = np.zeros(size)
        if len(starts):
            out[present] = np.add.reduceat(values, starts)
        return out

    return sums


def _newton(rows: np.ndarray, cols: np.ndarray, vals: np.ndarray, sign: np.ndarray, weight: np.ndarray, p: int,
            max_steps: int = 200, gtol: float = 1e-9):
    """Minimize the logistic objective by Newton steps, each solved by scaled conjugate gradients.

    Text columns with a value of its own in most rows give many features of very different
    curvature.  A Newton step takes that into account, so that few passes over the entries suffice; within a
    step the features are centred, which takes the intercept out of it.

    Stops when the gradient is below ``gtol * max(1, |f|)`` or when no step lowers ``f`` any more (the optimum is
    then reached to floating-point precision).  Returns weights, intercept and whether one of these ended it.
    """
    n = len(sign)
    by_col = np.argsort(cols, kind="stable")
    row_sums, col_sums = _sums_by(rows, n), _sums_by(cols[by_col], p)
    rows_by_col, vals_by_col = rows[by_col], vals[by_col]

    def gathered(r):
        return col_sums(vals_by_col * r[rows_by_col])

    def loss(w, m):
        return np.sum(weight * np.logaddexp(0.0, -sign * m)) + 0.5 * w.dot(w)

    w, b, m = np.zeros(p), 0.0, np.zeros(n)
    f = loss(w, m)
    for _ in range(max_steps):
        wrong = 0.5 * (1.0 + np.tanh(-0.5 * sign * m))
        pull = -sign * weight * wrong
        gw, gb = gathered(pull) + w, pull.sum()
        relative = np.max(np.abs(np.append(gw, gb))) / max(1.0, abs(f))
        if relative <= gtol:
            return w, b, True
        curve = weight * wrong * (1.0 - wrong)
        total = max(curve.sum(), 1e-300)
        mean = gathered(curve) / total
        scale = np.maximum(col_sums(vals_by_col ** 2 * curve[rows_by_col]) - total * mean ** 2, 0.0) + 1.0
        dw, dm, r = np.zeros(p), np.zeros(n), mean * gb - gw
        q = r / scale
        rz = r.dot(q)
        enough = min(0.01, relative) * rz
        for _ in range(1000):
            if rz <= 0:
                break
            qm = row_sums(vals * q[cols]) - mean.dot(q)
            bent = curve * qm
            hq = gathered(bent) - mean * bent.sum() + q
            size = rz / q.dot(hq)
            dw += size * q
            dm += size * qm
            r -= size * hq
            z = r / scale
            rz, before = r.dot(z), rz
            if rz <= enough:
                break
            q = z + rz / before * q
        dm -= gb / total
        db = -gb / total - mean.dot(dw)
        slope, step = gw.dot(dw) + gb * db, 1.0
        for _ in range(60):
            f_new = loss(w + step * dw, m + step * dm)
            if f_new <= f + 1e-4 * step * slope:
                break
            step *= 0.5
        else:
            return w, b, True
        if f_new >= f:
            return w, b, True
        w, b, m, f = w + step * dw, b + step * db, m + step * dm, f_new
    return w, b, False


def fit_logistic_upload(pdf: pd.DataFrame) -> pd.DataFrame:
    """Minimize 0.5 |w|^2 + sum of weighted log(1 + exp(-s (w.x + b))) for one upload."""
    key = int(pdf["key"].iloc[0])
    p = int(pdf["n_features"].iloc[0])
    train = pdf.reset_index(drop=True)
    if train["label"].nunique() < 2:
        return NOT_FITTED
    rows, cols, vals = _sparse(train)
    sign = 2.0 * train["label"].to_numpy() - 1.0
    w, b, converged = _newton(rows, cols, vals, sign, train["weight"].to_numpy().astype(np.float64), p)
    return pd.DataFrame({"key": key, "position": np.arange(p + 1, dtype=np.int32),
                         "coefficient": np.append(b, w), "converged": converged})


def fit_least_squares_upload(pdf: pd.DataFrame) -> pd.DataFrame:
    """Minimum-norm least squares with an intercept for one upload (CGLS from zero)."""
    key = int(pdf["key"].iloc[0])
    p = int(pdf["n_features"].iloc[0])
    train = pdf.reset_index(drop=True)
    rows, cols, vals = _sparse(train)
    n = len(train)
    w = train["weight"].to_numpy().astype(np.float64)
    sw = np.sqrt(w)
    y = train["label"].to_numpy()
    y_mean = np.sum(w * y) / w.sum()
    x_mean = np.bincount(cols, weights=vals * w[rows], minlength=p) / w.sum()

    def a_mul(v):
        return sw * (np.bincount(rows, weights=vals * v[cols], minlength=n) - x_mean.dot(v))

    def at_mul(u):
        su = sw * u
        return np.bincount(cols, weights=vals * su[rows], minlength=p) - x_mean * su.sum()

    rhs = sw * (y - y_mean)
    beta = np.zeros(p)
    r = rhs.copy()
    s = at_mul(r)
    d = s.copy()
    gamma = s.dot(s)
    gamma0 = gamma
    for _ in range(20000):
        converged = bool(gamma <= 1e-26 * max(gamma0, 1e-300) or gamma == 0)
        if converged:
            break
        qv = a_mul(d)
        alpha = gamma / qv.dot(qv)
        beta += alpha * d
        r -= alpha * qv
        s = at_mul(r)
        gamma_new = s.dot(s)
        d = s + (gamma_new / gamma) * d
        gamma = gamma_new
    b = y_mean - x_mean.dot(beta)
    return pd.DataFrame({"key": key, "position": np.arange(p + 1, dtype=np.int32),
                         "coefficient": np.append(b, beta), "converged": converged})


#: Labelled rows per upload that a classifier is trained on, at most (about).
TRAIN_ROWS = 2_000_000
#: Training rows up to which one task solves an upload's least squares.
TASK_ROWS = 500_000


def fit(design: Design, key: str, kind: str, which: DataFrame | None = None,
        train_rows: int = TRAIN_ROWS, task_rows: int = TASK_ROWS) -> DataFrame:
    """Coefficients ``(key, position, coefficient, converged)`` per usable upload; position 0 is
    the intercept of the uncentred design.  ``which`` limits the uploads.

    All uploads are fitted together from their training rows alone.  Of uploads with more than
    ``train_rows`` of them a classifier uses about that many, chosen by a hash; least squares uses all.
    One pandas task fits an upload, but for least squares with more than ``task_rows``: there all tasks
    share the steps (see ``least_squares``), which gives the same solution.
    """
    ups = design.uploads.where("usable").select(key, "n_features")
    if which is not None:
        ups = ups.join(which, key, "left_semi")
    train = design.rows.where(~F.col("is_test") & F.col("label").isNotNull()).join(ups, key)
    sizes = train.groupBy(key).agg(F.count(F.lit(1)).alias("n_train"))
    columns = [F.col(key).cast("long").alias("key"), "weight", "label", "idx", "val"]
    if kind == "logistic":
        place = F.pmod(F.xxhash64("dataset_id", "row_no"), F.lit(1_000_000))
        chosen = train.join(sizes, key).where(place < F.lit(1_000_000.0) * train_rows / F.col("n_train"))
        return (chosen.select(*columns, "n_features").groupBy("key").applyInPandas(fit_logistic_upload, COEF_SCHEMA)
                .withColumnRenamed("key", key))
    large = cut_lineage(sizes.where(F.col("n_train") > task_rows).select(key))
    if large.isEmpty():
        small, shared = train, None
    else:
        small = train.join(large, key, "left_anti")
        shared = least_squares.fit_blocks(train.join(large, key, "left_semi").select(*columns, "row_no"))
    coefs = small.select(*columns, "n_features").groupBy("key").applyInPandas(fit_least_squares_upload, COEF_SCHEMA)
    return (coefs if shared is None else coefs.unionByName(shared)).withColumnRenamed("key", key)


def decision(design: Design, coefs: DataFrame, key: str) -> DataFrame:
    """``w . x / sigma + b`` for every row of the fitted uploads, computed by joins."""
    intercept = coefs.where(F.col("position") == 0).select(key, F.col("coefficient").alias("b"))
    entries = design.rows.select(key, "row_no", F.inline(F.arrays_zip(
        F.col("idx").alias("position"), F.col("val").alias("v"))))
    dots = entries.join(coefs.where(F.col("position") > 0), [key, "position"]).groupBy(key, "row_no").agg(
        F.sum(F.col("v") * F.col("coefficient")).alias("dot"))
    rows = design.rows.join(F.broadcast(intercept), key)
    return rows.join(dots, [key, "row_no"], "left").select(
        key, "row_no", "dataset_id", "weight", "label", "is_test",
        (F.coalesce(F.col("dot"), F.lit(0.0)) + F.col("b")).alias("decision"))


def named_coefficients(design: Design, coefs: DataFrame, key: str) -> DataFrame:
    """Coefficients of the standardized features and the centred intercept."""
    feats = design.features.join(coefs, [key, "position"])
    shift = feats.groupBy(key).agg(
        F.sum(F.when(F.col("std") > 0, F.col("coefficient") * F.col("mean") / F.col("std"))
              .otherwise(F.lit(0.0))).alias("shift"))
    intercept = coefs.where(F.col("position") == 0).join(shift, key).select(
        key, F.lit(0).alias("position"), F.lit(INTERCEPT).alias("feature_name"),
        (F.col("coefficient") + F.coalesce(F.col("shift"), F.lit(0.0))).alias("coefficient"))
    return feats.select(key, "position", "feature_name", "coefficient").unionByName(intercept)


def classification_uploads(design: Design, key: str) -> DataFrame:
    """Uploads whose non-null labels call for classification."""
    lab = design.rows.where(F.col("label").isNotNull())
    agg = lab.groupBy(key).agg(
        F.count_distinct("label").alias("n_values"),
        F.bool_and(F.col("label").isin(0.0, 1.0)).alias("only01"))
    return agg.where((F.col("n_values") == 2) | ((F.col("n_values") <= 2) & F.col("only01"))).select(key)


def repeat_rows(df: DataFrame) -> DataFrame:
    """Expand weighted rows back into their copies."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("weight").cast("int")))).drop("_copy")


def held_out(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("is_test") & F.col("label").isNotNull())


def held_out_decision(design: Design, coefs: DataFrame, key: str) -> DataFrame:
    """``decision`` for the labelled held-out rows, the only ones whose entries are read."""
    return decision(replace(design, rows=held_out(design.rows)), coefs, key)
