"""Baseline model queries: one model per bulk upload.

Every upload is cleaned on its own, gets its own standardized features, and
is split by the MD5 hold-out rule.  The automatic target is the upload's
first kept two-valued column (L2 logistic regression); the explicit target
``visits`` gives minimum-norm least squares, or classification when its
values are two-valued.  See ``tablescope.operators.models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import format_three_decimals, q
from tablescope.operators import models
from tablescope.operators.cleaning import blank_to_null
from tablescope.plans.by_upload import KEY, keyed_uploads
from tablescope.plans.bulk_table import raw
from tablescope.session import cut_lineage, output_dir

REGRESSION_TARGET = "visits"
NO_TARGET = "No valid target found or insufficient data for training baseline model."


def _design(spark: SparkSession, base_dir: str, target: str | None) -> models.Design:
    return _stored_design(keyed_uploads(raw(spark, base_dir)), target)


def _stored_design(keyed: DataFrame, target: str | None) -> models.Design:
    d = models.build_design(keyed, KEY, target)
    # The design feeds a fit and one or more scoring passes: store it once.
    return models.Design(rows=cut_lineage(d.rows), features=d.features, uploads=d.uploads)


def logistic_models(spark: SparkSession, base_dir: str):
    return logistic_models_of(keyed_uploads(raw(spark, base_dir)))


def logistic_models_of(keyed: DataFrame):
    """Design and coefficients of the classifiers of keyed bulk uploads."""
    d = _stored_design(keyed, None)
    coefs = cut_lineage(models.fit(d, KEY, "logistic"))
    return d, coefs


def _scored_classes(d: models.Design, coefs: DataFrame) -> DataFrame:
    scored = models.held_out_decision(d, coefs, KEY)
    return scored.select(KEY, "row_no", "weight", F.col("label").cast("int").alias("label"),
                         (F.col("decision") > 0).cast("int").alias("prediction"))


def fit_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of every upload's baseline classifier, intercept included."""
    d, coefs = logistic_models(spark, base_dir)
    named = models.named_coefficients(d, coefs, KEY)
    return named.select(F.col(KEY).alias("dataset_id"), "feature_name", "coefficient")


def predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out labelled rows (repeats kept) with label and predicted class."""
    d, coefs = logistic_models(spark, base_dir)
    out = models.repeat_rows(_scored_classes(d, coefs))
    return out.select(F.col(KEY).alias("dataset_id"), "row_no", "label", "prediction")


def accuracy_of(d: models.Design, coefs: DataFrame) -> DataFrame:
    s = _scored_classes(d, coefs)
    return s.groupBy(KEY).agg(
        F.sum("weight").cast("long").alias("n_test"),
        (F.sum(F.when(F.col("label") == F.col("prediction"), F.col("weight")).otherwise(0))
         / F.sum("weight")).alias("score"))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of every upload's baseline classifier."""
    d, coefs = logistic_models(spark, base_dir)
    return accuracy_of(d, coefs).withColumnRenamed(KEY, "dataset_id")


def baseline_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target, task, held-out score and report sentence of every upload's baseline."""
    return baseline_of(*logistic_models(spark, base_dir))


def baseline_of(d: models.Design, coefs: DataFrame) -> DataFrame:
    fitted = coefs.groupBy(KEY).agg(F.lit(True).alias("fitted"), F.bool_and("converged").alias("converged"))
    acc = accuracy_of(d, coefs)
    out = d.uploads.select(KEY, "target").join(fitted, KEY, "left").join(acc, KEY, "left")
    ok = F.coalesce(F.col("fitted"), F.lit(False))
    message = (
        F.when(F.col("target").isNull(), F.lit(NO_TARGET))
        .when(ok & F.col("score").isNotNull(),
              F.concat(F.lit("Trained classification model; validation score: "),
                       format_three_decimals(F.col("score")),
                       F.when(F.col("converged"), "").otherwise(" (training stopped before it converged)")))
    )
    return out.select(F.col(KEY).alias("dataset_id"), "target",
                      F.when(ok, "classification").alias("task"),
                      F.when(ok, F.col("score")).alias("score"), message.alias("message"))


def save_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every fitted classifier as a coefficient table and report what was saved.

    Models go to ``<out_dir>/dataset_id=<id>/`` (replacing earlier models of
    the same uploads): one row per feature with its source column, category,
    scaling and coefficient, plus the intercept at position 0.  ``load_model``
    with ``score_saved`` or ``score_saved_cells`` reproduces the predictions from raw rows or parsed cells.
    """
    out_dir = out_dir or output_dir(spark, "models")
    return save_models_of(*logistic_models(spark, base_dir), out_dir)


def save_models_of(d: models.Design, coefs: DataFrame, out_dir: str) -> DataFrame:
    table = d.features.join(coefs, [KEY, "position"]).select(
        KEY, "position", "feature_name", "source_column", "ordinal", "category", "mean", "std", "coefficient")
    intercept = coefs.where(F.col("position") == 0).select(
        KEY, "position", F.lit(models.INTERCEPT).alias("feature_name"),
        F.lit(None).cast("string").alias("source_column"), F.lit(None).cast("int").alias("ordinal"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("std"), "coefficient")
    targets = d.uploads.select(KEY, "target", "low", "high")
    saved = table.unionByName(intercept).join(targets, KEY).withColumnRenamed(KEY, "dataset_id")
    (saved.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dataset_id").parquet(out_dir))
    n_train = d.rows.where(~F.col("is_test") & F.col("label").isNotNull()).groupBy(KEY).agg(
        F.sum("weight").cast("long").alias("n_train"))
    fitted = coefs.select(KEY).distinct()
    return fitted.join(d.uploads.select(KEY, F.col("n_features").cast("long")), KEY).join(n_train, KEY).select(
        F.col(KEY).alias("dataset_id"), F.lit("classification").alias("task"), "n_features", "n_train")


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """A stored coefficient table (see ``save_model``)."""
    return spark.read.parquet(path)


def score_saved(model: DataFrame, rows: DataFrame) -> DataFrame:
    """``dataset_id, row_no, decision`` of raw bulk rows under a stored model.

    ``rows`` hold ``dataset_id, row_no`` and the columns; blank text and NaN are cleaned as in training.
    """
    # Rows equal in (dataset_id, row_no) are copies: score each once.
    clean = blank_to_null(rows).dropDuplicates(["dataset_id", "row_no"])
    values = clean.select(F.col("dataset_id").alias("_ds"), F.col("row_no").alias("_row"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("source_column"), q(c).cast("string").alias("value"), q(c).cast("string").try_cast("double").alias("num"))
        for c in clean.columns]))).withColumnsRenamed({"_ds": "dataset_id", "_row": "row_no"})
    return decisions(model, clean.select("dataset_id", "row_no"), values, "source_column")


def score_saved_cells(model: DataFrame, cells: DataFrame) -> DataFrame:
    """``score_saved`` for the parsed cells of text, JSON and workbook uploads (see ``operators.cell_profile``)."""
    return decisions(model, cells.select("dataset_id", "row_no").distinct(), cells, "ordinal")


def decisions(model: DataFrame, rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Decision values by joins: ``values (dataset_id, row_no, column, value, num)`` may leave out missing ones."""
    weight = F.when(F.col("std") > 0, F.col("coefficient") / F.col("std")).otherwise(0.0)
    weights = model.where(F.col("position") > 0).select("dataset_id", column, "category", weight.alias("w"))
    numbers, texts = weights.where(F.col("category").isNull()), weights.where(F.col("category").isNotNull())
    present = values.where(F.col("value").isNotNull()).select("dataset_id", "row_no", column, F.col("value").alias("category"), "num")
    terms = present.drop("category").join(numbers, ["dataset_id", column]).select("dataset_id", "row_no", (F.col("num") * F.col("w")).alias("t"))
    terms = terms.unionByName(present.join(texts, ["dataset_id", column, "category"]).select("dataset_id", "row_no", F.col("w").alias("t")))
    # Every row starts as if all its text were missing; text that is there takes that back.
    missing = texts.where(F.col("category") == "NA")
    terms = terms.unionByName(present.drop("category").join(missing, ["dataset_id", column]).select("dataset_id", "row_no", (-F.col("w")).alias("t")))
    start = model.where(F.col("position") == 0).select("dataset_id", F.col("coefficient").alias("w")).unionByName(
        missing.select("dataset_id", "w")).groupBy("dataset_id").agg(F.sum("w").alias("start"))
    sums = terms.groupBy("dataset_id", "row_no").agg(F.sum("t").alias("sum"))
    return rows.join(start, "dataset_id").join(sums, ["dataset_id", "row_no"], "left").select(
        "dataset_id", "row_no", (F.coalesce(F.col("sum"), F.lit(0.0)) + F.col("start")).alias("decision"))


def predict_missing_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target, chance of its second value and predicted class of every row that lacks it (repeats kept)."""
    out = missing_label_predictions(keyed_uploads(raw(spark, base_dir)))
    return out.withColumnRenamed(KEY, "dataset_id")


def missing_label_predictions(keyed: DataFrame) -> DataFrame:
    """``(KEY, row_no, target, probability, prediction)`` for the rows of keyed uploads without a target value.

    The classifier learns from every labelled row and uses no feature made from the
    target.  Infinite values count as missing.
    """
    infinite = F.lit(float("inf"))
    finite = keyed.select(*(F.when(F.abs(q(c)) != infinite, q(c)).alias(c) if kind in ("double", "float") else q(c)
                            for c, kind in keyed.dtypes))
    d = models.without_target(models.build_design(finite, KEY), KEY)
    rows = cut_lineage(d.rows.withColumn("is_test", F.col("label").isNull()))
    coefs = cut_lineage(models.fit(models.Design(rows, d.features, d.uploads), KEY, "logistic"))
    scored = models.decision(models.Design(rows.where("is_test"), d.features, d.uploads), coefs, KEY)
    return models.repeat_rows(scored).join(d.uploads.select(KEY, "target"), KEY).select(
        KEY, "row_no", "target", (1 / (1 + F.exp(-F.col("decision")))).alias("probability"),
        (F.col("decision") > 0).cast("int").alias("prediction"))


def _linear(spark: SparkSession, base_dir: str, target: str = REGRESSION_TARGET):
    d = _design(spark, base_dir, target)
    coefs = cut_lineage(models.fit(d, KEY, "least_squares"))
    return d, coefs


def fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out labelled rows (repeats kept) with label and least-squares prediction."""
    d, coefs = _linear(spark, base_dir)
    scored = models.held_out_decision(d, coefs, KEY)
    return models.repeat_rows(scored).select(F.col(KEY).alias("dataset_id"), "row_no",
                                             F.col("label").cast("double"), F.col("decision").alias("prediction"))


def r_squared_of(scored: DataFrame) -> DataFrame:
    """1 - SSE/SST over held-out rows; 1 or 0 for a constant label; null below two rows."""
    w = F.col("weight").cast("double")
    means = scored.groupBy(KEY).agg(F.sum(w * F.col("label")).alias("swy"), F.sum(w).alias("sw"),
                                    F.min("label").alias("lo"), F.max("label").alias("hi"))
    joined = scored.join(means, KEY)
    mean = F.col("swy") / F.col("sw")
    agg = joined.groupBy(KEY, "sw", "lo", "hi").agg(
        F.sum(w * F.pow(F.col("label") - F.col("decision"), 2)).alias("sse"),
        F.sum(w * F.pow(F.col("label") - mean, 2)).alias("sst"))
    score = (F.when(F.col("sw") < 2, F.lit(None).cast("double"))
             .when(F.col("lo") == F.col("hi"), F.when(F.col("sse") == 0, 1.0).otherwise(0.0))
             .otherwise(F.lit(1.0) - F.col("sse") / F.col("sst")))
    return agg.select(KEY, F.col("sw").cast("long").alias("n_test"), score.alias("score"))


def r_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out R-squared of every upload's least-squares baseline on ``visits``."""
    d, coefs = _linear(spark, base_dir)
    scored = models.held_out_decision(d, coefs, KEY)
    return r_squared_of(scored).withColumnRenamed(KEY, "dataset_id")


def baseline_regression_by_dataset(spark: SparkSession, base_dir: str,
                                   target: str = REGRESSION_TARGET) -> DataFrame:
    """Classification or regression on an explicit target, chosen from its values, and its score."""
    d = _design(spark, base_dir, target)
    classes = models.classification_uploads(d, KEY)
    reg_coefs = models.fit(d, KEY, "least_squares", which=d.uploads.select(KEY).join(classes, KEY, "left_anti"))
    cls_coefs = models.fit(d, KEY, "logistic", which=classes)
    reg = r_squared_of(models.held_out_decision(d, reg_coefs, KEY)).withColumn("task", F.lit("regression"))
    cls = accuracy_of(d, cls_coefs).withColumn("task", F.lit("classification"))
    both = reg.unionByName(cls)
    return both.select(F.col(KEY).alias("dataset_id"), "task", "n_test", "score")
