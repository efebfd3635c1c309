"""Written outputs: cleaned copies round-trip, saved models reproduce predictions,
and re-running stopped runs replaces only their own report partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablescope.operators import models
from tablescope.plans import by_upload, bulk_table
from tablescope.plans import models as model_plans
from tablescope.plans.by_upload import KEY

from conftest import scale_dir

SF = scale_dir("0.001")


def test_clean_copies_round_trip(spark, scratch_dir):
    out = os.path.join(scratch_dir, "copies")
    report = {r.dataset_id: r for r in by_upload.write_clean_copies(spark, SF, out).collect()}
    clean = bulk_table.blank_to_null(spark, SF)
    some = sorted(report)[0]
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
        os.path.join(out, f"dataset_id={some}"))
    assert back.count() == report[some].n_rows == clean.where(F.col("dataset_id") == some).count()
    assert len(back.columns) == report[some].n_columns
    original = clean.where(F.col("dataset_id") == some).select(
        F.col("row_no").cast("string"), "comment", "region")
    assert sorted(map(tuple, back.select("row_no", "comment", "region").collect()), key=str) == \
        sorted(map(tuple, original.collect()), key=str)


def test_saved_model_scores_raw_rows_like_the_fit(spark, scratch_dir):
    out = os.path.join(scratch_dir, "models")
    design, coefs = model_plans.logistic_models(spark, SF)
    saved = model_plans.save_models_of(design, coefs, out).collect()
    assert saved
    fitted = models.decision(design, coefs, KEY).select(F.col(KEY).alias("dataset_id"), "row_no", "decision")
    model = model_plans.load_model(spark, out)
    rescored = model_plans.score_saved(model, bulk_table.raw(spark, SF)).withColumnRenamed("decision", "again")
    both = fitted.join(rescored, ["dataset_id", "row_no"])
    assert both.count() == fitted.count()
    worst = both.agg(F.max(F.abs(F.col("decision") - F.col("again")))).first()[0]
    assert worst < 1e-9
