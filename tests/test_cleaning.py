"""Blank-to-null cleaning, empty-column dropping, name cleaning and fills."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablescope.operators import cleaning


def test_blank_variants_become_null_and_text_is_not_trimmed(spark):
    values = ["", " ", "\t", " ", " ", "\x1c", "\n \r", " a ", "NA", "n/a", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = [r.s for r in cleaning.blank_to_null(df).collect()]
    assert out == [None] * 7 + [" a ", "NA", "n/a", None]


def test_nan_becomes_null_and_infinity_stays(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (float("inf"),), (None,)], "x double")
    out = [r.x for r in cleaning.blank_to_null(df).collect()]
    assert out[0] == 1.5 and out[1] is None and math.isinf(out[2]) and out[3] is None


def test_blank_to_null_is_idempotent(spark):
    df = spark.createDataFrame([(" ", 1.0), ("x", float("nan")), (None, 2.0)], "s string, x double")
    once = cleaning.blank_to_null(df)
    twice = cleaning.blank_to_null(once)
    assert once.collect() == twice.collect()


def test_drop_empty_columns_keeps_rows_and_order(spark):
    df = spark.createDataFrame(
        [(None, " ", 1, "a"), (None, "", 2, "a")],
        "all_null string, all_blank string, n int, s string")
    cleaned = cleaning.clean_table(df)
    assert cleaned.columns == ["n", "s"]
    assert cleaned.count() == 2


def test_drop_empty_columns_on_empty_table_drops_everything(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert cleaning.clean_table(df).columns == []


def test_normalize_name_rules():
    assert cleaning.normalize_name("  price ") == "price"
    assert cleaning.normalize_name("cost\\nx") == "cost x"
    assert cleaning.normalize_name("a\nb") == "a\nb"
    assert cleaning.normalize_name("a   b") == "a  b"
    assert cleaning.normalize_name("a    b") == "a  b"


def test_normalize_name_expression_matches_python(spark):
    names = ["  price ", "cost\\nx", "a\nb", "a   b", " x\t", "clicks  total"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    out = [r.c for r in df.select(cleaning.normalize_name_expr(F.col("n")).alias("c")).collect()]
    assert out == [cleaning.normalize_name(n) for n in names]


def test_fills_follow_feature_preparation(spark):
    df = spark.createDataFrame([(None, None, 2.5), ("NA", 3, None)], "s string, i int, d double")
    num = cleaning.fill_numeric(df).collect()
    assert [tuple(r) for r in num] == [(0, 2.5), (3, 0.0)]
    cat = cleaning.fill_categorical(df).collect()
    assert [r.s for r in cat] == ["NA", "NA"]
