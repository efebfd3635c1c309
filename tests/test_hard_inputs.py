"""Inputs that are long, oddly quoted or broken, and outputs that replace earlier ones.

All file contents are made up for the tests.
"""

from __future__ import annotations

import io
import os
from threading import Barrier

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tablescope.operators.features import with_zeros
from tablescope.session import together
from tablescope.sources.delimited import read_delimited
from tablescope.sources.json_docs import read_json_docs

LONG = "x" * 500_000 + '""' + "y," * 250_000


@pytest.mark.parametrize("content", [
    'a,b\n5" pipe,1\n6" pipe,2\n"abc"x,3',
    f'a,b\n"{LONG}",1\nz,2',
    'a,b\n"one\ntwo ""q""\n",1\n"x"y"z,2\n"",3\n"""",4\n,5',
    'a,b\n"\n"",\n"" ""\nend"tail,1\nplain"\n"last\n",9',
])
def test_quoted_fields_equal_pandas(spark, content):
    rows = [(1, n, bytearray(line.encode())) for n, line in enumerate(content.split("\n"), start=1)]
    files = read_delimited(spark.createDataFrame(rows, "dataset_id bigint, line_no int, line binary"),
                           spark.createDataFrame([(1, "a.csv")], "dataset_id bigint, file_name string"))
    expected = pd.read_csv(io.StringIO(content), dtype=str, keep_default_na=False, na_filter=False, index_col=False)
    got = files.cells.toPandas().pivot(index="row_no", columns="ordinal", values="text").fillna("")
    assert got.to_numpy().tolist() == expected.fillna("").to_numpy().tolist()
    assert files.files.collect()[0].readable


def test_json_keeps_numbers_as_written_and_needs_valid_documents(spark):
    bodies = ['[{"a": 1.10, "b": 1e5, "c": 12345678901234567890.123, "d": "2.50", "e": {"k": [1.0, "x 1"]}}, {}]',
              '[{"a":1}] xyz', '[{"a":1}]]', '{"a":{"0":1}} tail', '{"a":{"0":-1.50,"1":true}}', '[{"a":1}], [1]', '{"a":[1.0,null]}']
    docs = read_json_docs(spark.createDataFrame(list(enumerate(bodies)), "dataset_id bigint, body string"))
    readable = {r.dataset_id: (r.readable, r.n_rows) for r in docs.docs.collect()}
    assert readable == {0: (True, 2), 1: (False, None), 2: (False, None), 3: (False, None), 4: (True, 2), 5: (False, None), 6: (True, 2)}
    cells = {(r.dataset_id, r.row_key, r.column_name): r.value for r in docs.cells.collect()}
    assert cells[0, "0", "a"] == "1.10" and cells[0, "0", "b"] == "1e5" and cells[0, "0", "c"] == "12345678901234567890.123"
    assert cells[0, "0", "d"] == "2.50" and cells[0, "0", "e"] == '{"k":[1.0,"x 1"]}'
    assert cells[4, "0", "a"] == "-1.50" and cells[4, "1", "a"] == "true" and cells[6, "0", "a"] == "1.0"


def test_independent_jobs_run_at_the_same_time(spark):
    met = Barrier(2, timeout=60)
    assert together(lambda: (met.wait() >= 0, spark.range(3).count()), lambda: (met.wait() >= 0, spark.range(5).count())) == [
        (True, 3), (True, 5)]


@pytest.mark.parametrize("values, missing", [([0.1] * 7, 0), ([1e9, 1e9 + 1] * 5, 0), ([2.0, 4.0], 3), ([], 4)])
def test_scaling_with_zeros_for_missing_values(spark, values, missing):
    df = spark.createDataFrame([(v,) for v in values], "v double").agg(
        F.count("v").alias("k"), F.avg("v").alias("m"), F.var_pop("v").alias("s"))
    mean, std = df.select(*with_zeros(F.lit(float(len(values) + missing)), F.col("k"), F.col("m"), F.col("s"))).first()
    full = np.array(values + [0.0] * missing)
    assert mean == pytest.approx(full.mean()) and std == pytest.approx(full.std() if len(set(full)) > 1 else 0, rel=1e-6, abs=1e-12)
