"""Delimited lines, JSON documents and workbook cells read into tables.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import json

import pytest
from pyspark.sql import functions as F

from tablescope.functions.columns import MISSING_TOKENS
from tablescope.plans import text_uploads
from tablescope.sources.delimited import infer_types, read_delimited
from tablescope.sources.json_docs import infer_kinds, read_json_docs

FILES = {
    1: ("plain.csv", [b'name,id,amount,day', b'"Smith, Ann",1,2.5,2024-01-02',
                      b'"He said ""hi""",2,NA,2024-01-03', b'"two', b'lines",3, 7 ,2024-01-04',
                      b'  padded  ,4,,2024-01-05']),
    2: ("UPPER.CSV", [b'a,b', b'1,2', b'1,2,3']),
    3: ("table.txt", [b'name,amount', b'caf\xe9,1', b'b,n/a']),
    4: ("bad.csv", [b'name,amount', b'caf\xe9,1']),
    5: ("dups.csv", [b'x,,x', b'1,2,3', b'x,,x']),
}


@pytest.fixture()
def delimited(spark):
    rows, names = [], []
    for ds, (name, lines) in FILES.items():
        names.append((ds, name))
        for i, line in enumerate(lines, start=1):
            rows.append((ds, i, bytearray(line)))
    rows.append((1, 2, bytearray(FILES[1][1][1])))  # a re-delivered line
    lines = spark.createDataFrame(rows, "dataset_id bigint, line_no int, line binary")
    datasets = spark.createDataFrame(names, "dataset_id bigint, file_name string")
    return read_delimited(lines, datasets)


def _python_parse(ds):
    name, lines = FILES[ds]
    utf8 = name.lower().endswith(".csv")
    try:
        text = b"\n".join(lines).decode("utf-8" if utf8 else "latin-1")
    except UnicodeDecodeError:
        text = b"\n".join(lines).decode("latin-1")
    return list(csv.reader(io.StringIO(text)))


def test_file_outcomes_and_encodings(delimited):
    files = {r.dataset_id: r for r in delimited.files.collect()}
    assert (files[1].readable, files[1].encoding, files[1].fallback) == (True, "utf-8", False)
    assert (files[2].readable, files[2].encoding, files[2].fallback) == (False, "latin-1", True)
    assert (files[3].readable, files[3].encoding, files[3].fallback) == (True, "latin-1", True)
    assert (files[4].readable, files[4].encoding, files[4].invalid_lines) == (True, "latin-1", 1)
    assert files[1].n_records == 4


def test_cells_match_python_csv(delimited):
    cells = delimited.cells.toPandas()
    for ds in (1, 3, 4, 5):
        records = _python_parse(ds)
        got = cells[cells.dataset_id == ds].sort_values(["row_no", "ordinal"])
        expected = [f for rec in records[1:] for f in rec]
        assert list(got["text"]) == expected
        want = [None if f in MISSING_TOKENS else f for f in expected]
        assert list(got["value"].where(got["value"].notna(), None)) == want


def test_header_names_get_suffixes_and_placeholders(delimited):
    header = delimited.header.where(F.col("dataset_id") == 5).orderBy("ordinal").collect()
    assert [r.raw_name for r in header] == ["x", "Unnamed: 1", "x.1"]


def test_types_are_inferred_before_cleaning(delimited):
    types = {(r.dataset_id, r.column_name): (r.spark_type, r.kind) for r in infer_types(delimited.cells).collect()}
    assert types[(1, "id")] == ("bigint", "numeric")
    assert types[(1, "amount")] == ("double", "numeric")
    assert types[(1, "day")] == ("string", "categorical")
    assert types[(3, "amount")] == ("double", "numeric")


def test_whole_numbers_with_gaps_are_doubles(spark):
    cells = [(1, row, 1, "n", value) for row, value in enumerate(["1", None, "3"])] + [(1, row, 2, "m", "7") for row in range(3)]
    df = spark.createDataFrame(cells, "dataset_id long, row_no long, ordinal int, column_name string, value string")
    assert {r.column_name: r.spark_type for r in infer_types(df).collect()} == {"n": "double", "m": "bigint"}


def test_ingest_report_counts_kept_columns(delimited):
    rep = {r.dataset_id: r for r in text_uploads.ingest_report(delimited).collect()}
    assert (rep[1].outcome, rep[1].n_rows, rep[1].n_columns) == ("ok", 4, 4)
    assert (rep[2].outcome, rep[2].n_rows, rep[2].n_columns) == ("failed", None, None)


DOCS = {
    1: json.dumps([{"a": 1, "placed_at": "2024-01-01T10:00:00", "n": {"z": 1, "y": [1, 2]}, "s": " "},
                   {"a": None, "b": True, "s": "x"}]),
    2: json.dumps({"c": {"0": "u", "1": "v"}, "d": {"1": 2.5}}),
    3: json.dumps({"c": [1, 2, 3], "d": ["q"]}),
    4: '[{"a": 1}, {"b"',
    5: json.dumps({"a": 1, "b": 2}),
}


@pytest.fixture()
def docs(spark):
    df = spark.createDataFrame(list(DOCS.items()), "dataset_id bigint, body string")
    return read_json_docs(df)


def test_json_values_and_kinds(docs):
    cells = {(r.dataset_id, r.row_key, r.column_name): r.value for r in docs.cells.collect()}
    assert cells[(1, "0", "n")] == '{"z":1,"y":[1,2]}'
    assert cells[(1, "0", "s")] == " "
    assert cells[(2, "1", "d")] == "2.5"
    kinds = {(r.dataset_id, r.column_name): r.kind for r in infer_kinds(docs).collect()}
    assert kinds[(1, "placed_at")] == "other"
    assert kinds[(1, "a")] == "numeric"
    assert kinds[(1, "n")] == "categorical"
    assert kinds[(1, "b")] == "numeric"
    assert kinds[(3, "d")] == "categorical"


def test_ingest_matches_pandas_read_csv(spark):
    import numpy as np
    import pandas as pd

    from conftest import scale_dir

    sf = scale_dir("0.01")
    got = {r.dataset_id: r for r in text_uploads.ingest_report(text_uploads.parsed(spark, sf)).collect()}
    lines = spark.read.parquet(f"{sf}/file_lines.parquet").dropDuplicates(["dataset_id", "line_no"]).toPandas()
    names = dict(spark.read.parquet(f"{sf}/datasets.parquet").select("dataset_id", "file_name").collect())
    for ds, sub in lines.sort_values("line_no").groupby("dataset_id"):
        data = b"\n".join(bytes(b) for b in sub["line"])
        attempts = ["utf-8", "latin-1"] if names[ds].lower().endswith(".csv") else ["latin-1"]
        df, enc = None, None
        for e in attempts:
            enc = e
            try:
                df = pd.read_csv(io.BytesIO(data), encoding=e)
                break
            except Exception:
                df = None
        r = got[ds]
        assert r.encoding == enc
        if df is None:
            assert r.outcome == "failed"
            continue
        df = df.replace(r"^\s*$", np.nan, regex=True).dropna(axis=1, how="all")
        assert (r.outcome, r.n_rows, r.n_columns) == ("ok", len(df), df.shape[1])
