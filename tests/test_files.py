"""Reading uploaded files from paths.  File contents are made up for the tests."""

from __future__ import annotations

import os

import pytest
from tablescope.sources.files import header_names, load_table

PLAIN = ('name,id,amount,day\n"Smith, Ann",1,2.5,2024-01-02\n"He said ""hi""",2,NA,2024-01-03\n'
         '"two\nlines",3, 7 ,2024-01-04\n  padded  ,4,,2024-01-05\n')


def _write(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_csv_values_types_and_names(spark, scratch_dir):
    df = load_table(spark, _write(scratch_dir, "UPPER.CSV", PLAIN.encode("utf-8")))
    assert df.columns == ["name", "id", "amount", "day"]
    assert dict(df.dtypes) == {"name": "string", "id": "bigint", "amount": "double", "day": "string"}
    rows = sorted(df.collect(), key=lambda r: r.id)
    assert [r.name for r in rows] == ["Smith, Ann", 'He said "hi"', "two\nlines", "  padded  "]
    assert [r.amount for r in rows] == [2.5, None, 7.0, None]


def test_latin1_fallback_and_unknown_suffix(spark, scratch_dir):
    data = "name,amount\ncafé,1\n".encode("latin-1")
    for name in ("latin.csv", "table.txt"):
        df = load_table(spark, _write(scratch_dir, name, data))
        assert df.collect()[0].name == "café"


def test_record_longer_than_header_fails(spark, scratch_dir):
    with pytest.raises(Exception):
        load_table(spark, _write(scratch_dir, "wide.csv", b"a,b\n1,2\n1,2,3\n")).collect()


def test_header_names():
    assert header_names(["x", "", "x", None]) == ["x", "Unnamed: 1", "x.1", "Unnamed: 3"]


def test_json_and_parquet(spark, scratch_dir):
    df = load_table(spark, _write(scratch_dir, "records.json", b'[{"a": 1, "b": "x"}, {"a": 2}]'))
    assert sorted(r.a for r in df.collect()) == [1, 2]
    path = os.path.join(scratch_dir, "t.parquet")
    df.write.parquet(path)
    assert load_table(spark, path).count() == 2


def test_json_columns_rows_and_types(spark, scratch_dir):
    records = b'[{"z": 1, "a": "x", "f": true, "n": {"k": 1}}, {}, {"a": "7", "z": 2.5, "f": false}]'
    df = load_table(spark, _write(scratch_dir, "r.json", records))
    assert df.dtypes == [("z", "double"), ("a", "string"), ("f", "boolean"), ("n", "string")]
    assert [tuple(r) for r in df.collect()] == [(1.0, "x", True, '{"k":1}'), (None,) * 4, (2.5, "7", False, None)]
    columns = load_table(spark, _write(scratch_dir, "c.json", b'{"b": {"0": 5, "1": 6}, "a": {"0": "u", "1": "v"}}'))
    assert columns.columns == ["b", "a"] and [tuple(r) for r in columns.collect()] == [(5, "u"), (6, "v")]
    with pytest.raises(ValueError, match="not valid JSON"):
        load_table(spark, _write(scratch_dir, "broken.json", b'[{"a": 1'))
