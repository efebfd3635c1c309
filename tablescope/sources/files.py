"""Loading an uploaded file from a path with the reader its suffix calls for.

* ``.csv`` (any case): Spark's CSV reader with quoted fields, doubled quotes
  and quoted line breaks; UTF-8 unless a line is not valid UTF-8, then
  Latin-1.  Any other or missing suffix is read as Latin-1 CSV.
* ``.json``: one document, an array of records or an object of columns, read as
  ``json_docs`` reads uploaded documents.
* ``.parquet``: the Parquet reader.
* ``.xlsx``: the first sheet, read as ``workbooks`` reads uploaded cells.  Legacy ``.xls``
  workbooks can't be read.

CSV files are read as text fields first: the first record is the header
(repeated names get ``.1``, ``.2``; empty names become ``Unnamed: k``),
missing-value tokens become null, and each column is then typed in one
aggregate (all integers ``bigint``, all numbers ``double``, all
true/false spellings ``boolean``, else ``string``), as the profiler's reader
does.  A record with more fields than the header makes the read fail.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.session import cut_lineage
from tablescope.sources import json_docs, workbooks
from tablescope.sources.delimited import BOOLEAN_SPELLINGS, FLOAT_PATTERN, INT_PATTERN, missing_token
from tablescope.sources.stored_files import read_files, workbook_cells
from tablescope.sources.suffixes import suffix_reader


def header_names(fields: list[str | None]) -> list[str]:
    """Names from a header record: empty names numbered, repeats suffixed."""
    names = [f if f else f"Unnamed: {i}" for i, f in enumerate(fields)]
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(f"{n}.{k}" if k else n)
        seen[n] = k + 1
    return out


def utf8_readable(spark: SparkSession, path: str) -> bool:
    """True when every line of the file is valid UTF-8 (one distributed scan)."""
    bad = spark.read.text(path).where(~F.is_valid_utf8(F.col("value")))
    return bad.limit(1).count() == 0


def read_csv_file(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    raw = (spark.read.option("header", False).option("multiLine", True).option("escape", '"')
           .option("encoding", encoding).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("nullValue", None)
           .option("emptyValue", "").option("mode", "FAILFAST").csv(path))
    with_pos = raw.withColumn("_pos", F.monotonically_increasing_id())
    first = with_pos.orderBy("_pos").limit(1).collect()
    if not first:
        raise ValueError(f"no columns to parse from {path}")
    fields = [first[0][c] for c in raw.columns]
    names = header_names(fields)
    body = with_pos.where(F.col("_pos") != first[0]["_pos"]).select(*[
        F.when(~missing_token(F.coalesce(q(c), F.lit(""))), q(c)).alias(n) for c, n in zip(raw.columns, names)])
    return type_text_columns(body)


def type_text_columns(df: DataFrame) -> DataFrame:
    """Cast text columns to bigint, double or boolean when all their values allow it; others stay."""
    aggs = []
    texts = {c for c, kind in df.dtypes if kind == "string"}
    for i, c in enumerate(df.columns):
        if c not in texts:
            continue
        v = q(c)
        aggs += [
            F.bool_and(F.when(v.isNotNull(), v.rlike(INT_PATTERN))).alias(f"i{i}"),
            F.bool_and(F.when(v.isNotNull(), v.rlike(FLOAT_PATTERN))).alias(f"f{i}"),
            F.bool_and(F.when(v.isNotNull(), v.isin(*BOOLEAN_SPELLINGS))).alias(f"b{i}"),
            F.count(v).alias(f"n{i}"),
        ]
    if not aggs:
        return df
    kinds = df.agg(*aggs).first()
    cols = []
    for i, c in enumerate(df.columns):
        v = q(c)
        if c not in texts:
            cols.append(v)
        elif kinds[f"n{i}"] == 0 or (kinds[f"f{i}"] and not kinds[f"i{i}"]):
            cols.append(F.trim(v).try_cast("double").alias(c))
        elif kinds[f"i{i}"]:
            cols.append(F.trim(v).try_cast("bigint").alias(c))
        elif kinds[f"b{i}"]:
            cols.append(F.lower(v).try_cast("boolean").alias(c))
        else:
            cols.append(v.alias(c))
    return df.select(*cols)


def whole_file(spark: SparkSession, path: str) -> DataFrame:
    """``dataset_id`` 0 and the ``content`` of the file at ``path``."""
    folder, name = posixpath.split(path)
    return read_files(spark.createDataFrame([(0, name)], "dataset_id long, path string"), folder or ".").select("dataset_id", "content")


def wide_table(rows: DataFrame, cells: DataFrame, kinds: DataFrame) -> DataFrame:
    """A column per source column from ``cells (row_no, ordinal, value)`` of one upload, in source order.

    ``rows (row_no)`` names all rows, those without a cell included.  ``kinds (ordinal, column_name, kind)`` tells which columns are text; the others are typed by their values.
    """
    columns = kinds.orderBy("ordinal").collect()
    value = [F.max(F.when(F.col("ordinal") == c["ordinal"], F.col("value"))).alias(c["column_name"]) for c in columns]
    if not columns:
        return rows.select()
    table = rows.withColumnRenamed("row_no", "_row").join(cells.withColumnRenamed("row_no", "_row").groupBy("_row").agg(*value), "_row", "left")
    text = {c["column_name"] for c in columns if c["kind"] == "categorical"}
    typed = type_text_columns(table.select("_row", *(q(c["column_name"]) for c in columns if c["column_name"] not in text)))
    return typed.join(table.select("_row", *map(q, text)), "_row").orderBy("_row").select(*(q(c["column_name"]) for c in columns))


def load_json(spark: SparkSession, path: str) -> DataFrame:
    """The table in one JSON document."""
    docs = json_docs.read_json_docs(whole_file(spark, path).select("dataset_id", F.col("content").cast("string").alias("body")))
    report = docs.docs.first()
    if report is None or not report["readable"]:
        raise ValueError(f"could not read {path}: {report and report['error']}")
    cells = docs.cells.select((F.col("row_order") + 1).cast("long").alias("row_no"), "ordinal", "value")
    rows = spark.range(1, report["n_rows"] + 1).withColumnRenamed("id", "row_no")
    return wide_table(rows, cells, json_docs.infer_kinds(docs))


def load_workbook(spark: SparkSession, path: str) -> DataFrame:
    """The first sheet of a workbook; a row without any cell is no row of the table."""
    cells = cut_lineage(workbook_cells(whole_file(spark, path)))
    failed = cells.where(F.col("error").isNotNull()).first()
    if failed:
        raise ValueError(f"could not read {path}: {failed['error']}")
    books = workbooks.read_workbooks(cells, spark.createDataFrame([], "dataset_id long, idx int, text string"))
    return wide_table(books.cells.select("row_no").distinct(), books.cells, workbooks.infer_kinds(books))


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one uploaded file by its suffix (see the module notes)."""
    kind = suffix_reader(path)
    if kind == "parquet":
        return spark.read.parquet(path)
    if kind == "json":
        return load_json(spark, path)
    if kind == "excel":
        return load_workbook(spark, path)
    if kind == "csv":
        try:
            encoding = "UTF-8" if utf8_readable(spark, path) else "ISO-8859-1"
            return read_csv_file(spark, path, encoding)
        except Exception as first_error:
            try:
                return read_csv_file(spark, path, "ISO-8859-1")
            except Exception as retry_error:
                raise RuntimeError(f"could not read {path}: {first_error}; Latin-1 retry: {retry_error}") from None
    return read_csv_file(spark, path, "ISO-8859-1")
