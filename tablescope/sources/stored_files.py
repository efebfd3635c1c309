"""Uploads stored as whole files: saving them at their paths and reading them back.

Files are written and read in Spark tasks, a file at a time.  Their contents then
become the tables that the readers of each format take: lines of delimited text, JSON
documents, and workbook cells.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import BLANK_PATTERN
from tablescope.session import cut_lineage
from tablescope.sources.suffixes import file_kind

SHEET = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINKED = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: Number formats of dates and times that workbooks name by number only.
DATE_FORMATS = {
    14: "mm-dd-yy", 15: "d-mmm-yy", 16: "d-mmm", 17: "mmm-yy", 18: "h:mm AM/PM", 19: "h:mm:ss AM/PM", 20: "h:mm",
    21: "h:mm:ss", 22: "m/d/yy h:mm", 45: "mm:ss", 46: "[h]:mm:ss", 47: "mm:ss.0",
}
CELLS = "dataset_id long, sheet_no int, cell_ref string, cell_type string, raw string, num_format string, error string"
TYPED = ("dataset_id long, row_no long, ordinal int, column_name string, kind string, value string, num double, "
         "n_rows long, error string")
#: Rows of a Parquet file that are turned into cells at once.
BATCH_ROWS = 4_096
#: Tasks that read Parquet files, at most.
MOST_TASKS = 10_000


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; one without is on the cluster's default file system, as Spark reads it."""
    jvm = spark.sparkContext._jvm
    own = jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(own).toString()


def file_system(root: str):
    """The file system of a qualified ``root`` and the root's path in it."""
    from pyarrow import fs

    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(root)


def store_files(files: DataFrame, root: str) -> None:
    """Save each ``content`` of ``files (path, content)`` at ``path`` below ``root``, replacing the file there."""
    root = qualified(files.sparkSession, root)

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, top = file_system(root)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                target = posixpath.join(top, path)
                system.create_dir(posixpath.dirname(target), recursive=True)
                with system.open_output_stream(target, compression=None) as out:
                    out.write(content)
            yield batch[["path"]]

    files.select("path", "content").mapInPandas(store, "path string").write.format("noop").mode("overwrite").save()


def read_files(paths: DataFrame, root: str) -> DataFrame:
    """``dataset_id, file_name, file_kind, root, path, content`` of the files that ``paths (dataset_id, path)`` names below ``root``.

    Parquet files may be large and are read by their parts later (see ``parquet_cells``): their ``content`` is null.
    """
    root = qualified(paths.sparkSession, root)
    name = F.substring_index("path", "/", -1)

    # Spark's reader of whole files passes over empty ones and names that start with an underscore.
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, top = file_system(root)
        for batch in batches:
            for dataset_id, path, kind in batch.itertuples(index=False):
                content = None
                if kind != "parquet":
                    with system.open_input_stream(posixpath.join(top, path), compression=None) as file:
                        content = file.read()
                yield pd.DataFrame({"dataset_id": [dataset_id], "path": [path], "content": [content]})

    files = paths.select("dataset_id", "path", file_kind(name).alias("kind")).mapInPandas(read, "dataset_id long, path string, content binary")
    return files.select("dataset_id", name.alias("file_name"), file_kind(name).alias("file_kind"), F.lit(root).alias("root"), "path", "content")


def text_lines(files: DataFrame) -> DataFrame:
    """``dataset_id, line_no, line`` of text files, bytes as they are.

    A final line break ends the last line, and an empty file has no lines.
    """
    text = F.regexp_replace(F.decode("content", "ISO-8859-1"), r"\n\z", "")  # each byte becomes one character
    lines = files.where(F.length("content") > 0).select("dataset_id", F.posexplode(F.split(text, "\n", -1)).alias("at", "text"))
    return lines.select("dataset_id", (F.col("at") + 1).alias("line_no"), F.encode("text", "ISO-8859-1").alias("line"))


def _text_of(item) -> str:
    """Text of a string item: plain, or in runs of different style; reading aids are left out."""
    return "".join(t.text or "" for part in (item, *item.findall(f"{SHEET}r")) for t in part.findall(f"{SHEET}t"))


def first_sheet(content: bytes) -> list[tuple]:
    """``(cell_ref, cell_type, raw, num_format)`` of the cells of a workbook's first sheet, shared strings in place."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        parts = set(book.namelist())

        def parse(part: str):
            return ElementTree.fromstring(book.read(part)) if part in parts else ElementTree.Element("none")

        link = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f"{SHEET}sheets/{SHEET}sheet").get(LINKED)
        target = next(own.get("Target") for own in parse("xl/_rels/workbook.xml.rels") if own.get("Id") == link)
        shared = [_text_of(item) for item in parse("xl/sharedStrings.xml").findall(f"{SHEET}si")]
        styles = parse("xl/styles.xml")
        formats = DATE_FORMATS | {int(own.get("numFmtId")): own.get("formatCode") for own in styles.iter(f"{SHEET}numFmt")}
        by_style = [formats.get(int(own.get("numFmtId", 0))) for own in styles.findall(f"{SHEET}cellXfs/{SHEET}xf")]
        sheet = ElementTree.fromstring(book.read(posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")))
    cells = []
    for cell in sheet.iter(f"{SHEET}c"):
        kind, value, inline = cell.get("t", "n"), cell.findtext(f"{SHEET}v"), cell.find(f"{SHEET}is")
        if inline is not None:
            kind, value = "inlineStr", _text_of(inline)
        elif value is not None and kind == "s":
            kind, value = "inlineStr", shared[int(value)]
        elif kind == "str":
            kind = "inlineStr"
        if value is not None:
            style = int(cell.get("s", 0))
            cells.append((cell.get("r"), kind, value, by_style[style] if style < len(by_style) else None))
    return cells


def workbook_cells(files: DataFrame) -> DataFrame:
    """Cells of the first sheet of each workbook; one that can't be read gives one row with its ``error``."""
    names = [part.split()[0] for part in CELLS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dataset_id, content in zip(batch["dataset_id"], batch["content"]):
                try:
                    rows = [(dataset_id, 1, *cell, None) for cell in first_sheet(content)]
                except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, AttributeError, StopIteration, ValueError,
                        IndexError) as error:
                    rows = [(dataset_id, None, None, None, None, None, f"not a readable workbook: {error!r}")]
                yield pd.DataFrame(rows, columns=names).astype({"sheet_no": "Int32"})

    return files.select("dataset_id", "content").mapInPandas(read, CELLS)


def parquet_parts(files: DataFrame) -> DataFrame:
    """The row groups of Parquet files ``(dataset_id, root, path)``, from their footers.

    Each has its number ``part`` and the rows ``before`` it; a last row per file has its ``n_rows``, or the ``error``
    that stopped it.
    """
    schema = "dataset_id long, root string, path string, part int, before long, n_rows long, error string"
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import ArrowException

        for batch in batches:
            for file in batch.itertuples(index=False):
                rows, before = [], 0
                try:
                    with parquet_file(file.root, file.path) as table:
                        for part in range(table.num_row_groups):
                            rows.append((*file, part, before, None, None))
                            before += table.metadata.row_group(part).num_rows
                    rows.append((*file, None, None, before, None))
                except (ArrowException, OSError) as error:
                    rows = [(*file, None, None, None, f"not a readable Parquet file: {error}")]
                yield pd.DataFrame(rows, columns=names).astype({"part": "Int32", "before": "Int64", "n_rows": "Int64"})

    return files.select("dataset_id", "root", "path").mapInPandas(read, schema)


def parquet_file(root: str, path: str):
    import pyarrow.parquet as pq

    system, top = file_system(root)
    return pq.ParquetFile(system.open_input_file(posixpath.join(top, path)))


def parquet_cells(files: DataFrame) -> DataFrame:
    """Typed rows of Parquet files as cells; a last row per file has its ``n_rows``, or the ``error`` that stopped it.

    A task reads one row group at a time, so a large file spreads over tasks and no file is held whole.
    """
    names = [part.split()[0] for part in TYPED.split(", ")]
    parts = cut_lineage(parquet_parts(files))
    groups = parts.where(F.col("part").isNotNull())

    def cells(part) -> Iterator[pd.DataFrame]:
        import pyarrow as pa

        with parquet_file(part.root, part.path) as table:
            before = part.before
            for rows in table.iter_batches(BATCH_ROWS, row_groups=[part.part]):
                for at, (field, column) in enumerate(zip(rows.schema, rows.columns), 1):
                    kind = field.type
                    number = pa.types.is_integer(kind) or pa.types.is_floating(kind) or pa.types.is_decimal(kind)
                    text = pa.types.is_string(kind) or pa.types.is_large_string(kind)
                    values = [None if v is None or v != v else str(v) for v in column.to_pylist()]
                    yield pd.DataFrame({
                        "dataset_id": part.dataset_id, "row_no": range(before + 1, before + len(values) + 1), "ordinal": at,
                        "column_name": field.name, "kind": "numeric" if number else "categorical" if text else "other",
                        "value": values, "num": [float(v) if number and v is not None else None for v in values],
                        "n_rows": None, "error": None})
                before += rows.num_rows

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import ArrowException

        for batch in batches:
            for part in batch.itertuples(index=False):
                try:
                    yield from cells(part)
                except (ArrowException, OSError) as error:
                    yield pd.DataFrame([(part.dataset_id, *[None] * 7, f"not a readable Parquet file: {error}")], columns=names)

    tasks = min(max(groups.count(), 1), MOST_TASKS)
    found = cut_lineage(groups.repartition(tasks, "path", "part").mapInPandas(read, TYPED))
    errors = found.select("dataset_id", "error").unionByName(parts.select("dataset_id", "error")).where(F.col("error").isNotNull())
    broken = errors.groupBy("dataset_id").agg(F.min("error").alias("error"))
    ends = parts.where(F.col("n_rows").isNotNull()).select("dataset_id", "n_rows")
    blank = (F.col("kind") == "categorical") & F.col("value").rlike(BLANK_PATTERN)
    whole = found.unionByName(ends, allowMissingColumns=True).join(broken, "dataset_id", "left_anti")
    return whole.unionByName(broken, allowMissingColumns=True).withColumn("value", F.when(~blank, F.col("value")))
