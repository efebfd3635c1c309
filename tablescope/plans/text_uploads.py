"""Queries over uploaded delimited text files (``file_lines``).

Each function takes ``(spark, base_dir)``.  Parsing is shared through
``read_delimited``; the ingest query also writes every readable file's cleaned
table and a log of the files that could not be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.cleaning import normalize_name_expr
from tablescope.session import output_dir
from tablescope.sources.delimited import DelimitedFiles, clean_value, infer_types, read_delimited
from tablescope.sources.tables import of_uploads, read_table
from tablescope.sources.writers import replace_parts, write_cell_tables

LINES_SCHEMA = "dataset_id bigint, line_no int, line binary"


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw line table, read with its declared schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{base_dir.rstrip('/')}/file_lines.parquet")


def parsed(spark: SparkSession, base_dir: str, only: DataFrame | None = None) -> DelimitedFiles:
    return read_delimited(of_uploads(read_lines(spark, base_dir), only), read_table(spark, base_dir, "datasets", only))


def scan_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of every readable file, missing-value tokens as null."""
    return parsed(spark, base_dir).cells.select("dataset_id", "row_no", "ordinal", "column_name", "value")


def scan_csv_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoding used, whether the Latin-1 retry was needed, and readability, per file.

    The error of every failed read attempt is kept in ``text_reads/errors`` of the output folder.
    """
    parsed_files = parsed(spark, base_dir)
    files = parsed_files.files
    replace_parts(read_errors(parsed_files), "dataset_id", files, f"{output_dir(spark, 'text_reads')}/errors")
    return files.select("dataset_id", F.col("invalid_lines").cast("long"), "fallback", "encoding", "readable")


def normalize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header names of every file as read and as cleaned."""
    header = parsed(spark, base_dir).header
    return header.select("dataset_id", "ordinal", "raw_name",
                         normalize_name_expr(F.col("raw_name")).alias("clean_name"))


def infer_csv_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and profiler class of every column of every readable file."""
    return infer_types(parsed(spark, base_dir).cells)


def cleaned_cells(files: DelimitedFiles) -> DataFrame:
    """Cells of the kept columns of readable files, names cleaned, blanks null."""
    cells = files.cells.withColumn("value", clean_value(F.col("value")))
    kept = cells.groupBy("dataset_id", "ordinal").agg(F.count("value").alias("n")).where("n > 0")
    return cells.join(kept.select("dataset_id", "ordinal"), ["dataset_id", "ordinal"], "left_semi").select(
        "dataset_id", "row_no", "ordinal", normalize_name_expr(F.col("column_name")).alias("column_name"),
        "value")


def ingest_report(files: DelimitedFiles) -> DataFrame:
    """Outcome, encoding and cleaned shape per file."""
    cells = files.cells.withColumn("value", clean_value(F.col("value")))
    kept = cells.groupBy("dataset_id", "ordinal").agg(F.count("value").alias("n")).groupBy("dataset_id").agg(
        F.count_if(F.col("n") > 0).alias("n_columns"))
    rep = files.files.join(kept, "dataset_id", "left")
    ok = F.col("readable")
    return rep.select(
        "dataset_id",
        F.when(ok, "ok").otherwise("failed").alias("outcome"),
        "encoding",
        F.when(ok, F.col("n_records")).cast("long").alias("n_rows"),
        F.when(ok, F.coalesce(F.col("n_columns"), F.lit(0))).cast("int").alias("n_columns"),
    )


def read_errors(files: DelimitedFiles) -> DataFrame:
    """One row per failed read attempt, with the reason."""
    f = files.files
    reason = (
        F.when(F.col("n_fields").isNull(), "no columns to parse: the file is empty or a quote is never closed")
        .otherwise(F.concat(F.lit("a record has more fields than the "),
                            F.col("n_fields").cast("string"), F.lit(" header columns")))
    )
    first = f.where(F.col("csv_name") & F.col("fallback")).select(
        "dataset_id", F.lit(1).alias("attempt"), F.lit("utf-8").alias("encoding"),
        F.when(F.col("invalid_lines") > 0,
               F.concat(F.col("invalid_lines").cast("string"), F.lit(" lines are not valid UTF-8")))
        .otherwise(reason).alias("error"))
    retry = f.where(~F.col("readable")).select(
        "dataset_id", F.when(F.col("csv_name"), 2).otherwise(1).alias("attempt"),
        F.lit("latin-1").alias("encoding"), reason.alias("error"))
    return first.unionByName(retry)


def ingest_csv_uploads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, clean and save every delimited upload; report its outcome and shape.

    Cleaned tables go to ``<out_dir>/tables/dataset_id=<id>/`` (replacing
    earlier copies of the same uploads); failed read attempts are logged in
    ``<out_dir>/errors``.
    """
    out_dir = out_dir or output_dir(spark, "text_uploads")
    files = parsed(spark, base_dir)
    write_cell_tables(cleaned_cells(files), f"{out_dir}/tables", files.files)
    replace_parts(read_errors(files), "dataset_id", files.files, f"{out_dir}/errors")
    return ingest_report(files)
