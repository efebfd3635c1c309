"""Queries over the bulk upload table (``response_rows``) analysed as one table.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the
Parquet tables, and returns a DataFrame.  They are thin compositions of the
operators: read, clean (blank text and NaN to null, empty columns dropped),
then profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.operators import cleaning, profile
from tablescope.sources.tables import read_table

TABLE = "response_rows"


def raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_table(raw(spark, base_dir))


def blank_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row and column, with blank text and NaN made null."""
    return cleaning.blank_to_null(raw(spark, base_dir))


def drop_empty_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned table: blank text and NaN null, columns without values dropped."""
    return cleaned(spark, base_dir)


def select_by_kind(spark: SparkSession, base_dir: str, kind: str = "numeric") -> DataFrame:
    return cleaning.select_by_kind(cleaned(spark, base_dir), kind)


def fill_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.fill_numeric(cleaned(spark, base_dir))


def fill_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.fill_categorical(cleaned(spark, base_dir))


def drop_missing(spark: SparkSession, base_dir: str, column: str = "responded") -> DataFrame:
    return cleaning.drop_missing(cleaned(spark, base_dir), column)


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows (repeats included) and kept columns of the cleaned table."""
    df = cleaned(spark, base_dir)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, Spark type name and missing count of every kept column."""
    counts = profile.column_counts(cleaned(spark, base_dir))
    return counts.select("ordinal", "column_name", "dtype", "n_missing")


def missing_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing share per column in percent, two decimals, ties to even."""
    return profile.missing_profile(cleaned(spark, base_dir)).select("column_name", "missing_pct")


def high_missing_columns(spark: SparkSession, base_dir: str,
                         threshold: float = profile.MISSING_THRESHOLD) -> DataFrame:
    """Columns whose rounded missing share is strictly above ``threshold``."""
    prof = profile.missing_profile(cleaned(spark, base_dir))
    return prof.where(F.col("missing_pct") > threshold).select("ordinal", "column_name", "missing_pct")


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that repeat an earlier row exactly (0 for an empty table)."""
    dups = profile.duplicate_counts(cleaned(spark, base_dir))
    return dups.select(F.coalesce(F.col("n_duplicates"), F.lit(0)).cast("long").alias("n_duplicates"))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    df = cleaned(spark, base_dir)
    kept = profile.column_counts(df).select("ordinal", "column_name")
    return kept.join(profile.distinct_counts(df), "column_name").select(
        "ordinal", "column_name", "n_distinct")


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimates (1 % relative error), exact for small counts."""
    return profile.approx_distinct_counts(cleaned(spark, base_dir))


def iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    fences = profile.iqr_fences(cleaned(spark, base_dir))
    return fences.select("column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence")


def outlier_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    out = profile.outlier_counts(cleaned(spark, base_dir))
    return out.where(F.col("iqr") != 0).select("column_name", "n_outliers", "outlier_pct")


def outlier_columns(spark: SparkSession, base_dir: str,
                    threshold: float = profile.OUTLIER_THRESHOLD) -> DataFrame:
    """Numeric columns with more than ``threshold`` percent of rows outside the fences."""
    df = cleaned(spark, base_dir)
    out = profile.outlier_counts(df).where(F.col("outlier_pct") > threshold)
    return out.select(
        F.col("src_ordinal").cast("int").alias("ordinal"),
        "column_name",
        "outlier_pct",
        profile.outlier_label(F.col("column_name"), F.col("outlier_pct")).alias("label"),
    )


def approx_iqr_fences(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles from ``percentile_approx`` (rank error 1/accuracy) and their fences."""
    quart = _approx_quartiles(cleaned(spark, base_dir), accuracy)
    return quart.select(
        "column_name", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )


def _approx_quartiles(df: DataFrame, accuracy: int) -> DataFrame:
    values = profile.numeric_values(df)
    return values.groupBy("src_ordinal", "column_name").agg(
        F.percentile_approx("v", [0.25, 0.75], accuracy).alias("qs")
    ).select("src_ordinal", "column_name", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("q3"))


def approx_outlier_percent(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Outlier shares from approximate quartiles; counts given the quartiles are exact."""
    df = cleaned(spark, base_dir)
    quart = _approx_quartiles(df, accuracy).where(F.col("q3") != F.col("q1"))
    iqr = F.col("q3") - F.col("q1")
    bounds = quart.select("column_name", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("lo"),
                          (F.col("q3") + 1.5 * iqr).alias("hi"))
    values = profile.numeric_values(df).join(F.broadcast(bounds), "column_name")
    counted = values.groupBy("column_name", "q1", "q3").agg(
        F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))).alias("n_outliers"))
    n_rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    pct = F.col("n_outliers") * 100.0 / F.col("n_rows")
    return counted.crossJoin(F.broadcast(n_rows)).select(
        "column_name", "q1", "q3", "n_outliers", pct.alias("outlier_pct"), (pct > 1).alias("flagged"))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per kept column: type, missing values, quartiles and outliers."""
    df = cleaned(spark, base_dir)
    miss = profile.missing_profile(df)
    outs = profile.outlier_counts(df).select("column_name", "q1", "q3", "n_outliers", "outlier_pct")
    return miss.join(outs, "column_name", "left").select(
        "ordinal", "column_name", "dtype", "n_missing", "missing_pct", "q1", "q3",
        "n_outliers", "outlier_pct")


def target_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    cand = profile.target_candidates(cleaned(spark, base_dir))
    return cand.select("ordinal", "column_name", "chosen")


def pick_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first kept column with exactly two distinct values, if any."""
    cand = profile.target_candidates(cleaned(spark, base_dir))
    return cand.where("chosen").select("ordinal", "column_name")


def quality_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.quality_findings(cleaned(spark, base_dir))


def infer_task(spark: SparkSession, base_dir: str, target: str = "responded") -> DataFrame:
    """Classification or regression for ``target``, from its distinct values."""
    df = cleaning.blank_to_null(raw(spark, base_dir))
    c = q(target)
    zero_or_one = F.coalesce(c.try_cast("double").isin(0.0, 1.0), F.lit(False))
    stats = df.agg(
        F.count_distinct(c).alias("n_values"),
        F.coalesce(F.bool_and(F.when(c.isNotNull(), zero_or_one)), F.lit(True)).alias("only01"),
    )
    task = F.when((F.col("n_values") == 2) | ((F.col("n_values") <= 2) & F.col("only01")),
                  "classification").otherwise("regression")
    return stats.select(F.lit(target).alias("target"), F.col("n_values").cast("long").alias("n_values"),
                        task.alias("task"))


# Reference SQL (DuckDB) for these queries, over the raw tables registered as
# views.  DuckDB's regular expressions know only ASCII whitespace, so the
# blank pattern lists the Unicode white space and U+001C-U+001F explicitly.
BLANK_SQL_PATTERN = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                     r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*")
STRING_COLUMNS = ("customer_ref", "region", "channel", "signup_date", "responded", "comment")
FLOAT_COLUMNS = ("income", "spend", "discount_rate")
KEPT_COLUMNS = ("dataset_id", "row_no", "customer_ref", "region", "channel", "age", "income", "spend",
                "visits", "discount_rate", "signup_date", "last_contact", "responded", "opted_in",
                "comment", "source_version")
NUMERIC_COLUMNS = ("dataset_id", "row_no", "age", "income", "spend", "visits", "discount_rate",
                   "source_version")


def _clean_select() -> str:
    parts = []
    for c in KEPT_COLUMNS:
        if c in STRING_COLUMNS:
            parts.append(f"CASE WHEN regexp_full_match({c}, '{BLANK_SQL_PATTERN}') THEN NULL ELSE {c} END AS {c}")
        elif c in FLOAT_COLUMNS:
            parts.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            parts.append(c)
    return "SELECT " + ", ".join(parts) + " FROM response_rows"


CLEANED_RESPONSES_SQL = f"WITH clean AS ({_clean_select()})"

TABLE_SHAPE_SQL = CLEANED_RESPONSES_SQL + f"""
SELECT count(*)::BIGINT AS n_rows, {len(KEPT_COLUMNS)}::INT AS n_columns FROM clean"""

MISSING_PERCENT_SQL = CLEANED_RESPONSES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, round_even(100.0 * count_if({c} IS NULL) / count(*) * 100, 0) / 100 "
    f"AS missing_pct FROM clean" for c in KEPT_COLUMNS)

HIGH_MISSING_COLUMNS_SQL = CLEANED_RESPONSES_SQL + ", pct AS (\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INT AS ordinal, '{c}' AS column_name, "
    f"round_even(100.0 * count_if({c} IS NULL) / count(*) * 100, 0) / 100 AS missing_pct FROM clean"
    for i, c in enumerate(KEPT_COLUMNS)) + ")\nSELECT * FROM pct WHERE missing_pct > 30"

DUPLICATE_ROWS_SQL = CLEANED_RESPONSES_SQL + """
SELECT ((SELECT count(*) FROM clean) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean)))::BIGINT
    AS n_duplicates"""

DISTINCT_COUNTS_SQL = CLEANED_RESPONSES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INT AS ordinal, '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS n_distinct FROM clean"
    for i, c in enumerate(KEPT_COLUMNS))

IQR_FENCES_SQL = CLEANED_RESPONSES_SQL + ", q AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3 "
    f"FROM clean" for c in NUMERIC_COLUMNS) + """)
SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q"""

OUTLIER_PERCENT_SQL = IQR_FENCES_SQL.replace("\nSELECT column_name, q1, q3, q3 - q1 AS iqr", ", f AS (\nSELECT column_name, q1, q3, q3 - q1 AS iqr", 1) + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} < f.lower_fence OR {c} > f.upper_fence)::BIGINT AS n_outliers, "
    f"100.0 * count_if({c} < f.lower_fence OR {c} > f.upper_fence) / count(*) AS outlier_pct "
    f"FROM clean, f WHERE f.column_name = '{c}' AND f.iqr <> 0 GROUP BY f.column_name" for c in NUMERIC_COLUMNS)

ALL_COLUMNS = ("dataset_id", "row_no", "customer_ref", "region", "channel", "age", "income", "spend",
               "visits", "discount_rate", "signup_date", "last_contact", "responded", "opted_in",
               "comment", "legacy_code", "pad", "source_version")


def _blank_select(columns) -> str:
    parts = []
    for c in columns:
        if c in STRING_COLUMNS + ("legacy_code", "pad"):
            parts.append(f"CASE WHEN regexp_full_match({c}, '{BLANK_SQL_PATTERN}') THEN NULL ELSE {c} END AS {c}")
        elif c in FLOAT_COLUMNS:
            parts.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            parts.append(c)
    return "SELECT " + ", ".join(parts) + " FROM response_rows"


BLANK_TO_NULL_SQL = _blank_select(ALL_COLUMNS)

DROP_EMPTY_COLUMNS_SQL = CLEANED_RESPONSES_SQL + "\nSELECT * FROM clean"

SELECT_BY_KIND_SQL = CLEANED_RESPONSES_SQL + "\nSELECT " + ", ".join(NUMERIC_COLUMNS) + " FROM clean"

FILL_NUMERIC_SQL = CLEANED_RESPONSES_SQL + "\nSELECT " + ", ".join(
    f"coalesce({c}, 0) AS {c}" for c in NUMERIC_COLUMNS) + " FROM clean"

FILL_CATEGORICAL_SQL = CLEANED_RESPONSES_SQL + "\nSELECT " + ", ".join(
    f"coalesce({c}, 'NA') AS {c}" for c in STRING_COLUMNS) + " FROM clean"

DROP_MISSING_SQL = CLEANED_RESPONSES_SQL + "\nSELECT * FROM clean WHERE responded IS NOT NULL"

HOLDOUT_SPLIT_SQL = CLEANED_RESPONSES_SQL + """
SELECT dataset_id, row_no,
       ('0x' || left(md5('42:' || dataset_id || ':' || row_no), 8))::UBIGINT / 4294967296.0 < 0.2 AS is_test
FROM clean WHERE responded IS NOT NULL"""

INFER_TASK_SQL = CLEANED_RESPONSES_SQL + """
SELECT 'responded' AS target, count(DISTINCT responded)::BIGINT AS n_values,
       CASE WHEN count(DISTINCT responded) = 2
              OR (count(DISTINCT responded) <= 2
                  AND coalesce(bool_and(TRY_CAST(responded AS DOUBLE) IN (0, 1)), true))
            THEN 'classification' ELSE 'regression' END AS task
FROM clean"""
