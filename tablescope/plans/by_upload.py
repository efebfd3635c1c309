"""Per-upload analysis of the bulk upload table.

Each ``dataset_id`` of ``response_rows`` is one uploaded file.  Rather than a
driver loop with one Spark job per upload, every query here profiles all
uploads in one plan, grouped by upload: a column counts as kept for an upload
when it holds a value there, and an upload holding a third of all rows is
split across tasks by partial aggregation, range-free counting and AQE's skew
handling, never gathered into one task.

The grouping key is a copy of ``dataset_id`` (``upload_key``), because
``dataset_id`` is also one of the profiled columns of every upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import cleaning, distributions, profile
from tablescope.plans.bulk_table import CLEANED_RESPONSES_SQL, KEPT_COLUMNS, NUMERIC_COLUMNS, raw

KEY = "upload_key"
GROUP = [KEY]


def keyed_uploads(df: DataFrame) -> DataFrame:
    """Blank text and NaN to null, with the upload key in front."""
    clean = cleaning.blank_to_null(df)
    return clean.select(F.col("dataset_id").alias(KEY), *clean.columns)


def _uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyed_uploads(raw(spark, base_dir))


def _out(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(KEY, "dataset_id")


def profile_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and distinct values of every kept column of every upload."""
    df = _uploads(spark, base_dir)
    miss = profile.missing_profile(df, GROUP)
    dist = profile.distinct_counts(df, GROUP)
    return _out(miss.join(dist, GROUP + ["column_name"]).select(
        KEY, "column_name", "n_rows", "n_missing", "missing_pct", "n_distinct"))


def duplicates_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and exact repeated rows per upload."""
    dups = profile.duplicate_counts(_uploads(spark, base_dir), GROUP)
    return _out(dups.select(KEY, F.col("n_rows").cast("long"), F.col("n_duplicates").cast("long")))


def outliers_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """1.5-IQR outliers per upload and numeric column with a non-zero IQR."""
    out = profile.outlier_counts(_uploads(spark, base_dir), GROUP).where(F.col("iqr") != 0)
    return _out(out.select(KEY, "column_name", "q1", "q3", "n_outliers", "outlier_pct",
                           (F.col("outlier_pct") > profile.OUTLIER_THRESHOLD).alias("flagged")))


def findings_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missingness, duplicate and outlier sentences per upload."""
    return _out(profile.quality_findings(_uploads(spark, base_dir), GROUP))


def correlation_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(distributions.correlation_matrix(_uploads(spark, base_dir), GROUP))


def histogram_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(distributions.histogram(_uploads(spark, base_dir), GROUP))


def write_clean_copies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save each upload's cleaned rows as its own CSV copy; report rows and columns written.

    Copies go to ``<out_dir>/dataset_id=<id>/`` with a header, no index, and
    values' leading and trailing spaces kept; each upload keeps only the
    columns it fills, and earlier copies of the same uploads are replaced.
    """
    from tablescope.plans.uploads import write_bulk_copies
    from tablescope.session import output_dir

    out_dir = out_dir or output_dir(spark, "clean_copies")
    df = _uploads(spark, base_dir)
    write_bulk_copies(df, out_dir)
    counts = profile.column_counts(df, GROUP).groupBy(KEY).agg(
        F.max("n_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("int").alias("n_columns"))
    return _out(counts)


# Reference SQL (DuckDB): whole-row comparison per upload, null equal to null.
DUPLICATES_BY_DATASET_SQL = CLEANED_RESPONSES_SQL + """,
counted AS (SELECT *, count(*) AS c FROM clean GROUP BY ALL)
SELECT dataset_id, sum(c)::BIGINT AS n_rows, sum(c - 1)::BIGINT AS n_duplicates
FROM counted GROUP BY dataset_id"""

# Reference SQL (DuckDB): per upload and column, only columns the upload fills.
PROFILE_BY_DATASET_SQL = CLEANED_RESPONSES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT dataset_id, '{c}' AS column_name, count(*)::BIGINT AS n_rows, "
    f"count_if({c} IS NULL)::BIGINT AS n_missing, "
    f"round_even(100.0 * count_if({c} IS NULL) / count(*) * 100, 0) / 100 AS missing_pct, "
    f"count(DISTINCT {c})::BIGINT AS n_distinct FROM clean GROUP BY dataset_id HAVING count({c}) > 0"
    for c in KEPT_COLUMNS)

OUTLIERS_BY_DATASET_SQL = CLEANED_RESPONSES_SQL + ", q AS (\n" + "\nUNION ALL\n".join(
    f"SELECT dataset_id, '{c}' AS column_name, quantile_cont({c}::DOUBLE, 0.25) AS q1, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q3, count(*) AS n_rows "
    f"FROM clean GROUP BY dataset_id HAVING count({c}) > 0"
    for c in NUMERIC_COLUMNS) + "),\nc AS (\n" + "\nUNION ALL\n".join(
    f"SELECT clean.dataset_id, '{c}' AS column_name, count_if(clean.{c} < q1 - 1.5 * (q3 - q1) "
    f"OR clean.{c} > q3 + 1.5 * (q3 - q1)) AS n_outliers FROM clean JOIN q ON q.dataset_id = clean.dataset_id "
    f"AND q.column_name = '{c}' GROUP BY clean.dataset_id"
    for c in NUMERIC_COLUMNS) + """)
SELECT q.dataset_id, q.column_name, q1, q3, n_outliers::BIGINT AS n_outliers,
       100.0 * n_outliers / n_rows AS outlier_pct, 100.0 * n_outliers / n_rows > 1 AS flagged
FROM q JOIN c USING (dataset_id, column_name) WHERE q3 <> q1"""


def _correlation_sql(grouped: bool) -> str:
    """Pearson correlation of every ordered pair of numeric columns, infinities as missing."""
    finite = ", ".join(
        f"CASE WHEN isinf({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in NUMERIC_COLUMNS)
    kept = " + ".join(f"(count({c}) > 0)::INT" for c in NUMERIC_COLUMNS)
    key = "g, " if grouped else ""
    group_by = " GROUP BY g" if grouped else ""
    selects = []
    for a in NUMERIC_COLUMNS:
        for b in NUMERIC_COLUMNS:
            value = "1.0" if a == b else f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))"
            selects.append(
                f"SELECT {key}'{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({b}, {a}) >= 2 "
                f"AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN {value} END AS corr, "
                f"count(raw_{a}) > 0 AND count(raw_{b}) > 0 AS both_kept FROM f{group_by}")
    raw = ", ".join(f"{c} AS raw_{c}" for c in NUMERIC_COLUMNS)
    head = (CLEANED_RESPONSES_SQL + f",\nf AS (SELECT dataset_id AS g, {finite}, {raw} FROM clean),\n"
            f"k AS (SELECT g, {kept} AS n_kept FROM f GROUP BY g)\n")
    body = "\nUNION ALL\n".join(selects)
    if grouped:
        return head + ("SELECT p.g AS dataset_id, col_a, col_b, corr FROM (\n" + body +
                       "\n) p JOIN k ON k.g = p.g WHERE both_kept AND n_kept >= 2")
    return head + "SELECT col_a, col_b, corr FROM (\n" + body + "\n) p WHERE both_kept"


CORRELATION_MATRIX_SQL = _correlation_sql(grouped=False)
CORRELATION_BY_DATASET_SQL = _correlation_sql(grouped=True)
