"""Feature preparation queries over the cleaned bulk upload table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import cleaning, features
from tablescope.plans.bulk_table import cleaned, raw


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One slot per distinct value (nulls as 'NA') of every string column."""
    slots = features.one_hot_slots(cleaned(spark, base_dir))
    return slots.select("column_name", "slot", "category", "feature_name")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features in order: numeric columns, then category indicators."""
    feats = features.feature_list(cleaned(spark, base_dir))
    return feats.select("position", "feature_name", "source_column")


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population deviation of every feature over all rows."""
    st = features.scaling(cleaned(spark, base_dir))
    return st.select("position", "feature_name", "mean", "std")


def holdout_split(spark: SparkSession, base_dir: str, column: str = "responded") -> DataFrame:
    """Labelled rows with their reproducible hold-out flag (about a fifth held out)."""
    df = cleaning.blank_to_null(raw(spark, base_dir)).where(F.col(column).isNotNull())
    return df.select("dataset_id", "row_no", features.is_test(F.col("dataset_id"), F.col("row_no")).alias("is_test"))
