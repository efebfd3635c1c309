"""Reading the stored Parquet tables.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``.  Reads go
through ``spark.read.parquet`` so that column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, only: DataFrame | None = None) -> DataFrame:
    """A stored table; ``only`` (``dataset_id``) limits it to some uploads before anything is parsed."""
    return of_uploads(spark.read.parquet(table_path(base_dir, name)), only)


def of_uploads(table: DataFrame, only: DataFrame | None) -> DataFrame:
    return table if only is None else table.join(only.select("dataset_id"), "dataset_id", "left_semi")
