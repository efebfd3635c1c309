"""Where jobs write their outputs and checkpoints.

Both locations come from the session so that a cluster can point them at
shared storage:

* outputs: ``spark.tablescope.output.dir``, else ``<spark.sql.warehouse.dir>/tablescope``;
* checkpoints: ``spark.checkpoint.dir`` (streaming state and lineage cuts).

Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.tablescope.output.dir"


def output_dir(spark: SparkSession, name: str) -> str:
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tablescope"
    return f"{base.rstrip('/')}/{name}"


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return base


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` under the checkpoint directory and return the reloaded table.

    Used where several results branch off one expensive intermediate table:
    each branch then reads the stored table instead of recomputing it, and
    a lost executor only costs the work after the checkpoint.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_base(df.sparkSession))
    return df.checkpoint(eager=True)


def together(*jobs: Callable):
    """Run independent Spark jobs at the same time and return their results in order.

    Most jobs over many small uploads are too short to fill a cluster on their own.
    """
    inheriting = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(inheriting(job)) for job in jobs]]


def cut_lineages(*tables: DataFrame) -> list[DataFrame]:
    """``cut_lineage`` for several tables that don't depend on each other, at the same time."""
    return together(*(lambda df=df: cut_lineage(df) for df in tables))
