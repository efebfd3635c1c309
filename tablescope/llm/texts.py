"""Helpers shared by the text operators: Arrow-batched text functions and stored tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Characters that separate words, as bytes.
SPACES = b" \t\n\r\x0b\f"

#: A text function sees at most about this many characters at once.
BLOCK_CHARS = 2_000_000

#: Entries a per-worker word cache may hold before it starts anew.
CACHE_WORDS = 300_000


def vocabulary_bytes(file_name: str, folder: str | None = None) -> bytes:
    """Content of a public vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``.

    Files are read once where the job is built and travel with it, so
    executors need no copy on their own disks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as f:
        return f.read()


def text_blocks(texts: pd.Series, max_chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The texts of a batch in order, null as empty, in lists of bounded size."""
    block: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if block and size + len(text) > max_chars:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def text_function(make: Callable[[], Callable[[list[str]], list[tuple]]], schema: str):
    """A column function from text to a struct of ``schema``.

    ``make`` runs once per task and returns the function that turns a list of
    texts into a list of rows.  Only the text column travels to Python.  The
    function is marked nondeterministic so that it runs once per row even
    when a later filter reads its result.
    """
    names = StructType.fromDDL(schema).names

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        measure = make()
        for texts in batches:
            rows = [row for block in text_blocks(texts) for row in measure(block)]
            yield pd.DataFrame(rows, columns=names)

    return F.pandas_udf(apply, StructType.fromDDL(schema)).asNondeterministic()


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: ``spark.checkpoint.dir``, else under the warehouse."""
    return (spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints").rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later passes read only the columns they need, and a lost executor costs
    no more than the work after this point.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
