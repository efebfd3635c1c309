"""Preparing a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage
before it kept; its result is written as Parquet and read back for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablescope.llm import mixing, packing, pii, quality, simhash
from tablescope.llm.queries import MAX_BITS, SEQUENCE_TOKENS, SHINGLE_WORDS, quality_labels
from tablescope.llm.texts import shared_dir, vocabulary_bytes
from tablescope.sources.tables import read_table

#: How much more often the rarest source may appear than the commonest.
MAX_REPEATS = 1.5


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, which learn from every labelled document."""
    return quality.keep_good(docs, vocabulary_bytes("piece_bpe_32k.model"), quality_labels(spark, tables_dir, every=True))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, SHINGLE_WORDS, MAX_BITS)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat rare sources; every document stays at least once."""
    return mixing.mix(docs, MAX_REPEATS).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack(packing.token_pieces(docs, vocabulary_bytes("byte_bpe_50k.json"), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{shared_dir(spark)}/pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
