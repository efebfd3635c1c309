"""The corpus operators applied to the stored tables.

Each query is a function ``(spark, tables_dir) -> DataFrame`` over whole
tables; vocabulary files come from the folder in ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import (
    language_model,
    lexical_search,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    secret_formats,
    simhash,
    token_counts,
    toxicity,
)
from tablescope.llm.texts import vocabulary_bytes
from tablescope.sources.tables import read_table

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 4096
SHINGLE_WORDS = 4
MAX_BITS = 4
NEAREST = 5
RANKED = 50


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model trained on the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~toxicity.held_out("doc_id"))
    scores = toxicity.score_toxicity(docs, toxicity.train_on(docs, labels))
    return scores.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, vocabulary_bytes("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(checked, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, by plain rules and by formats learned from their finds."""
    docs = read_table(spark, tables_dir, "documents")
    return secret_formats.find_secrets(docs, secret_formats.learn_from(docs))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_labels(spark: SparkSession, tables_dir: str, every: bool = False) -> DataFrame | None:
    """Labels of the documents that are not held out, or of ``every`` one; None where no labels are stored."""
    try:
        labels = read_table(spark, tables_dir, "labels")
        return labels if every else labels.filter(~toxicity.held_out("doc_id"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = quality.judge(read_table(spark, tables_dir, "documents"), vocabulary_bytes("piece_bpe_32k.model"),
                           quality_labels(spark, tables_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "chars_per_token", "byte_share", "entropy")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"),
                                     vocabulary_bytes("piece_bpe_32k.model"), TOKEN_LIMIT)


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents"))

    def count(number: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")

    counts = (count(number).alias(f"n_{kind}") for number, kind in enumerate(pii.KINDS))
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"),
                        pii.listed(F.col("found")).alias("spans"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents laid out so that rare sources appear up to twice as often as common ones."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"), max_repeats=2.0)
    return mixed.select("doc_id", "source", "mix_epoch", "mix_position")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, NEAREST)


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, by word counts and by a model trained on the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    counts, model = language_model.learn(docs.filter(~language_model.held_out("doc_id")))
    return language_model.score_texts(docs, counts, model).withColumn("held_out", language_model.held_out("doc_id")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), RANKED)
