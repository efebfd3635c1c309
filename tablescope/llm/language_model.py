"""Log-probabilities of texts under a log-bilinear language model.

The words before a token are looked up as vectors, each is multiplied by the matrix of its
distance, and the sum is compared with the vector of every class of words: the score of a
class is linear in both.  Frequent words are classes of their own.  All others share a class
with words of the same ending, and divide its probability by their counts, so the
probabilities of all words of the corpus and of unseen ones sum to one.

Training uses noise-contrastive estimation: the model learns to tell real tokens from draws
by frequency, which needs no sum over classes.  Every task trains on its own documents, and
Spark averages the parameters after each round.  Scoring computes the sum over classes with
batched matrix products.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.texts import stored, text_blocks, text_function

#: Words that have a class of their own, and classes that the others share.
CLASS_WORDS, SHARED = 320, 192
#: Words whose counts travel with the model; counts of the others are joined.
KNOWN_WORDS = 200_000
#: Longest such word in bytes, which bounds the model's size.
KNOWN_BYTES = 64
CONTEXT, DIMENSIONS = 4, 24
#: Upper ends of the shares of documents that the rounds of training use.
ROUNDS = (0.1, 0.4, 1.0)
BATCH, NOISE = 1_024, 64
SMOOTHING = 0.1
#: Where the components of each class lie in a table of class vectors.
PLACES = np.arange((CLASS_WORDS + SHARED + 1) * DIMENSIONS).reshape(-1, DIMENSIONS)
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
#: The token after the last word of a text; no word is empty.
END = b""
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Model:
    """Counts and parameters.

    ``words`` are the most frequent words with their ``counts``, the most frequent first.
    ``total`` and ``distinct`` count the training tokens.  ``mass`` holds the smoothed count of
    each class, ``bias`` its score without context.  ``vectors`` has a row per class and one for
    the space before a text; ``turns`` is a matrix per distance; ``outputs`` has a row per class.
    """

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    mass: np.ndarray
    bias: np.ndarray
    vectors: np.ndarray
    turns: np.ndarray
    outputs: np.ndarray

    def parameters(self) -> np.ndarray:
        return np.concatenate([self.bias, self.vectors.ravel(), self.turns.ravel(), self.outputs.ravel()])

    def with_parameters(self, values: np.ndarray) -> Model:
        shapes = [self.bias.shape, self.vectors.shape, self.turns.shape, self.outputs.shape]
        parts = np.split(values.astype(np.float32), np.cumsum([np.prod(s) for s in shapes])[:-1])
        bias, vectors, turns, outputs = (part.reshape(s) for part, s in zip(parts, shapes))
        return replace(self, bias=bias, vectors=vectors, turns=turns, outputs=outputs)


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(LOWER).split()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the texts of ``docs (text)``: ``word binary, n long``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(counts: Counter) -> pd.DataFrame:
            return pd.DataFrame({"word": list(counts), "n": list(counts.values())})

        counts: Counter = Counter()
        for batch in batches:
            for texts in text_blocks(batch["text"]):
                for text in texts:
                    counts.update(words_of(text))
                counts[END] += len(texts)
                if len(counts) >= COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shared_class(word: bytes) -> int:
    """The class of a word that has none of its own, chosen by its last three bytes."""
    return CLASS_WORDS + zlib.crc32(word[-3:]) % SHARED


def untrained(counts: DataFrame, known_words: int = KNOWN_WORDS) -> Model:
    """A model of ``counts (word, n)`` that ignores the context."""
    size = F.floor(F.log2("n") * 16)
    short = F.octet_length("word") <= KNOWN_BYTES
    sizes = counts.groupBy(size.alias("size")).agg(
        F.count_if(short).alias("words"), F.count(F.lit(1)).alias("all"), F.sum("n").alias("n")).orderBy(F.desc("size")).collect()
    least, held = float("inf"), 0
    for row in sizes:
        held += row["words"]
        if held > known_words:
            break
        least = row["size"]
    known = counts.filter(short & (size >= least)).orderBy(F.desc("n"), "word").collect() if np.isfinite(least) else []
    words, numbers = [bytes(row["word"]) for row in known], np.array([row["n"] for row in known], dtype=np.float64)

    ending = (F.crc32(F.expr("substring(word, -3, 3)")) % SHARED).cast("int")
    own = words[:CLASS_WORDS]
    mass = np.zeros(CLASS_WORDS + SHARED)
    mass[:len(own)] = numbers[:CLASS_WORDS] + SMOOTHING
    mass[CLASS_WORDS:] = SMOOTHING  # for unseen words
    others = counts.filter(~F.col("word").isin(own)) if own else counts
    for row in others.groupBy(ending.alias("c")).agg(F.sum(F.col("n") + F.lit(SMOOTHING)).alias("mass")).collect():
        mass[CLASS_WORDS + row["c"]] += row["mass"]
    random = np.random.default_rng(11)
    with np.errstate(divide="ignore"):
        bias = np.maximum(np.log(mass / mass.sum()), -60)  # a class without a word is never met
    return Model(
        words, numbers, sum(row["n"] for row in sizes), sum(row["all"] for row in sizes), mass, bias.astype(np.float32),
        random.normal(0, 0.1, (len(mass) + 1, DIMENSIONS)).astype(np.float32),
        np.repeat(np.eye(DIMENSIONS, dtype=np.float32)[None] / CONTEXT, CONTEXT, axis=0),
        np.zeros((len(mass), DIMENSIONS), dtype=np.float32))


class Reader:
    """Turns texts into the classes of their tokens."""

    def __init__(self, model: Model):
        self.index = {word: n for n, word in enumerate(model.words)}
        own = min(CLASS_WORDS, len(model.words))
        self.classes = np.array([*range(own), *map(shared_class, model.words[own:])], dtype=np.int64)
        self.start = len(model.mass)

    def known(self, text: str) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """The place of each token among the known words or -1, the tokens without one, and all classes."""
        words = words_of(text)
        words.append(END)
        places = np.fromiter(map(self.index.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        missing = np.flatnonzero(places < 0)
        rest = [words[n] for n in missing.tolist()]
        classes = self.classes[places] if len(self.classes) else np.zeros(len(words), dtype=np.int64)
        classes[missing] = [shared_class(word) for word in rest]
        return places, rest, classes

    def contexts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The classes before each token of the texts, nearest first, and the token's own class."""
        gap = np.full(CONTEXT, self.start)
        line = np.concatenate([part for classes in texts for part in (gap, classes)])
        ends = np.cumsum([len(classes) + CONTEXT for classes in texts])
        inside = np.ones(len(line), dtype=bool)
        for distance in range(CONTEXT):
            inside[np.concatenate(([0], ends[:-1])) + distance] = False
        at = np.flatnonzero(inside)
        return np.stack([line[at - d] for d in range(1, CONTEXT + 1)], axis=1), line[at]


class Trainer:
    """Adagrad steps on the noise-contrastive objective."""

    def __init__(self, model: Model, seed: int, rate: float = 0.3):
        self.bias, self.vectors = model.bias.copy(), model.vectors.copy()
        self.turns, self.outputs = model.turns.copy(), model.outputs.copy()
        self.model, self.rate, self.random = model, rate, np.random.default_rng(seed)
        self.seen = [np.full_like(p, 1e-2) for p in (self.bias, self.vectors, self.turns, self.outputs)]
        chance = model.mass / model.mass.sum()
        self.edges = np.cumsum(chance)
        with np.errstate(divide="ignore"):
            self.expected = np.log(NOISE * chance).astype(np.float32)

    def step(self, before: np.ndarray, token: np.ndarray) -> None:
        noise = np.minimum(np.searchsorted(self.edges, self.random.random(NOISE) * self.edges[-1], side="right"), len(self.edges) - 1)
        hidden = sum((self.vectors @ turn).take(before[:, d], axis=0) for d, turn in enumerate(self.turns))
        real, drawn = self.outputs.take(token, axis=0), self.outputs[noise]
        real_score = np.einsum("ij,ij->i", hidden, real) + self.bias[token] - self.expected[token]
        drawn_score = hidden @ drawn.T + (self.bias[noise] - self.expected[noise])
        real_error = 0.5 * np.tanh(0.5 * real_score) - 0.5
        drawn_error = 0.5 * np.tanh(0.5 * drawn_score) + 0.5
        back = (real_error[:, None] * real + drawn_error @ drawn).astype(np.float64)
        classes = len(self.bias)
        bias = np.bincount(token, real_error, classes) + np.bincount(noise, drawn_error.sum(axis=0), classes)
        outputs = (summed(token, real_error[:, None] * hidden, classes) + summed(noise, drawn_error.T @ hidden, classes))
        by_class = [summed(before[:, d], back, classes + 1) for d in range(CONTEXT)]
        turns = np.stack([self.vectors.T @ own for own in by_class])
        vectors = sum(own @ turn.T for own, turn in zip(by_class, self.turns))
        for value, slope, seen in zip((self.bias, self.vectors, self.turns, self.outputs), (bias, vectors, turns, outputs), self.seen):
            slope = slope.astype(np.float32) / len(token)
            seen += slope ** 2
            value -= self.rate * slope / np.sqrt(seen)

    def result(self) -> np.ndarray:
        return replace(self.model, bias=self.bias, vectors=self.vectors, turns=self.turns, outputs=self.outputs).parameters()


def summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the vectors that share a class, for every class below ``size``."""
    return np.bincount(PLACES.take(rows, axis=0).ravel(), values.ravel(), size * DIMENSIONS).reshape(size, DIMENSIONS)


def trained(docs: DataFrame, model: Model) -> Model:
    """``model`` after training on all of ``docs (doc_id, text)``, each document in one round.

    In a round every task starts from the same parameters and trains on its own documents.  The
    next round starts from the mean of all tasks, weighted by their tokens.
    """
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    for below, above in zip((0.0, *ROUNDS), ROUNDS):

        def train(batches: Iterator[pd.DataFrame], start: Model = model) -> Iterator[pd.DataFrame]:
            reader, trainer, tokens = Reader(start), Trainer(start, seed=5), 0
            for batch in batches:
                for texts in text_blocks(batch["text"]):
                    before, token = reader.contexts([reader.known(text)[2] for text in texts])
                    order = trainer.random.permutation(len(token))
                    tokens += len(token)
                    for at in range(0, len(token), BATCH):
                        trainer.step(before[order[at:at + BATCH]], token[order[at:at + BATCH]])
            if tokens:
                yield pd.DataFrame({"tokens": [float(tokens)], "p": [trainer.result().astype(np.float64)]})

        share = docs.filter((place >= below) & (place < above)).select("text")
        parts = share.mapInPandas(train, "tokens double, p array<double>").select("tokens", F.posexplode("p").alias("n", "value"))
        mean = parts.groupBy("n").agg((F.sum(F.col("value") * F.col("tokens")) / F.sum("tokens")).alias("value")).toPandas()
        if len(mean):
            model = model.with_parameters(mean.sort_values("n")["value"].to_numpy())
    return model


class Scorer:
    """Sums over the tokens of texts, without the counts of words that the model doesn't hold."""

    def __init__(self, model: Model):
        self.reader = Reader(model)
        self.counted = np.log10(model.counts + SMOOTHING)
        self.inputs = [model.vectors @ turn for turn in model.turns]
        self.outputs, self.ones = np.vstack([model.outputs.T, model.bias]), np.ones(len(model.bias), dtype=np.float32)
        self.longest = float(np.linalg.norm(self.outputs, axis=0).max())
        self.shared = np.log10(model.mass, out=np.zeros(len(model.mass)), where=np.arange(len(model.mass)) >= CLASS_WORDS)

    def log_chances(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """log10 probability of each token's class after the classes ``before`` it."""
        result, table = np.empty(len(token)), np.empty((BATCH, len(self.ones)), dtype=np.float32)
        for at in range(0, len(token), BATCH):
            own, classes = before[at:at + BATCH], token[at:at + BATCH]
            hidden = np.ones((len(own), DIMENSIONS + 1), dtype=np.float32)
            hidden[:, :-1] = sum(self.inputs[d].take(own[:, d], axis=0) for d in range(CONTEXT))
            scores = np.matmul(hidden, self.outputs, out=table[:len(own)])
            if self.longest * np.linalg.norm(hidden, axis=1).max() > 80:  # exp could leave the range of numbers
                scores -= scores.max(axis=1, keepdims=True)
            chosen = scores[np.arange(len(classes)), classes].astype(np.float64)
            result[at:at + BATCH] = chosen - np.log(np.exp(scores, out=scores) @ self.ones)
        return result / np.log(10)

    def __call__(self, texts: list[str]) -> list[tuple]:
        """Per text: its tokens, how many are known, the sum of their log10 smoothed counts, the log10 probability
        of the text but for the counts of missing words, those words, and how often each occurs."""
        read = [self.reader.known(text) for text in texts]
        before, token = self.reader.contexts([classes for _, _, classes in read])
        chances = self.log_chances(before, token) - self.shared[token]
        rows, at = [], 0
        for places, rest, classes in read:
            held = places[places >= 0]
            logs = self.counted[held]
            missing = Counter(rest)
            rows.append((len(places), len(held), float(logs.sum()),
                         float(chances[at:at + len(places)].sum() + logs[held >= CLASS_WORDS].sum()),
                         list(missing), list(missing.values())))
            at += len(places)
        return rows


def score_texts(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    ``base_score`` is the log10 probability by smoothed counts alone, ``score`` that of the model.
    ``counts`` is the table the model was made from.  Null texts count as empty and have one token, the
    end.  Repeated rows are scored each, an empty table gives an empty result, and other columns
    are not read.
    """
    schema = "n int, known int, base double, score double, missing array<binary>, times array<int>"
    measured = text_function(lambda: Scorer(model), schema)(F.col("text"))
    rows = stored(docs.select("doc_id", measured.alias("m")).select("doc_id", "m.*").withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode(F.arrays_zip("missing", "times")).alias("m")).select("row", "m.*")
    smoothed = F.log10(F.coalesce(F.col("count"), F.lit(0)) + F.lit(SMOOTHING))
    added = (rare.join(counts.select(F.col("word").alias("missing"), F.col("n").alias("count")), "missing", "left")
             .groupBy("row").agg(F.sum(F.when(F.col("count").isNotNull(), F.col("times"))).alias("more"),
                                 F.sum(F.col("times") * smoothed).alias("logs")))
    every = float(np.log10(model.total + SMOOTHING * (model.distinct + 1)))
    logs = F.coalesce(F.col("logs"), F.lit(0.0))
    return rows.drop("missing", "times").join(added, "row", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_tokens"),
        (F.col("known") + F.coalesce(F.col("more"), F.lit(0))).cast("long").alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n") * F.lit(every)).alias("base_score"),
        (F.col("score") + logs).alias("score"))


def learn(docs: DataFrame) -> tuple[DataFrame, Model]:
    """Word counts of ``docs (doc_id, text)`` and a model trained on all of them."""
    counts = stored(word_counts(docs))
    return counts, trained(docs, untrained(counts))


def held_out(doc_id: str) -> Column:
    """Fixed tenth of the documents, by the CRC-32 of the id's text; those without an id are not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))
