"""Toxicity scores from subword-bag embeddings.

A word is the bag of its hashed character n-grams, so an unseen misspelling or
inflection shares vectors with the words it resembles.  A passage of a few words is
the average of its word vectors, fed to a linear softmax; embeddings and
softmax weights are trained together in numpy.  Labels say only that a
document is toxic somewhere, so training alternates between choosing the most
toxic passages of toxic documents and refitting.  A document scores as its
most toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.texts import text_function

PASSAGE_WORDS = 5
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
#: Documents of each class that a model is trained on, at most (about).
TRAIN_DOCS = 4_000
ROUNDS = 2


@dataclass(frozen=True)
class Model:
    """``bucket_logits`` is each n-gram vector projected on the softmax: toxic minus clean."""

    bucket_logits: np.ndarray
    bias: float


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words in a row, and where each word's begin.

    Words are compared in lower case with marks at both ends; every word has
    at least one n-gram.
    """
    marked = [f"<{w.lower()}>" for w in words]
    lengths = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))
    owner = np.repeat(np.arange(len(marked)), lengths)
    hashed = np.zeros(len(chars), dtype=np.uint64)
    found, owners = [], []
    for n in range(1, max(NGRAMS) + 1):
        hashed[:len(chars) - n + 1] = hashed[:len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1:] + np.uint64(1)
        if n in NGRAMS:
            at = np.flatnonzero(room >= n)
            mixed = hashed[at] * np.uint64(0x9E3779B97F4A7C15)
            found.append((mixed >> np.uint64(40)).astype(np.int64) % BUCKETS)
            owners.append(owner[at])
    owners, found = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owners, kind="stable")
    return found[order], np.searchsorted(owners[order], np.arange(len(marked)))


def vocabulary_grams(words: list[str], block: int = 50_000) -> tuple[np.ndarray, np.ndarray]:
    """``word_grams`` of any number of words, a block at a time."""
    grams, starts, total = [], [], 0
    for at in range(0, len(words), block):
        own, begin = word_grams(words[at:at + block])
        grams.append(own.astype(np.int32))
        starts.append(begin + total)
        total += len(own)
    return np.concatenate(grams), np.concatenate(starts)


def word_logits(words: list[str], model: Model) -> np.ndarray:
    grams, starts = word_grams(words)
    sizes = np.diff(np.append(starts, len(grams)))
    return np.add.reduceat(model.bucket_logits[grams], starts) / sizes


def passages(logits: np.ndarray) -> np.ndarray:
    """Mean over each window of ``PASSAGE_WORDS`` words (the whole text if shorter)."""
    size = min(PASSAGE_WORDS, len(logits))
    total = np.concatenate(([0.0], np.cumsum(logits)))
    return (total[size:] - total[:-size]) / size


def best_passage(codes: np.ndarray, logits: np.ndarray) -> tuple[int, float]:
    values = passages(logits[codes])
    at = int(values.argmax())
    return at, float(values[at])


def train(labelled: Iterable[tuple[str, int]], seed: int = 7) -> Model:
    """Fit a model on pairs of text and label; without both classes it scores every text low.

    Texts are read one at a time and kept as word numbers only.
    """
    clean_model = Model(np.zeros(BUCKETS, dtype=np.float32), -4.0)
    docs, labels, index = [], [], {}
    for text, label in labelled:
        words = text.split()
        if words:
            docs.append(np.fromiter((index.setdefault(w, len(index)) for w in words), dtype=np.int32, count=len(words)))
            labels.append(label)
    if len(set(labels)) < 2:
        return clean_model
    toxic = np.array(labels, dtype=bool)
    grams, starts = vocabulary_grams(list(index))
    del index
    sizes = np.diff(np.append(starts, len(grams)))
    # First guess: n-grams that toxic documents hold more often than clean ones.
    in_toxic, in_clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for own, label in zip(docs, toxic):
        own = np.unique(own)
        held = np.unique(np.concatenate([grams[starts[w]:starts[w] + sizes[w]] for w in own.tolist()]))
        (in_toxic if label else in_clean)[held] += 1
    bad, good = in_toxic + 0.5, in_clean + 0.5 * (~toxic).sum() / toxic.sum()
    odds = np.log(bad / toxic.sum()) - np.log(good / (~toxic).sum())
    model = Model((odds / np.sqrt(1 / bad + 1 / good)).astype(np.float32), 0.0)  # in standard errors
    random = np.random.default_rng(seed)
    for _ in range(ROUNDS):
        by_word = np.add.reduceat(model.bucket_logits[grams], starts) / sizes
        chosen, labels = [], []
        for own, label in zip(docs, toxic):
            at, _ = best_passage(own, by_word)
            chosen.append(own[at:at + PASSAGE_WORDS])
            labels.append(label)
            if not label:
                for at in random.integers(0, max(1, len(own) - PASSAGE_WORDS + 1), 3).tolist():
                    chosen.append(own[at:at + PASSAGE_WORDS])
                    labels.append(False)
        model = fit(chosen, np.array(labels, dtype=np.float64), grams, starts, sizes, random)
    return calibrated(model, docs, toxic, np.add.reduceat(model.bucket_logits[grams], starts) / sizes)


def fit(chosen, labels, grams, starts, sizes, random, epochs: int = 6, rate: float = 0.5) -> Model:
    """Adagrad over passages: n-gram vectors and the softmax weights learn jointly."""
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    seen_vectors = np.full(BUCKETS, 1e-3, dtype=np.float32)
    seen_softmax = 1e-3
    weight = np.where(labels > 0, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1)) * len(labels)
    rows = []
    for own in chosen:  # each passage as n-gram buckets with weights that sum to one
        ids = np.concatenate([grams[starts[w]:starts[w] + sizes[w]] for w in own.tolist()])
        rows.append((ids, np.repeat(1 / (sizes[own] * len(own)), sizes[own]).astype(np.float32)))
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
            ids = np.concatenate([rows[i][0] for i in batch])
            share = np.concatenate([rows[i][1] for i in batch])
            begin = np.cumsum([0, *(len(rows[i][0]) for i in batch[:-1])])
            mean = np.add.reduceat(vectors[ids] * share[:, None], begin)
            raw = mean @ softmax + bias
            chance = np.exp(raw - raw.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = chance - np.stack([1 - labels[batch], labels[batch]], axis=1)
            error *= weight[batch][:, None]
            back = np.repeat(error @ softmax.T, np.diff(np.append(begin, len(ids))), axis=0) * share[:, None]
            slope = mean.T @ error / len(batch)
            seen_softmax += float((slope ** 2).mean())
            softmax -= (rate / np.sqrt(seen_softmax) * 0.1 * slope).astype(np.float32)
            bias -= (0.05 * error.mean(axis=0)).astype(np.float32)
            unique, place = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(place, column, len(unique)) for column in back.T], axis=1)
            seen_vectors[unique] += (step ** 2).mean(axis=1)
            vectors[unique] -= rate * step / np.sqrt(seen_vectors[unique])[:, None]
    return Model(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def calibrated(model: Model, docs, toxic, by_word) -> Model:
    """Shift and scale so that the gap between clean and toxic training documents spans 0.7."""
    best = np.array([best_passage(own, by_word)[1] for own in docs])
    clean, bad = np.quantile(best[~toxic], 0.995), np.quantile(best[toxic], 0.05)
    middle, half = (clean + bad) / 2, max(abs(bad - clean) / 2, 1e-3)
    scale = 2.0 / half
    return Model((model.bucket_logits * scale).astype(np.float32), float(np.log(0.7 / 0.3) - scale * middle))


def scorer(model: Model):
    def score(texts: list[str]) -> list[tuple[float]]:
        words = [t.split() for t in texts]
        codes, vocabulary = pd.factorize(np.array([w for own in words for w in own], dtype=object))
        logits = word_logits(list(vocabulary), model) if len(vocabulary) else np.zeros(0)
        ends = np.cumsum([len(own) for own in words])
        result = []
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            best = best_passage(codes[start:end], logits)[1] if end > start else -np.inf
            result.append((float(1 / (1 + np.exp(-np.clip(best + model.bias, -30, 30)))) if end > start else 0.0,))
        return result

    return score


def train_on(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> Model:
    """Train on the ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` names.

    Of each class about ``train_docs`` labels are used, chosen by a hash of
    ``doc_id``: the only step that does not see every row.  That bounds the
    table of chosen labels, so it is sent to the documents, whose texts stay in place.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000))
    share = {label: int(1_000_000 * min(1.0, train_docs / n)) for label, n in sizes.items()}
    chosen = known.filter(place < F.when(F.col("toxic") == 1, share.get(1, 0)).otherwise(share.get(0, 0)))
    sample = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("doc_id", "text", "toxic").orderBy("doc_id", "text")
    return train((row["text"], row["toxic"]) for row in rows.toLocalIterator())


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """Per row of ``docs``: ``doc_id, score, predicted``.

    Null texts and texts without words score 0.  Repeated rows are scored
    each, an empty table gives an empty result, and other columns are not read.
    """
    scored = docs.select("doc_id", text_function(lambda: scorer(model), "score double")(F.col("text")).alias("s"))
    return scored.select("doc_id", "s.score", (F.col("s.score") >= threshold).cast("int").alias("predicted"))


def held_out(doc_id: str) -> Column:
    """Fixed third of the documents, by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
