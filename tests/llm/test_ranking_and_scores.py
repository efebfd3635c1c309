"""Lexical ranking, hard negatives and language-model scores against brute force, on rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import hard_negatives, language_model, lexical_search

LETTERS = "abcdefgh"
LOWER = str.maketrans({chr(65 + n): chr(97 + n) for n in range(26)})
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS = "doc_id long, text string, rank string, score string, n string, terms string"


def made_up(seed: int, words: int, length: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(LETTERS) * chosen.randint(1, length) for _ in range(words))


def odd_texts() -> list[tuple]:
    """Nulls, empty and very long texts, repeated rows and ids, ties, several scripts, clashing columns."""
    texts = [None, "", " \n\t ", "one", "ONE two!one", "ÉÉ é \u0085x y 日本 日本", "a" * 30_000, made_up(1, 20_000, 3)]
    texts += [made_up(n, n % 40, 1 + n % 6) for n in range(2, 120)]
    rows = [(n, text, "r", "s", "n", "t") for n, text in enumerate(texts)]
    return [*rows, rows[4], rows[20], (None, "one aa", None, None, None, None), (5, "one two", "", "", "", "")]


def ranked_by_hand(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    held = [(row[0], Counter(TERM.findall((row[1] or "").translate(LOWER)))) for row in docs]
    documents, terms = sum(1 for _, own in held if own), sum(own.total() for _, own in held)
    holders = Counter(term for _, own in held for term in own)
    result = []
    for item, text in items.items():
        scored = []
        for doc_id, own in held:
            size = 50 + (50 * own.total() * documents) // terms
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                        * ((10 ** 9 * own[t]) // (1000 * own[t] + 20 * size)) for t in set(TERM.findall(text.translate(LOWER))) if own[t])
            if score:
                scored.append((-score, doc_id is None, doc_id))
        result += [(item, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:k])]
    return result


@pytest.mark.parametrize("k, query_terms, block_pairs", [(3, 5, 50), (50, 200_000, 4_000_000)])
def test_ranking_equals_brute_force(spark, k, query_terms, block_pairs):
    docs = spark.createDataFrame(odd_texts(), TEXTS).repartition(3)
    asked = {1: "one TWO", 2: "a bb ccc dddd", 3: "", 4: "absent", 5: "é 日本 x", 6: made_up(8, 60, 5)}
    rows = [*asked.items(), (2, "a bb"), (7, None)]
    items = spark.createDataFrame(rows, "item_id long, text string")
    got = lexical_search.rank_documents(docs, items, k, query_terms, block_pairs).collect()
    assert Counter(map(tuple, got)) == Counter(ranked_by_hand(odd_texts(), asked, k))


def test_ranking_without_documents_or_items(spark):
    docs, none = spark.createDataFrame(odd_texts(), TEXTS), spark.createDataFrame([], TEXTS)
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.rank_documents(none, items, 5).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0), 5).count() == 0


def grouped_vectors(seed: int, groups: int, each: int, width: int = 8) -> np.ndarray:
    """Whole-number vectors around a few centres, of many lengths."""
    chosen = np.random.default_rng(seed)
    centres = chosen.normal(size=(groups, width)) * chosen.uniform(50, 400, (groups, 1))
    return np.round(np.repeat(centres, each, axis=0) + chosen.normal(size=(groups * each, width)) * 6)


def test_cover_tree_equals_a_scan_and_skips_groups():
    points = grouped_vectors(1, 40, 60)
    ids, tags = np.arange(len(points)), np.arange(len(points)) % 3
    tree = hard_negatives.CoverTree(points, ids, tags)
    assert len(tree.sizes) > 20
    scanned = []
    scores_of = tree.scores
    tree.scores = lambda rows, vector: scanned.append(rows.stop - rows.start) or scores_of(rows, vector)
    for query in points[::97]:
        scores = (points @ query).astype(np.int64)
        top = int(scores.max())
        low, high = np.array([-(1 << 62), top // 2, top]), np.array([1 << 62, top * 9 // 10, top - 1])
        found = tree.search(query, float(query @ query), 1, low, high, 4)
        for (got, own), least, most in zip(found, low, high):
            order = np.lexsort((ids, -scores))
            expected = order[(tags[order] != 1) & (scores[order] >= least) & (scores[order] <= most)][:4]
            assert got.tolist() == expected.tolist() and own.tolist() == scores[expected].tolist()
    assert sum(scanned) < 0.6 * len(points) * len(points[::97])


def negatives_by_hand(rows: dict, anchors: list[int], percent: tuple[int, int]) -> set[tuple]:
    ids, labels = np.array(sorted(rows)), np.array([rows[n][1] for n in sorted(rows)])
    vectors = np.floor(16 * np.array([rows[n][0] for n in sorted(rows)])).astype(np.int64)
    result = set()
    for anchor in anchors:
        at = np.flatnonzero(ids == anchor)[0]
        scores = vectors @ vectors[at]
        order = np.lexsort((ids, -scores))
        order = order[order != at]
        for positive in order[labels[order] == labels[at]][:2]:
            own = scores[positive]
            inside = [n for n in order[labels[order] != labels[at]] if percent[0] * own <= 100 * scores[n] <= percent[1] * own]
            result |= {(anchor, ids[positive], rank + 1, ids[n], own, scores[n]) for rank, n in enumerate(inside[:3])}
    return result


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 60)  # several trees per label and several regions
    points = grouped_vectors(2, 12, 30) / 16
    rows = {n: (vector.tolist(), int(n % 5 > 1) + 1) for n, vector in enumerate(points)}
    rows[400], rows[401] = rows[7], rows[7]  # ties
    rows[402] = ([0.0] * 8, 1)
    odd = [(500, None, 1), (501, [1.0] * 8, None), (502, [float("nan")] + [1.0] * 7, 1), (503, [None] + [1.0] * 7, 2),
           (504, [float("inf")] * 8, 2), (None, [1.0] * 8, 1), (7, *rows[7])]
    table = spark.createDataFrame([(n, *row) for n, row in rows.items()] + odd, "vec_id long, embedding array<double>, label int")
    table = table.withColumn("score", F.lit("clash")).withColumn("cell", F.lit(1))
    got = hard_negatives.mine(table, F.col("vec_id") % 20 == 0, 2, 3, (50, 95), 16)
    expected = negatives_by_hand(rows, [n for n in rows if n % 20 == 0], (50, 95))
    assert len(expected) > 50
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 20 == 0, 2, 3, (50, 95), 16).count() == 0


def test_hard_negatives_of_unequal_and_huge_vectors(spark):
    rows = [(0, [2.0, 1.0], 1), (1, [3.0], 1), (2, [1.0, 1.0, 9.0], 2), (3, [1e300, -1e300], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = hard_negatives.mine(table, F.col("vec_id") == 0, 1, 3, (50, 95), 1).collect()
    assert [tuple(row) for row in got] == [(0, 1, 1, 2, 6, 3)]


def tokens(text: str | None) -> list[str]:
    return [*re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), ""]


@pytest.mark.parametrize("known_words", [0, 10, 200_000])
def test_counted_log_probabilities_equal_brute_force(spark, known_words):
    docs = spark.createDataFrame(odd_texts(), TEXTS).repartition(3)
    train = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(True))
    counts = language_model.word_counts(docs.filter(train))
    model = language_model.untrained(counts, known_words)
    assert len(model.words) <= known_words
    got = language_model.score_texts(docs, counts, model).collect()
    seen = Counter(t for row in odd_texts() if row[0] is None or row[0] % 2 == 0 for t in tokens(row[1]))
    every = seen.total() + 0.1 * (len(seen) + 1)
    expected = []
    for row in odd_texts():
        own = tokens(row[1])
        expected.append((row[0], len(own), sum(t in seen for t in own), seen.total(), sum(math.log10((seen[t] + 0.1) / every) for t in own)))

    def order(row: tuple) -> tuple:
        return row[0] is None, row[0] or 0, row[1], row[4]

    for found, right in zip(sorted((tuple(row)[:5] for row in got), key=order), sorted(expected, key=order), strict=True):
        assert found[:4] == right[:4] and found[4] == pytest.approx(right[4], rel=1e-9)


def test_model_learns_context_and_its_probabilities_sum_to_one(spark):
    chosen = random.Random(4)
    north, south = [[a + b for a in start for b in "aeiou"] for start in ("bdfg", "klmn")]
    texts = [" ".join(chosen.choices(chosen.choice([north, south]), k=80)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    held = F.col("doc_id") % 10 == 0
    counts, model = language_model.learn(docs.filter(~held))
    sums = language_model.score_texts(docs.filter(held), counts, model).agg(
        F.sum("n_tokens"), F.sum("base_score"), F.sum("score")).first()
    assert (sums[2] - sums[1]) / sums[0] > 0.15  # log10(2) is what knowing the word list is worth

    classes = np.arange(len(model.mass))
    before, _ = language_model.Reader(model).contexts([language_model.Reader(model).known("ba do ka")[2]])
    chances = language_model.Scorer(model).log_chances(np.repeat(before[2:3], len(classes), axis=0), classes)
    assert (10 ** chances).sum() == pytest.approx(1, abs=1e-4)
    assert model.mass.sum() == pytest.approx(model.total + 0.1 * (model.distinct + language_model.SHARED))


def test_language_model_without_texts(spark):
    none = spark.createDataFrame([], TEXTS)
    counts, model = language_model.learn(none)
    assert language_model.score_texts(none, counts, model).count() == 0
    got = language_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), counts, model).first()
    assert got["n_known"] == 0 and got["train_tokens"] == 0 and np.isfinite(got["score"])
