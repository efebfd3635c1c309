"""Ranked lexical search for a set of queries over all documents.

Every document is reduced to the query terms it holds.  Blocks of documents then answer the
queries term at a time, the rarest term first.  Each document met gets an accumulator.  Once
the terms left cannot lift a new document to the ``k``-th best partial score, no more
accumulators are made, and the remaining terms only add to those that exist.  Scores are
therefore exact.  Spark merges the best of all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.texts import stored, text_function

#: Queries are answered in blocks of about this many distinct terms.
QUERY_TERMS = 200_000
#: Pairs of document and query term that a task holds at once (about).
BLOCK_PAIRS = 4_000_000
#: Maps UTF-8 bytes: A-Z to lower case, and every other byte of ASCII but letters and digits to a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and other characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def query_blocks(items: Iterable[tuple[int | None, str | None]], query_terms: int) -> Iterator[dict]:
    """Terms per query id, in blocks of bounded size; ``items`` come ordered by id."""
    block: dict = {}
    size = 0
    for item_id, text in items:
        terms = set(terms_of(text))
        if size + len(terms) > query_terms and block and item_id not in block:
            yield block
            block, size = {}, 0
        block.setdefault(item_id, set()).update(terms)
        size += len(terms)
    yield block


def postings(docs: DataFrame, index: dict[bytes, int]) -> DataFrame:
    """Per document: ``doc_id``, its number of terms ``n``, and the indexed ``terms`` it holds with ``times``."""

    def reader():
        def read(texts: list[str]) -> list[tuple]:
            rows = []
            for text in texts:
                words = terms_of(text)
                held, times = np.unique(np.array([index[w] for w in words if w in index], dtype=np.int32), return_counts=True)
                rows.append((len(words), held, times.astype(np.int32)))
            return rows

        return read

    found = text_function(reader, "n long, terms array<int>, times array<int>")(F.col("text"))
    return docs.select(F.col("doc_id").cast("long"), found.alias("p")).select("doc_id", "p.*")


@dataclass(frozen=True)
class Ranking:
    """What scoring needs: term numbers per query with the rarest first, term weights, and corpus sizes."""

    queries: list[np.ndarray]
    weights: np.ndarray
    documents: int
    terms: int

    def parts(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What each pair of document and term adds to a score."""
        size = 50 + (50 * length * self.documents) // max(self.terms, 1)
        return self.weights[term] * ((1_000_000_000 * times) // (1_000 * times + 20 * size))


class Block:
    """Documents with their pairs sorted by term; ``order`` breaks ties between equal scores."""

    def __init__(self, ranking: Ranking, order: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        part = ranking.parts(terms, times.astype(np.int64), lengths[owner])
        by_term = np.argsort(terms, kind="stable")
        self.owner, self.part, self.order = owner[by_term], part[by_term], order
        self.starts = np.searchsorted(terms[by_term], np.arange(len(ranking.weights) + 1))
        self.most = np.zeros(len(ranking.weights), dtype=np.int64)
        np.maximum.at(self.most, terms, part)
        self.scores = np.zeros(len(sizes), dtype=np.int64)

    def search(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores; those below ``least`` may be left out."""
        met: list[np.ndarray] = []
        count, open_ = 0, True
        left = np.append(np.cumsum(self.most[query][::-1])[::-1], 0)
        for n, term in enumerate(query.tolist()):
            own = slice(self.starts[term], self.starts[term + 1])
            docs, part = self.owner[own], self.part[own]
            if open_ and left[n] < least:
                open_ = False  # no document met from here on can reach the k-th best
            if open_:
                new = docs[self.scores[docs] == 0]
                self.scores[docs] += part
                met.append(new[self.scores[new] > 0])
                count += len(met[-1])
                if count >= k and left[n + 1]:
                    partial = self.scores[np.concatenate(met)]
                    least = max(least, int(np.partition(partial, count - k)[count - k]))
            else:
                going = self.scores[docs] > 0
                self.scores[docs[going]] += part[going]
        if not count:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        found = np.concatenate(met)
        scores = self.scores[found]
        self.scores[found] = 0
        if count > k:
            near = scores >= np.partition(scores, count - k)[count - k]
            found, scores = found[near], scores[near]
        best = np.lexsort((self.order[found], -scores))[:k]
        return found[best], scores[best]


def best_of_blocks(found: DataFrame, ranking: Ranking, k: int, block_pairs: int) -> DataFrame:
    """``query, doc_id, score``: the best ``k`` of each task for each query."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, pairs = [], 0
        for batch in batches:
            held.append(batch)
            pairs += len(batch.column("terms").flatten()) + len(batch)
            if pairs >= block_pairs:
                yield pa.Table.from_batches(held)
                held, pairs = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = [1] * len(ranking.queries)
        for table in blocks(batches):
            table = table.combine_chunks()
            ids = table["doc_id"].combine_chunks()
            lists = table["terms"].combine_chunks()
            order = np.where(ids.is_null().to_numpy(zero_copy_only=False), np.iinfo(np.int64).max, ids.fill_null(0).to_numpy())
            block = Block(ranking, order, table["n"].to_numpy(), lists.value_lengths().to_numpy(),
                          lists.flatten().to_numpy(), table["times"].combine_chunks().flatten().to_numpy())
            for number, query in enumerate(ranking.queries):
                rows, scores = block.search(query, k, least[number])
                if len(rows) == k:
                    least[number] = max(least[number], int(scores[-1]))
                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), number, dtype=np.int32)), ids.take(pa.array(rows)), pa.array(scores)],
                        names=["query", "doc_id", "score"])

    return found.mapInArrow(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int, query_terms: int = QUERY_TERMS,
                   block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """The ``k`` best of ``docs (doc_id, text)`` for each of ``items (item_id, text)``.

    Returns ``item_id, rank, doc_id, score``: the highest score first, equal scores by smaller
    ``doc_id``, those without an id last.  Only scores above 0 count.  Null and empty texts hold no
    term.  Each repeated document row is ranked; items with the same id are one item with the terms
    of all.  An empty table gives an empty result, and other columns are not read.
    """
    results = []
    ordered = items.select("item_id", "text").orderBy("item_id", "text").toLocalIterator()
    for block in query_blocks(((row["item_id"], row["text"]) for row in ordered), query_terms):
        index = {term: n for n, term in enumerate(sorted(set().union(*block.values())))}
        found = stored(postings(docs, index))
        sizes = found.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        holders = np.zeros(len(index), dtype=np.int64)
        for row in found.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            holders[row["t"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * sizes["documents"] + 2) / (2 * n + 1))) for n in holders.tolist()],
                           dtype=np.int64)
        queries = [np.array(sorted((index[t] for t in terms if holders[index[t]]), key=lambda t: (holders[t], t)), dtype=np.int64)
                   for terms in block.values()]
        best = best_of_blocks(found, Ranking(queries, weights, sizes["documents"], sizes["terms"]), k, block_pairs)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = docs.sparkSession.createDataFrame(list(enumerate(block)), "query int, item_id long")
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        results.append(stored(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")))
    return reduce(DataFrame.unionByName, results)
