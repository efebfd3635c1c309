"""Approximate nearest neighbours by cosine, with collision-counting hashing.

Every vector is projected on a few dozen random lines.  On each line the
vectors are kept sorted, and a query opens a window around its own
projection.  A vector that falls into enough of the query's windows is
verified by its exact cosine.  Where too few are close, the windows
widen (virtual rehashing).  Vectors are dealt into blocks that are
indexed and searched independently, so memory is bounded; each query
keeps the best of all blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
#: Vectors of one block (about); ranks within a block are 16-bit numbers.
BLOCK_ROWS = 8_192
#: Half-widths that a query's windows grow through; unit vectors are at most 2 apart.
WIDTHS = (0.15, 0.6, 1.0, 1.2, 1.45, 1.8, 2.6)
#: A vector 1 / REACH half-widths away is in 80 % of the windows; from slightly
#: fewer collisions on, a vector is verified.
REACH, COLLISIONS = 1.28, 0.74
#: Queries that are searched together.
BATCH = 16


class SortedLines:
    """Unit vectors of a block with their projections, sorted per line."""

    def __init__(self, units: np.ndarray, seed: int = 3):
        self.units = units
        self.lines = np.random.default_rng(seed).normal(size=(LINES, units.shape[1]))
        projected = self.lines @ units.T
        order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, order, axis=1)
        self.rank = np.empty(projected.shape, dtype=np.uint16)
        np.put_along_axis(self.rank, order, np.arange(len(units), dtype=np.uint16)[None, :], axis=1)

    def collisions(self, centres: np.ndarray, half: float) -> np.ndarray:
        """In how many of each query's windows each vector is; ``centres`` has a row per line."""
        counts = np.zeros((centres.shape[1], len(self.units)), dtype=np.uint8)
        above, inside = np.empty(counts.shape, dtype=np.uint16), np.empty(counts.shape, dtype=bool)
        for line, rank, centre in zip(self.sorted, self.rank, centres):
            low = np.searchsorted(line, centre - half).astype(np.uint16)
            width = np.searchsorted(line, centre + half, side="right").astype(np.uint16) - low
            np.subtract(rank, low[:, None], out=above)  # ranks below the window wrap around
            np.less(above, width[:, None], out=inside)
            counts += inside.view(np.uint8)
        return counts

    def search(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query the verified vectors: ``wanted`` of them within the windows' reach, if there are."""
        found: list[np.ndarray] = [np.arange(len(self.units))] * len(queries)
        waiting = np.arange(len(queries))
        for half in WIDTHS:
            if not len(waiting):
                break
            counts = self.collisions(self.lines @ queries[waiting].T, half)
            going = []
            for query, own in zip(waiting.tolist(), counts >= COLLISIONS * LINES):
                near = np.flatnonzero(own)
                distance = 2 - 2 * (self.units[near] @ queries[query])
                if (distance <= (half / REACH) ** 2).sum() >= wanted:
                    found[query] = near
                else:
                    going.append(query)
            waiting = np.array(going, dtype=np.int64)
        return found


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of length one, in double precision; the first division keeps huge and tiny ones finite."""
    raw = np.stack(vectors).astype(np.float64)
    raw /= np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def usable(vectors: DataFrame, name: str) -> DataFrame:
    """Rows whose vector is not null, has finite components only and is not zero."""
    whole = F.col(name).cast("array<double>")
    finite = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col(name).isNotNull()).filter(finite & F.exists(whole, lambda x: x != 0))


def nearest(vectors: DataFrame, is_query, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest of all other rows for each row of ``vectors (vec_id, embedding)`` that ``is_query`` selects.

    Returns ``query_id, rank, vec_id, score``, nearest first, equal scores by
    smaller id.  Null, zero or not finite vectors take no part; vectors are
    compared with those of the same length.  Of rows with the same id one
    counts.  An empty table gives an empty result.
    """
    known = usable(vectors.select(F.col("vec_id").cast("long"), F.col("embedding")), "embedding")
    known = known.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("_size", F.size("embedding"))
    rows = vectors.count()
    queries = known.filter(is_query)
    parts, groups = -(-rows // block_rows) or 1, -(-queries.count() // block_rows) or 1

    def dealt(df: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>"))))

    cell = ["_size", "_part", "_group"]

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if asked.empty or held.empty:
            return pd.DataFrame({n: [] for n in names})
        index = SortedLines(unit(held["embedding"]))
        ids, asked_ids, vectors = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy(), unit(asked["embedding"])
        found = []
        for at in range(0, len(vectors), BATCH):
            for query_id, vector, near in zip(asked_ids[at:at + BATCH].tolist(), vectors[at:at + BATCH],
                                              index.search(vectors[at:at + BATCH], min(k + 1, len(ids)))):
                near = near[ids[near] != query_id]
                score = index.units[near] @ vector
                best = np.lexsort((ids[near], -score))[:k]
                found += [(query_id, *pair) for pair in zip(ids[near[best]].tolist(), score[best].tolist())]
        return pd.DataFrame(found, columns=names)

    found = (dealt(queries, "_group", groups, "_part", parts).groupBy(*cell)
             .cogroup(dealt(known, "_part", parts, "_group", groups).groupBy(*cell))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
