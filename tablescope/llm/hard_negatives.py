"""Hard negatives by inner product, found with cover trees.

For contrastive training an anchor needs vectors of other labels that score nearly as high as
its positives, but not so high that they may be positives themselves: each positive opens a
window of scores below its own.

One more component gives all candidates the same length, so a high inner product means a short
distance.  A cover tree groups them: every node keeps the distance that covers all vectors under
it, and these radii shrink from level to level.  Node and radius bound the scores of a whole group,
so the search descends into the most promising group first and skips those outside all
windows.  What remains is scored exactly, in integers.  Spark deals the candidates into regions around
a few of them, which are the first level, and sends an anchor only to regions that its windows reach.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.texts import stored

#: Candidates of one tree (about).
TREE_ROWS = 8_192
#: Regions that candidates are dealt into, at most.
REGIONS = 256
#: Groups up to this size are scored at once.
LEAF = 256
#: A level's covering radius over the next one's.
SHRINK = 1.5
#: Where the groups of a level hold fewer vectors than this on average, they are not worth a level.
LEAST_GROUP = 16
#: Scaled components are kept within this, so that scores fit 64 bits.
LARGEST = 1 << 22


def matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """A row per vector, shorter ones filled up with zeros."""
    sizes = vectors.map(len).to_numpy()
    width = int(sizes.max(initial=0)) if width is None else width
    if (sizes == width).all() and len(vectors):
        return np.stack(vectors).astype(np.float64)
    full = np.zeros((len(vectors), width))
    for row, vector in zip(full, vectors):
        row[:len(vector)] = vector[:width]
    return full


def bounds(norm, length: float, products: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and most score of a vector with squared length ``norm`` in balls of radius ``reach``.

    ``products`` are its scores with the centres, and ``length`` is the squared length of all candidates.
    """
    total = norm + length
    distance = np.sqrt(np.maximum(total - 2 * products, 0))
    rounding = 1 + 1e-9 * total
    return (total - (distance + reach) ** 2) / 2 - rounding, (total - np.maximum(distance - reach, 0) ** 2) / 2 + rounding


class CoverTree:
    """Candidates with a ``tag`` each; a search passes over those with its own tag."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, tags: np.ndarray):
        norms = np.einsum("ij,ij->i", points, points)
        self.length = float(norms.max())
        raised = np.column_stack([points, np.sqrt(np.maximum(self.length - norms, 0))])
        order, nodes, placed = [], [], 0

        def node(rows: np.ndarray, centre: int, reach: float) -> list:
            return [rows, centre, reach, 0, 0]

        def apart(centre: int, rows: np.ndarray) -> np.ndarray:
            return np.linalg.norm(raised[rows] - raised[centre], axis=1)

        rows = np.arange(len(points))
        nodes.append(node(rows, 0, float(apart(0, rows).max())))
        for own in nodes:  # grows while it is read
            groups = self.level(own, apart)
            own[3] = len(nodes)
            nodes += [node(*group) for group in groups]
            own[4] = len(nodes)
            if not groups:  # a leaf: its candidates lie together
                own[3], own[4] = 0, placed
                order.append(own[0])
                placed += len(own[0])
            own[0] = len(own[0])
        order = np.concatenate(order)
        self.points, self.ids, self.tags = points[order], ids[order], tags[order]
        self.sizes, centres, reach, self.first, self.last = map(np.array, zip(*nodes))
        self.centres, self.reach = points[centres], reach * (1 + 1e-9)

    @staticmethod
    def level(own: list, apart) -> list[tuple]:
        """Groups that cover a node's vectors with a smaller radius; their centres are farther apart than it."""
        left, centre, reach = own[:3]
        if len(left) <= LEAF or reach == 0:
            return []
        most, groups = len(left) // LEAST_GROUP, []
        while len(left):
            if len(groups) == most:
                return []
            distance = apart(centre, left)
            inside = distance <= reach / SHRINK
            groups.append((left[inside], centre, float(distance[inside].max())))
            left = left[~inside]
            centre = left[0] if len(left) else None
        return groups

    def scores(self, rows: slice, vector: np.ndarray) -> np.ndarray:
        """Exact inner products."""
        points = self.points[rows]
        if self.length * float(vector @ vector) < 2.0 ** 104:  # every partial sum is a whole number below 2 ** 53
            return (points @ vector).astype(np.int64)
        return points.astype(np.int64) @ vector.astype(np.int64)

    def search(self, vector: np.ndarray, norm: float, tag: int, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple]:
        """The ``k`` highest scores from ``low`` to ``high`` for each pair of them, as arrays of ids and scores."""
        empty = np.zeros(0, dtype=np.int64)
        found, least = [(empty, empty)] * len(low), low.copy()
        waiting = [(-np.inf, 0, -np.inf)]
        while waiting:
            top, node, bottom = heapq.heappop(waiting)
            if not ((-top >= least) & (bottom <= high)).any():
                continue
            first, last = int(self.first[node]), int(self.last[node])
            if first > 0:
                inner = slice(first, last)
                bottoms, tops = bounds(norm, self.length, self.centres[inner] @ vector, self.reach[inner])
                for kid in np.flatnonzero(((tops[:, None] >= least) & (bottoms[:, None] <= high)).any(axis=1)).tolist():
                    heapq.heappush(waiting, (-tops[kid], first + kid, bottoms[kid]))
                continue
            rows = slice(last, last + int(self.sizes[node]))
            scores = self.scores(rows, vector)
            scores[self.tags[rows] == tag] = np.iinfo(np.int64).min
            for n in range(len(low)):
                near = np.flatnonzero((scores >= least[n]) & (scores <= high[n]))
                if len(near):
                    ids = np.concatenate([found[n][0], self.ids[rows][near]])
                    own = np.concatenate([found[n][1], scores[near]])
                    best = np.lexsort((ids, -own))[:k]
                    found[n] = ids[best], own[best]
                    if len(best) == k:
                        least[n] = max(least[n], own[best[-1]])
        return found


def search_cells(held: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Search each cell's tree for the queries sent to the cell.

    ``held`` has ``cell, id, tag, vector``; ``asked`` has ``cell, id, tag, vector`` and the ``low`` and ``high``
    ends of its windows.  Returns ``id, window, found, score``.  A task holds one tree; queries stream past it.
    """
    none = F.lit(None).cast("array<long>")
    both = held.select("cell", F.lit(False).alias("asks"), "id", "tag", "vector", none.alias("low"), none.alias("high")).union(
        asked.select("cell", F.lit(True), "id", "tag", "vector", "low", "high"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, tree = None, [], None
        for batch in batches:
            for (cell, asks), rows in batch.groupby(["cell", "asks"]):
                if cell != current:
                    current, parts, tree = cell, [], None
                if not asks:
                    parts.append(rows[["id", "tag", "vector"]])
                    continue
                if tree is None:
                    if not parts:
                        continue
                    whole = pd.concat(parts)
                    tree, parts = CoverTree(matrix(whole["vector"]), whole["id"].to_numpy(), whole["tag"].to_numpy()), []
                result = []
                width = tree.points.shape[1]
                for row, vector in zip(rows.itertuples(), matrix(rows["vector"], width)):
                    norm = float(np.square(row.vector, dtype=np.float64).sum())
                    for n, (ids, scores) in enumerate(tree.search(vector, norm, row.tag, row.low, row.high, k)):
                        result += [(row.id, n, *pair) for pair in zip(ids.tolist(), scores.tolist())]
                yield pd.DataFrame(result, columns=["id", "window", "found", "score"])

    return both.repartition("cell").sortWithinPartitions("cell", "asks").mapInPandas(
        search, "id long, window int, found long, score long")


def best(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores per group with their ``rank``, ties by smaller id."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def scaled(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """``id, label, vector, anchor``: usable rows, with every component as a whole number of ``1 / scale``."""
    whole = F.col("embedding").cast("array<double>")
    finite = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    limit = float(LARGEST)
    rounded = F.transform(whole, lambda x: F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), x * scale))))
    known = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).filter(finite)
    row = F.struct(F.col("label").cast("long").alias("label"), rounded.alias("vector"), is_anchor.alias("anchor"))
    rows = known.select(F.col("vec_id").cast("long").alias("id"), row.alias("v"))
    return rows.groupBy("id").agg(F.min("v").alias("v")).select("id", "v.*")


def positives(known: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """``id, positives``: each anchor's best others of its label, as structs of score and id, best first."""
    parts = known.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / TREE_ROWS).alias("parts"))
    held = known.join(parts, "label").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    asked = anchors.join(parts, "label").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.concat_ws(":", "label", "part").alias("cell")
    every = F.array(F.lit(-(1 << 62))).cast("array<long>"), F.array(F.lit(1 << 62)).cast("array<long>")
    found = search_cells(held.select(cell, "id", F.col("id").alias("tag"), "vector"),
                         asked.select(cell, "id", F.col("id").alias("tag"), "vector", every[0].alias("low"), every[1].alias("high")), k)
    return best(found, ["id"], k).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "score", "found"))).alias("positives"))


def regions(known: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Candidates with their ``region`` and ``part``, and a function that adds to queries the cells their windows reach."""
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows, length = known.agg(F.count(F.lit(1)), F.coalesce(F.max(norm), F.lit(0.0))).first()
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(min(REGIONS, -(-rows // TREE_ROWS))).select("vector").toPandas()["vector"]
    centres = matrix(chosen)
    raised = np.sqrt(np.maximum(length - np.square(centres).sum(axis=1), 0))

    @F.pandas_udf("region int, distance double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        norms = vectors.map(lambda v: float(np.square(v, dtype=np.float64).sum())).to_numpy()
        products = matrix(vectors, centres.shape[1]) @ centres.T + np.sqrt(np.maximum(length - norms, 0))[:, None] * raised
        region = products.argmax(axis=1)
        distance = np.sqrt(np.maximum(2 * length - 2 * products[np.arange(len(region)), region], 0))
        return pd.DataFrame({"region": region.astype(np.int32), "distance": distance})

    held = stored(known.withColumn("r", nearest("vector")).select("id", "label", "vector", "r.*"))
    balls = held.groupBy("region").agg(F.max("distance").alias("reach"), F.count(F.lit(1)).alias("rows")).toPandas()
    at, reach = balls["region"].to_numpy(), balls["reach"].to_numpy() + 1e-6 * (1 + np.sqrt(length))
    parts = dict(zip(at.tolist(), (-(-balls["rows"] // TREE_ROWS)).tolist()))
    cells = [[f"{region}:{part}" for part in range(parts[region])] for region in at.tolist()]

    @F.pandas_udf("array<string>")
    def reached(vectors: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        products = matrix(vectors, centres.shape[1]) @ centres[at].T
        result = []
        for vector, own, bottom, top in zip(vectors, products, low, high):
            least, most = bounds(float(np.square(vector, dtype=np.float64).sum()), length, own, reach)
            inside = ((most[:, None] >= bottom) & (least[:, None] <= top)).any(axis=1)
            result.append([cell for n in np.flatnonzero(inside).tolist() for cell in cells[n]])
        return pd.Series(result)

    split = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]) if parts else F.lit(None).cast("map<int,int>")
    cell = F.concat_ws(":", "region", F.pmod(F.xxhash64("id"), split[F.col("region")]))
    return held.withColumn("cell", cell), lambda asked: asked.withColumn("cell", F.explode(reached("vector", "low", "high")))


def hundredths(number: Column) -> Column:
    """A whole number divided by 100 and rounded down."""
    return F.call_function("div", number - F.pmod(number, F.lit(100)), F.lit(100))


def mine(vectors: DataFrame, is_anchor: Column, n_positives: int, n_negatives: int, percent: tuple[int, int], scale: int) -> DataFrame:
    """Hard negatives for the rows of ``vectors (vec_id, embedding, label)`` that ``is_anchor`` selects.

    The positives of an anchor are its ``n_positives`` best other rows of its label.  For each, the
    ``n_negatives`` best rows of other labels are returned whose score lies within ``percent`` of the
    positive's: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Scores are inner
    products of components in whole units of ``1 / scale``, rounded down; equal ones go by smaller id.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part.  Of rows
    with the same id one counts.  A shorter vector counts as if zeros followed.  Scaled components
    beyond 2 ** 22 count as 2 ** 22.  An empty table gives an empty result.
    """
    known = stored(scaled(vectors, is_anchor, scale))
    anchors = known.filter("anchor")
    windows = anchors.join(positives(known, anchors, n_positives), "id")
    low = F.transform("positives", lambda p: -hundredths(p["score"] * -percent[0]))
    high = F.transform("positives", lambda p: hundredths(p["score"] * percent[1]))
    windows = stored(windows.withColumn("low", low).withColumn("high", high))
    held, sent = regions(known)
    found = search_cells(held.select("cell", "id", F.col("label").alias("tag"), "vector"),
                         sent(windows).select("cell", "id", F.col("label").alias("tag"), "vector", "low", "high"), n_negatives)
    pairs = windows.select("id", F.posexplode("positives").alias("window", "p"))
    return best(found, ["id", "window"], n_negatives).join(pairs, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), F.col("p.found").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score"))
