"""Exact, linearly interpolated quantiles that scale to very large groups.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one buffer, so a group holding a third of a 100 TB table would have to fit in
one task.  This operator instead works in three passes over a long table of
``(key..., v)`` rows:

1. One aggregate per group: ``n``, ``min``, ``max`` and a ``percentile_approx``
   sketch (mergeable, partially aggregated before the shuffle) evaluated at a
   few probabilities just below and above each wanted rank.
2. Exact counts of the values below / equal to those candidate brackets; the
   tightest bracket that provably contains ranks ``k`` and ``k + 1`` is kept
   (``min`` and ``max`` always qualify, so small groups simply fall back to
   their whole range).
3. Only the values strictly inside the bracket are sorted within their group
   (about ``4 n / accuracy`` rows), and the wanted ranks are read off.  Where a bracket
   holds more than ``sorted_rows``, all tasks share the sort, each with a range of the values.

Ties are counted, never collected, so a column that is 80 % zeros costs nothing
extra.  The interpolation follows NumPy's ``linear`` method bit for bit:
``h = (n - 1) p``, ``t = h - floor(h)``, and for ``t >= 0.5`` the value is
computed from the upper neighbour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.running import rank_within
from tablescope.session import cut_lineage

DEFAULT_ACCURACY = 10000
#: Values of one bracket that a single task sorts, at most.
SORTED_ROWS = 1_000_000
_WIDE_MARGIN = 0.01


def _lerp(a: Column, b: Column, t: Column) -> Column:
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def _candidate_probs(p: float, accuracy: int) -> tuple[list[float], list[float]]:
    tight = 2.0 / accuracy
    lows = [max(0.0, p - tight), max(0.0, p - _WIDE_MARGIN)]
    highs = [min(1.0, p + tight), min(1.0, p + _WIDE_MARGIN)]
    return lows, highs


def exact_quantiles(
    data: DataFrame,
    keys: Sequence[str],
    value: str = "v",
    probs: Sequence[float] = (0.25, 0.75),
    accuracy: int = DEFAULT_ACCURACY,
    broadcast_stats: bool = False,
    sorted_rows: int = SORTED_ROWS,
) -> DataFrame:
    """Per group of ``keys``: ``n``, ``mn``, ``mx`` and ``q{i}`` for each ``probs[i]``.

    Null values are ignored; infinities take part like any other value.
    ``broadcast_stats`` may be set when the number of groups is known to be
    small (for example one group per column of a table); otherwise the join
    back to the data is left to the planner and adaptive execution.
    """
    keys = list(keys)
    v = F.col("v")
    rows = data.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("v")).where(
        v.isNotNull()
    )

    # Pass 1: sketch.
    approx_probs: list[float] = []
    slots = []
    for p in probs:
        lows, highs = _candidate_probs(p, accuracy)
        lo_idx = [len(approx_probs) + i for i in range(len(lows))]
        approx_probs.extend(lows)
        hi_idx = [len(approx_probs) + i for i in range(len(highs))]
        approx_probs.extend(highs)
        slots.append((lo_idx, hi_idx))
    stats = rows.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.min(v).alias("mn"),
        F.max(v).alias("mx"),
        F.percentile_approx(v, approx_probs, accuracy).alias("approx"),
    )

    def _join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(F.broadcast(right) if broadcast_stats else right, keys)

    # Pass 2: exact counts around every candidate bracket.
    cand_cols = []
    count_exprs = []
    for i, (lo_idx, hi_idx) in enumerate(slots):
        lo_cands = [F.col("approx")[j] for j in lo_idx] + [F.col("mn")]
        hi_cands = [F.col("approx")[j] for j in hi_idx] + [F.col("mx")]
        for c, cand in enumerate(lo_cands):
            cand_cols.append(cand.alias(f"lo{i}_{c}"))
            count_exprs += [
                F.count_if(v < F.col(f"lo{i}_{c}")).alias(f"lo{i}_{c}_lt"),
                F.count_if(v == F.col(f"lo{i}_{c}")).alias(f"lo{i}_{c}_eq"),
            ]
        for c, cand in enumerate(hi_cands):
            cand_cols.append(cand.alias(f"hi{i}_{c}"))
            count_exprs += [
                F.count_if(v < F.col(f"hi{i}_{c}")).alias(f"hi{i}_{c}_lt"),
                F.count_if(v <= F.col(f"hi{i}_{c}")).alias(f"hi{i}_{c}_le"),
            ]
    cands = stats.select(*keys, "n", *cand_cols)
    cand_names = [c for c in cands.columns if c not in keys]
    counted = _join(rows, cands).groupBy(*keys, *cand_names).agg(*count_exprs)

    # Choose the tightest valid bracket per probability.
    chosen = [F.col(k) for k in keys] + [F.col("n"), F.col("lo0_2").alias("mn"), F.col("hi0_2").alias("mx")]
    for i, p in enumerate(probs):
        h = (F.col("n") - 1).cast("double") * F.lit(float(p))
        k = F.floor(h).cast("long")
        k1 = F.least(k + 1, F.col("n") - 1)
        n_lo = len(slots[i][0]) + 1
        n_hi = len(slots[i][1]) + 1
        lo_pick = None
        for c in range(n_lo):
            cond = F.col(f"lo{i}_{c}_lt") <= k
            val = F.struct(F.col(f"lo{i}_{c}").alias("lo"), F.col(f"lo{i}_{c}_lt").alias("lt"),
                           F.col(f"lo{i}_{c}_eq").alias("eq"))
            lo_pick = F.when(cond, val) if lo_pick is None else lo_pick.when(cond, val)
        hi_pick = None
        for c in range(n_hi):
            cond = F.col(f"hi{i}_{c}_le") >= k1 + 1
            val = F.struct(F.col(f"hi{i}_{c}").alias("hi"), F.col(f"hi{i}_{c}_lt").alias("lt"))
            hi_pick = F.when(cond, val) if hi_pick is None else hi_pick.when(cond, val)
        chosen += [
            k.alias(f"k{i}"), k1.alias(f"k1_{i}"), (h - F.floor(h)).alias(f"t{i}"),
            lo_pick.alias(f"lo{i}"), hi_pick.alias(f"hi{i}"),
        ]
    # The brackets serve both the sort and the result: store the small table once.
    brackets = cut_lineage(counted.select(*chosen))
    widest = brackets.agg(*(F.max(F.col(f"hi{i}.lt") - F.col(f"lo{i}.lt") - F.col(f"lo{i}.eq")) for i in range(len(probs)))).first()

    # Pass 3: sort only the values strictly inside each bracket.
    inside = F.filter(
        F.array(*[
            F.struct(F.lit(i).alias("pi"),
                     (F.col(f"k{i}") - F.col(f"lo{i}.lt") - F.col(f"lo{i}.eq")).alias("ja"),
                     (F.col(f"k1_{i}") - F.col(f"lo{i}.lt") - F.col(f"lo{i}.eq")).alias("jb"),
                     F.col(f"lo{i}.lo").alias("lo"), F.col(f"hi{i}.hi").alias("hi"))
            for i in range(len(probs))
        ]),
        lambda s: (v > s["lo"]) & (v < s["hi"]),
    )
    slim = brackets.select(
        *keys,
        *[c for i in range(len(probs)) for c in (
            F.col(f"k{i}"), F.col(f"k1_{i}"), F.col(f"lo{i}"), F.col(f"hi{i}"))],
    )
    mids = (
        _join(rows, slim)
        .select(*keys, "v", F.explode(inside).alias("b"))
        .select(*keys, "v", "b.pi", "b.ja", "b.jb")
    )
    if max((n for n in widest if n is not None), default=0) > sorted_rows:
        unique = mids.withColumn("at", F.struct("v", F.monotonically_increasing_id().alias("tie")))
        ranked = rank_within(unique, [*keys, "pi"], "at", "rank")
    else:
        ranked = mids.withColumn("rank", F.row_number().over(Window.partitionBy(*keys, "pi").orderBy("v")))
    picked = (
        ranked.withColumn("j", F.col("rank") - 1)
        .where((F.col("j") == F.col("ja")) | (F.col("j") == F.col("jb")))
        .groupBy(*keys)
        .agg(*[
            expr
            for i in range(len(probs))
            for expr in (
                F.max(F.when((F.col("pi") == i) & (F.col("j") == F.col("ja")), v)).alias(f"ma{i}"),
                F.max(F.when((F.col("pi") == i) & (F.col("j") == F.col("jb")), v)).alias(f"mb{i}"),
            )
        ])
    )

    def _value_at(rank: Column, i: int, mid: Column) -> Column:
        lo = F.col(f"lo{i}")
        hi = F.col(f"hi{i}")
        return (F.when(rank < lo["lt"] + lo["eq"], lo["lo"])
                .when(rank >= hi["lt"], hi["hi"])
                .otherwise(mid))

    out = brackets.join(picked, keys, "left")
    result = [F.col(k) for k in keys] + [F.col("n"), F.col("mn"), F.col("mx")]
    for i in range(len(probs)):
        a = _value_at(F.col(f"k{i}"), i, F.col(f"ma{i}"))
        b = _value_at(F.col(f"k1_{i}"), i, F.col(f"mb{i}"))
        result.append(_lerp(a, b, F.col(f"t{i}")).alias(f"q{i}"))
    return out.select(*result)
