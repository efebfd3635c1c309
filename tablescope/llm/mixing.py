"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent between 1
(as they are) and 0 (all sources alike).  The exponent is found by repeated
section so that the weights reach a wanted entropy or the rarest source is
repeated no more than allowed.  Documents are then laid out in epochs: every
source is cut into blocks, each epoch permutes them anew, and the blocks are
taken until the source's token budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.texts import stored

#: Blocks per source; the budget is met exactly up to the documents of one block.
BLOCKS = 64
SECTIONS = 16


def words(text: Column) -> Column:
    """Token estimate that needs no vocabulary: spaces and line breaks, plus one; empty texts have none."""
    gaps = F.length(text) - F.length(F.translate(text, " \n\t", ""))
    return F.when(F.coalesce(F.length(text), F.lit(0)) > 0, gaps + 1).otherwise(F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, max_repeats: float, target_entropy: float | None) -> float:
    """Exponent for sources with ``shares.share`` above zero.

    It is the highest that gives ``target_entropy`` (as a part of the even
    mix's), but never so low that one source is repeated over ``max_repeats``
    times as often as another.  Without a target, it is the lowest allowed.
    """
    log = F.ln("share")

    def section(wanted) -> float:
        """Upper end of the last interval of [0, 1] at whose upper end ``wanted`` first holds."""
        low, high = 0.0, 1.0
        for _ in range(5):
            grid = [low + (high - low) * n / SECTIONS for n in range(1, SECTIONS)]
            holds = shares.agg(*(wanted(t).alias(f"t{n}") for n, t in enumerate(grid))).first()
            first = next((n for n, yes in enumerate(holds) if yes), len(grid))
            low, high = ([low, *grid][first], [*grid, high][first])
        return high

    repeats = section(lambda t: F.exp((1 - t) * (F.max(log) - F.min(log))) <= max_repeats)
    if target_entropy is None:
        return repeats

    def too_uneven(t: float) -> Column:
        total = F.sum(F.exp(t * log))
        entropy = F.ln(total) - F.sum(t * log * F.exp(t * log)) / total
        return entropy < target_entropy * F.ln(F.count("*"))

    return max(repeats, section(too_uneven))


def mix(docs: DataFrame, max_repeats: float, target_entropy: float | None = None,
        token_budget: int | None = None, tokens: Column | None = None, seed: int = 11) -> DataFrame:
    """``docs`` in the mixed proportions, with ``mix_epoch`` and ``mix_position`` added.

    Sorted by ``mix_position`` (0 to 1), every stretch of the result holds the sources
    in their weights.  By default the budget is the least that uses every document at
    least once, so none is lost and rarer sources repeat; with ``token_budget`` the
    sources are cut or repeated to meet it.

    A null source is a source of its own.  Documents without tokens take part
    in each full epoch.  Repeated rows are mixed each, columns named like the
    added ones are replaced, and an empty table gives an empty result.
    """
    docs = docs.drop("mix_epoch", "mix_position")
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    size = words(F.col("text")) if tokens is None else tokens
    blocks = stored(docs.groupBy(F.col("source").alias("_source"), block.alias("_block")).agg(F.sum(size).alias("_size")))
    totals = blocks.groupBy("_source").agg(F.sum("_size").alias("_total"))
    counted = totals.filter("_total > 0").agg(F.sum("_total"), F.max("_total")).first()
    if counted[0]:
        exponent = find_exponent(totals.filter("_total > 0").select((F.col("_total") / counted[0]).alias("share")),
                                 max_repeats, target_entropy)
        epochs = F.pow(F.col("_total") / counted[1], F.lit(exponent - 1.0))
        if token_budget is not None:
            mixed = totals.filter("_total > 0").agg(F.sum(epochs * F.col("_total"))).first()[0]
            epochs = epochs * (token_budget / mixed)
        epochs = F.when(F.col("_total") > 0, epochs).otherwise(1.0)
    else:
        epochs = F.lit(1.0)
    planned = totals.withColumn("_epochs", F.round(epochs, 9))
    same = blocks["_source"].eqNullSafe(planned["_source"])
    spread = (blocks.join(planned, same).select(blocks["*"], "_total", "_epochs")
              .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("_epochs") - 1, F.lit(0)).cast("int")))))
    turn = Window.partitionBy("_source", "mix_epoch").orderBy(F.xxhash64("_block", "mix_epoch", F.lit(seed)), "_block")
    before = F.coalesce(F.sum("_size").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.least(F.col("_epochs") - F.col("mix_epoch"), F.lit(1.0))
    schedule = stored(
        spread.withColumn("_before", before)
        .withColumn("_take", F.when(wanted >= 1.0, 1.0).when(F.col("_size") > 0, (wanted * F.col("_total") - F.col("_before"))
                                                               / F.col("_size")).otherwise(0.0))
        .filter("_take > 0")
        .select("_source", "_block", "mix_epoch", "_take",
                ((F.col("mix_epoch") + F.col("_before") / F.greatest("_total", F.lit(1))) / F.col("_epochs")).alias("_start"),
                (F.col("_size") / F.greatest("_total", F.lit(1)) / F.col("_epochs")).alias("_span")))
    place = F.pmod(F.xxhash64("doc_id", "mix_epoch", F.lit(seed + 1)), F.lit(1 << 30)) / float(1 << 30)
    return (docs.select(F.struct("*").alias("row"), "doc_id", "source", block.alias("_own"))
            .join(schedule, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_own") == F.col("_block")))
            .withColumn("_place", place).filter("_place < _take")
            .select("row.*", "mix_epoch", F.least(F.col("_start") + F.col("_place") * F.col("_span"), F.lit(1.0)).alias("mix_position")))
