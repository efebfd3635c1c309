"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint summarises a text's word shingles; near copies differ in few
bits.  To find all pairs within a distance, the fingerprint is split into
``distance + KEPT_BLOCKS`` blocks: a pair within the distance agrees on at
least ``KEPT_BLOCKS`` of them.  Distinct fingerprints are dealt by every choice
of that many blocks, and distances are checked only among those that share
one.  Each shared key yields the links of a spanning forest, never all pairs,
and links join into components by repeated contraction to the smallest member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.texts import SPACES, stored, text_function

SEED = 42
#: Blocks that fingerprints dealt together agree on; more blocks mean smaller groups and more keys.
KEPT_BLOCKS = 3
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority bits over the XXH64 hashes of a text's word shingles, as a signed 64-bit number.

    Words are separated by ASCII white space and compared without the case of
    A-Z.  A text shorter than a shingle is one shingle; without words it is 0.
    """
    import xxhash

    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = np.array([digest(joined, SEED)], dtype="<u8")
    else:
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
        starts = np.concatenate(([0], ends[:-1]))[:len(words) - shingle_words + 1].tolist()
        stops = (ends[shingle_words - 1:] - 1).tolist()
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), dtype="<u8", count=len(starts))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        block = hashes[at:at + 65_536]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Struct with the ``fingerprint`` of a text column; null counts as empty."""
    return text_function(lambda: lambda texts: [(fingerprint(t, shingle_words),) for t in texts], "fingerprint long")(text)


def block_masks(max_distance: int) -> list[int]:
    """Bit masks of every choice of ``KEPT_BLOCKS`` blocks, signed."""
    blocks = max_distance + KEPT_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = (sum(chosen) for chosen in combinations(parts, KEPT_BLOCKS))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def forest(members: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect, among distinct fingerprints, what chains of close pairs connect.

    Searches breadth-first; a member once reached is not compared again.
    """
    waiting = members
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            own = frontier.pop()
            near = np.bitwise_count(waiting ^ own) <= max_distance
            if near.any():
                found, waiting = waiting[near], waiting[~near]
                yield np.full(len(found), own), found
                frontier.extend(found)


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``prints.fingerprint``.

    Chains of links connect exactly the fingerprints that chains of pairs at
    most ``max_distance`` bits apart connect.
    """
    masks = block_masks(max_distance)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive ordered by key; the last key of a batch may go on in the next."""
        table = np.array(masks, dtype=np.int64).view(np.uint64)
        rest_choice = np.empty(0, dtype=np.int64)
        rest = np.empty(0, dtype=np.uint64)

        def links(choice: np.ndarray, own: np.ndarray) -> pd.DataFrame:
            key = own & table[choice]
            new = np.flatnonzero((key[1:] != key[:-1]) | (choice[1:] != choice[:-1])) + 1
            starts = np.concatenate(([0], new))
            sizes = np.diff(np.append(starts, len(own)))
            first = starts[sizes == 2]
            first = first[np.bitwise_count(own[first] ^ own[first + 1]) <= max_distance]
            found = [(own[first], own[first + 1])]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                found.extend(forest(own[start:start + size], max_distance))
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

        pending: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            choice = batch["choice"].to_numpy(dtype=np.int64)
            own = batch["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
            if not len(own):
                continue
            last_key = own[-1] & table[choice[-1]]
            same = (choice == choice[-1]) & ((own & table[choice]) == last_key)
            pending.append((choice, own))
            if same.all():
                continue  # one key fills the whole batch
            cut = len(own) - int(same.sum())
            pending[-1] = (choice[:cut], own[:cut])
            yield links(np.concatenate([rest_choice, *(c for c, _ in pending)]),
                        np.concatenate([rest, *(o for _, o in pending)]))
            pending, rest_choice, rest = [], choice[cut:], own[cut:]
        choice = np.concatenate([rest_choice, *(c for c, _ in pending)])
        if len(choice):
            yield links(choice, np.concatenate([rest, *(o for _, o in pending)]))

    mask = F.element_at(F.array(*map(F.lit, masks)), F.col("choice") + 1)
    key = F.col("fingerprint").bitwiseAND(mask)
    dealt = (prints.select("fingerprint").distinct()
             .withColumn("choice", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))))
             .repartition("choice", key).sortWithinPartitions("choice", key))
    return dealt.mapInPandas(link, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of undirected ``links (a, b)``; the root is the smallest node.

    Alternates the large-star and small-star contractions until nothing
    changes; the links then form one star per component.
    """
    links = stored(links.filter("a <> b").distinct())
    known = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .distinct())
        down = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(down, "a").select("root", F.explode(F.array("a", "b")).alias("a"))
                 .filter("a <> root").select("a", F.col("root").alias("b")).distinct())
        links = stored(small)
        state = links.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if state == known:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        known = state


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id, text_hash, fingerprint, root, component_id``.

    Documents whose fingerprints are at most ``max_distance`` bits apart are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null and empty texts share the fingerprint zero and are linked like any
    other.  Repeated rows stay, a null ``doc_id`` never names a component
    that has another, and an empty table gives an empty result.  Other columns
    are not read.  ``text_hash`` tells apart rows that share a ``doc_id``, and
    ``root`` is the component's smallest fingerprint.
    """
    prints = stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                                fingerprints(F.col("text"), shingle_words)["fingerprint"].alias("fingerprint")))
    smallest = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    roots = components(close_links(smallest, max_distance)).select(F.col("node").alias("fingerprint"), "root")
    rooted = (smallest.join(roots, "fingerprint", "left")
              .select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = rooted.join(named, "root").select("fingerprint", "root", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that of the smallest ``doc_id``.

    All columns are kept as they are.  Null ids come last; of rows equal in
    ``doc_id`` and text, one stays.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = (groups.groupBy("root").agg(F.min(order).alias("first"))
            .select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_hash").alias("_kept_hash")))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("_hash"), F.col("doc_id").cast("long").alias("_id"))
    return (keyed.join(kept, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash")),
                       "left_semi")
            .dropDuplicates(["_id", "_hash"]).select("row.*"))
