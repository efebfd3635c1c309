"""Packing documents into training sequences of a fixed number of tokens.

Only how many pieces there are of each length matters for the plan, so the
driver plans over that histogram (one number per possible length, whatever the
corpus size).  First the dominance reduction of Martello and Toth fixes sets
that some best packing surely contains: a piece nothing fits beside, a pair
that fills a sequence exactly, and a piece beside which only one other fits.
What remains is packed best-fit, longest first.  Every piece then finds its
place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.texts import stored, text_blocks

#: How byte-level vocabularies cut text, for text without runs of white space before a word ...
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
#: ... and such a run, whose last character belongs to what follows it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE_RUN = re.compile(f"([{WHITE}]+)(?=[{WHITE}][^{WHITE}])")
TWO_SPACES = re.compile(r"\s\s")


class ByteVocabulary:
    """Ids of a byte-level vocabulary file, as little-endian unsigned 32-bit bytes."""

    def __init__(self, model: bytes):
        import tiktoken

        spec = json.loads(model)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in added}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.added = {text: np.array([i], dtype="<u4").tobytes() for text, i in added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None

    def _plain(self, text: str) -> bytes:
        if TWO_SPACES.search(text):
            parts = map(self.encoding.encode_ordinary, SPACE_RUN.split(text))
            return array("I", chain.from_iterable(parts)).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text; added tokens met in it keep their own ids, as in the ``tokenizers`` library."""
        if self.added_pattern is None or not self.added_pattern.search(text):
            return self._plain(text)
        return b"".join(self.added.get(part) or self._plain(part) for part in self.added_pattern.split(text) if part)


@lru_cache(maxsize=2)
def byte_vocabulary(model: bytes) -> ByteVocabulary:
    return ByteVocabulary(model)


def token_pieces(docs: DataFrame, model: bytes, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, ``end_id`` last, into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids`` (little-endian unsigned
    32-bit ids).  Only documents above the capacity are cut; their first piece
    takes the remainder.  A null or empty text is the end id alone.  Repeated
    rows give repeated pieces.  Other columns are not read.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        vocabulary = byte_vocabulary(model)
        for batch in batches:
            at = 0
            for texts in text_blocks(batch["text"]):
                rows = []
                for doc_id, text in zip(batch["doc_id"].iloc[at:at + len(texts)], texts):
                    ids = vocabulary.encode(text) + end
                    total = len(ids) // 4
                    bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    rows += [(doc_id, piece, start, stop - start, ids[4 * start:4 * stop])
                             for piece, (start, stop) in enumerate(zip(bounds, bounds[1:]))]
                at += len(texts)
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    # Ids travel as text: pandas would turn a column with nulls into floating-point numbers.
    return (docs.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(cut, "doc_id string, piece int, start long, length long, ids binary")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def reduce_by_dominance(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fix sets that an optimal packing may contain; lowers ``counts`` in place.

    ``counts[n]`` is how many pieces have length n; the capacity is the last
    index.  Returns ``(how many sequences, [(length, pieces per sequence)])``.
    """
    capacity = len(counts) - 1
    fixed = []
    for length in range(capacity, 0, -1):
        free = capacity - length
        while counts[length]:
            counts[length] -= 1  # the piece itself is not its own company
            beside = np.flatnonzero(counts[:free + 1])
            counts[length] += 1
            if not len(beside):
                fixed.append((int(counts[length]), [(length, 1)]))
                counts[length] = 0
                break
            other, least = int(beside[-1]), int(beside[0])
            second = least if counts[least] - (least == length) > 1 else int(beside[1]) if len(beside) > 1 else free + 1
            if other != free and least + second <= free:
                break
            if other == length:
                pairs = int(counts[length] // 2)
                fixed.append((pairs, [(length, 2)]))
                counts[length] -= 2 * pairs
            else:
                pairs = int(min(counts[length], counts[other]))
                fixed.append((pairs, [(length, 1), (other, 1)]))
                counts[length] -= pairs
                counts[other] -= pairs
    return fixed


def best_fit(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best-fit packing, longest pieces first, of all pieces in ``counts``.

    Sequences with the same content are handled together: ``free[r]`` lists
    groups ``(how many, content)`` with r tokens left, content being a chain of
    ``(length, pieces per sequence, rest)``.
    """
    capacity = len(counts) - 1
    free: list[list] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        space = length
        while left:
            while space < capacity and not free[space]:
                space += 1
            if space >= capacity:
                groups, space = [(-(-left // (capacity // length)), None)], capacity
            else:
                groups, free[space] = free[space], []
            each = space // length
            for many, content in groups:
                full = min(many, left // each)
                if full:
                    free[space - each * length].append((full, (length, each, content)))
                    left -= full * each
                    many -= full
                if many and left:
                    free[space - left * length].append((1, (length, left, content)))
                    left = 0
                    many -= 1
                if many and content is not None:
                    free[space].append((many, content))
            space += 1
    packed = []
    for many, content in chain.from_iterable(free):
        parts = []
        while content is not None:
            length, each, content = content
            parts.append((length, each))
        packed.append((many, parts[::-1]))
    return packed


def places(groups: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows ``(length, first rank, first sequence, pieces per sequence, offset)``, sorted."""
    rows, used, sequence = [], {}, 0
    for many, parts in groups:
        offset = 0
        for length, each in parts:
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, each, offset))
            used[length] = rank + many * each
            offset += each * length
        sequence += many
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``pieces`` by its ``length``.

    All rows are packed, repeated ones each for itself.  Input columns named
    like the added ones are replaced.  An empty table gives an empty result;
    a length that is null, below 1 or above the capacity is an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = stored(pieces.select(F.struct("*").alias("piece"), "length", F.monotonically_increasing_id().alias("_row")))
    part = F.shiftright("_row", 33)
    counts = stored(pieces.groupBy(part.alias("_part"), F.col("length").alias("_length")).count())
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, many in counts.groupBy("_length").agg(F.sum("count")).filter("_length is not null").collect():
        if not 1 <= length <= capacity:
            raise ValueError(f"piece length {length} is outside 1 to {capacity}")
        histogram[length] = many
    groups = reduce_by_dominance(histogram)
    plan = places(groups + best_fit(histogram))
    keys = plan[:, 0] << 44 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        _, first, sequence, each, offset = plan[np.searchsorted(keys, length << 44 | rank, side="right") - 1].T
        turn = rank - first
        return pd.DataFrame({"sequence_id": sequence + turn // each, "offset": offset + turn % each * length})

    before = counts.withColumn("_before", F.sum("count").over(
        Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = (pieces.withColumn("_part", part).withColumn("_length", F.col("length"))
              .withColumn("_turn", F.row_number().over(Window.partitionBy("_part", "_length").orderBy("_row")) - 1))
    placed = (ranked.join(before, ["_part", "_length"])
              .withColumn("_place", place("length", F.col("_turn") + F.coalesce("_before", F.lit(0)))))
    return placed.select("piece.*", "_place.sequence_id", "_place.offset")
