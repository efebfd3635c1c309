"""Token counts of texts under a byte-fallback piece vocabulary.

Texts are cut into pre-tokens (a run of spaces with the characters after it).
The distinct pre-tokens of a batch are held as one ragged array of symbols;
each step merges, in every sequence at once, its best-scored pair, wherever it
occurs from left to right until a merge makes room for a better one.  What survives is counted, and a text's count is the sum
over its pre-tokens.  Characters outside the vocabulary count one token per
UTF-8 byte.  The counts equal those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.texts import CACHE_WORDS, text_function

SPACE = "\u2581"
PRE_TOKEN = re.compile(f"{SPACE}+[^{SPACE}]*")
NO_PAIR = np.iinfo(np.int64).max


class PieceMerger:
    """Merge tables of one vocabulary file and the array merge over them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        ordinary = [i for i in range(vocabulary.vocab_size())
                    if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
        ids = {vocabulary.id_to_piece(i): i for i in ordinary}
        self.size = vocabulary.vocab_size()
        scores = -np.array([vocabulary.get_score(i) for i in range(self.size)])
        order = np.unique(scores, return_inverse=True)[1]
        pairs = {}
        for piece, whole in ids.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = whole
        self.pair_keys = np.array(sorted(pairs) or [-1], dtype=np.int64)
        self.pair_result = np.array([pairs.get(k, 0) for k in self.pair_keys.tolist()], dtype=np.int64)
        self.pair_order = order[self.pair_result].astype(np.int64)
        singles = sorted((ord(piece), i) for piece, i in ids.items() if len(piece) == 1)
        self.chars = np.array([c for c, _ in singles] or [0], dtype=np.int64)
        self.char_ids = np.array([i for _, i in singles] or [-1], dtype=np.int64)
        joined = {ord(a) << 21 | ord(b) for piece in ids for a, b in zip(piece, piece[1:])}
        self.joined = np.array(sorted(joined) or [-1], dtype=np.int64)

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, known = self._find(self.pair_keys, np.where((left < 0) | (right < 0), -2, left * self.size + right))
        return np.where(known, self.pair_order[at], -1), self.pair_result[at]

    def _together(self, symbols, last, order, result, starts, best) -> np.ndarray:
        """Places of the best pair of each sequence that merging one by one, from the left, would merge next."""
        at = np.flatnonzero(order == best)
        if len(at) < 2:
            return at
        # Of pairs that overlap, as in a run of one letter, every second one is merged.
        number = np.arange(len(at))
        fresh = np.append(True, np.diff(at) != 1)
        at = at[(number - np.maximum.accumulate(np.where(fresh, number, 0))) % 2 == 0]
        sequence = np.searchsorted(starts, at, side="right")
        first = np.append(True, np.diff(sequence) != 0)
        if first.all():
            return at
        # A merge after which a neighbour pair ranks as well or better is the last of its sequence in this step.
        whole = result[at]
        left = np.where(starts[sequence - 1] == at, -1, symbols[at - 1])
        beside = np.append(False, np.diff(at) == 2) & ~first
        left[beside] = whole[np.flatnonzero(beside) - 1]
        right = np.where(last[at + 1], -1, symbols[np.minimum(at + 2, len(symbols) - 1)])
        better = np.zeros(len(at), dtype=bool)
        for pair in (self._pairs(left, whole)[0], self._pairs(whole, right)[0]):
            better |= (pair >= 0) & (pair <= best[at])
        before = np.cumsum(better) - better
        return at[before == before[first][np.cumsum(first) - 1]]

    def counts(self, pre_tokens: list[str]) -> np.ndarray:
        """Number of tokens of each non-empty pre-token."""
        lengths = np.fromiter(map(len, pre_tokens), dtype=np.int64, count=len(pre_tokens))
        chars = np.frombuffer("".join(pre_tokens).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(pre_tokens)), lengths)
        at, known = self._find(self.chars, chars)
        symbols = np.where(known, self.char_ids[at], -1)
        # A character without a piece becomes one token per UTF-8 byte.
        tokens = 1 + (~known) * ((chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF))
        total = np.bincount(owner, weights=tokens, minlength=len(pre_tokens)).astype(np.int64)
        # No piece spans two characters that no piece joins: sequences end there.
        last = np.ones(len(chars), dtype=bool)
        last[:-1] = (owner[1:] != owner[:-1]) | ~self._find(self.joined, chars[:-1] << 21 | chars[1:])[1]
        order = np.full(len(chars), -1, dtype=np.int64)
        result = np.zeros(len(chars), dtype=np.int64)
        inner = np.flatnonzero(~last)
        order[inner], result[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.concatenate(([0], np.flatnonzero(last)[:-1] + 1))
            value = np.where(order < 0, NO_PAIR, order << 32 | np.arange(len(order)))
            best = np.minimum.reduceat(value, starts)
            going = best != NO_PAIR
            if not going.any():
                break
            lengths = np.diff(np.append(starts, len(symbols)))
            chosen = self._together(symbols, last, order, result, starts, np.repeat(best >> 32, lengths))
            total -= np.bincount(owner[chosen], minlength=len(total))
            symbols[chosen] = result[chosen]
            last[chosen] = last[chosen + 1]
            keep = np.repeat(going, lengths)
            keep[chosen + 1] = False
            moved = np.cumsum(keep)[chosen] - 1
            symbols, last, owner, order, result = (x[keep] for x in (symbols, last, owner, order, result))
            changed = np.concatenate((moved, moved[moved > 0] - 1))
            order[changed] = -1
            changed = changed[~last[changed]]
            order[changed], result[changed] = self._pairs(symbols[changed], symbols[changed + 1])
        return total


@lru_cache(maxsize=4)
def piece_merger(model: bytes) -> PieceMerger:
    return PieceMerger(model)


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens without their first space mark."""
    if not text:
        return []
    if SPACE in text:
        text = text.replace(SPACE, " ")
    if text[0] != " " and text[-1] != " " and "  " not in text:
        return text.split(" ")
    return [part[1:] for part in PRE_TOKEN.findall(SPACE + text.replace(" ", SPACE))]


def token_counter(model: bytes):
    """Function from a list of texts to ``(n_bytes, n_tokens)`` rows."""
    merger = piece_merger(model)
    cache: dict[str, int] = {}

    def count(texts: list[str]) -> list[tuple[int, int]]:
        parts = [pre_tokens(text) for text in texts]
        if len(cache) > CACHE_WORDS:
            cache.clear()
        new = list(set(chain.from_iterable(parts)).difference(cache))
        if new:
            cache.update(zip(new, merger.counts([SPACE + part for part in new]).tolist()))
        return [(len(text.encode("utf-8", "surrogatepass")), sum(map(cache.__getitem__, own)))
                for text, own in zip(texts, parts)]

    return count


def token_counts(text: Column, model: bytes) -> Column:
    """Struct ``(n_bytes, n_tokens)`` of a text column; null counts as empty."""
    return text_function(lambda: token_counter(model), "n_bytes long, n_tokens long")(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    Null and empty texts have zero tokens, repeated rows are counted each,
    an empty table gives an empty result, and other columns are not read.
    """
    counted = docs.select("doc_id", token_counts(F.col("text"), model).alias("size"))
    return counted.select("doc_id", "size.n_bytes", "size.n_tokens",
                          (F.col("size.n_tokens") > limit).alias("over_limit"))
