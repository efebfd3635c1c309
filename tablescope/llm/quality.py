"""Quality rules over whole documents: fixed text rules and tokeniser fertility.

Text that a tokeniser's public vocabulary was made for splits into long tokens;
symbol noise, shouting or a foreign encoding splits into many short ones or
into single bytes, and repeated text uses few different tokens.  Three measures over a document's words -
characters per token, share of byte-fallback tokens, and entropy of the token
distribution - are held against bands for the document's language and length,
which are quantiles of clean text from the corpus itself.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.texts import CACHE_WORDS, SPACES, stored, text_function

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "chars_per_token double, byte_share double, entropy double, script string")

#: Scripts (ISO 15924) by the first UTF-8 bytes of their letters; ``Zyyy`` is any other.
LETTERS = {
    "Latn": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "Grek": [0xCE, 0xCF],
    "Cyrl": range(0xD0, 0xD5),
    "Hebr": [0xD7],
    "Arab": range(0xD8, 0xDC),
    "Hani": range(0xE3, 0xEA),
    "Hang": range(0xEA, 0xEE),
    "Zyyy": [0xD5, 0xD6, *range(0xDC, 0xE2), *range(0xF0, 0xF5)],
}
SCRIPTS = tuple(LETTERS)
SCRIPT_OF_BYTE = np.array([[byte in own for own in LETTERS.values()] for byte in range(256)], dtype=np.int64)

#: The fewest clean documents that give a band: with less, the lowest 0.5 % would be no whole document.
BAND_DOCS = 200
#: Quantiles are taken over values in steps of one part in this many, which bounds the memory they need.
STEPS = 1_000
#: Quantiles of clean text that bound characters per token (least and most),
#: the share of byte-fallback tokens (most) and entropy (least).
TAILS = (0.001, 0.999, 0.999, 0.005)

#: Where too little clean text is known, per language or script: least and most characters per token, largest share of
#: byte-fallback tokens, and least share of the entropy that as many different
#: tokens could have.  The last row holds for every other script: the vocabulary has few words of those.
BANDS = {
    "en": (1.5, 8.0, 0.05, 0.72),
    "de": (1.5, 8.0, 0.05, 0.72),
    "fr": (1.5, 8.0, 0.05, 0.72),
    "es": (1.5, 8.0, 0.05, 0.72),
    "Latn": (1.5, 8.0, 0.05, 0.72),
    "Cyrl": (1.5, 8.0, 0.05, 0.72),
    None: (0.5, 10.0, 0.60, 0.60),
}


class Measurer:
    """Measures texts; keeps the tokens of words it has met."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.vocabulary = SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.vocabulary.is_byte(i) for i in range(self.vocabulary.vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[bytes, int] = {}
        self.tokens = np.empty(0, dtype=np.int32)  # of all words met, one word after another
        self.starts = np.zeros(1, dtype=np.int64)

    def _learn(self, words: set[bytes]) -> None:
        new = list(words.difference(self.codes))
        ids = self.vocabulary.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
        self.tokens = np.concatenate((self.tokens, np.fromiter(chain.from_iterable(ids), dtype=np.int32)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))

    def measure(self, texts: list[str]) -> list[tuple]:
        contents = [text.encode("utf-8", "surrogatepass") for text in texts]
        words = [content.split() for content in contents]
        if len(self.codes) > CACHE_WORDS:
            self._forget()
        self._learn(set().union(*words))
        return [self._row(*x) for x in zip(texts, contents, words)]

    def _row(self, text: str, content: bytes, words: list[bytes]) -> tuple:
        word_chars = len(text) - (len(content) - len(content.translate(None, SPACES)))
        symbols = len(content) - len(content.translate(None, SYMBOLS))
        if not words:
            return 0, 0, symbols, 0, 0, None, None, None, None
        lines = [line for line in content.split(b"\n") if line.strip()]
        codes = np.fromiter(map(self.codes.__getitem__, words), dtype=np.int64, count=len(words))
        starts, sizes = self.starts[codes], self.starts[codes + 1] - self.starts[codes]
        ends = np.cumsum(sizes)
        ids = np.sort(self.tokens[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])])
        share = np.diff(np.concatenate(([0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]))) / len(ids)
        return (len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated_words(codes),
                word_chars / len(ids), float(self.is_byte[ids].mean()), float(-(share * np.log2(share)).sum()), script_of(content))


def script_of(content: bytes) -> str:
    """The script that most letters of a UTF-8 text belong to; text without letters counts as the first."""
    letters = np.bincount(np.frombuffer(content, dtype=np.uint8), minlength=256) @ SCRIPT_OF_BYTE
    return SCRIPTS[int(letters.argmax())]


def repeated_words(codes: np.ndarray) -> int:
    """Words inside a window of ``WINDOW`` words that the text holds twice or more."""
    if len(codes) <= WINDOW:
        return 0
    words = codes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    keys = np.zeros(len(words) - WINDOW + 1, dtype=np.uint64)
    for n in range(WINDOW):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + (words[n:n + len(keys)] ^ (keys >> np.uint64(29)))
    order = np.argsort(keys)
    equal = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    if not len(equal):
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.unique(np.concatenate((order[equal], order[equal + 1])))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


@lru_cache(maxsize=2)
def measurer(model: bytes) -> Measurer:
    return Measurer(model)


def measures(text: Column, model: bytes) -> Column:
    """Struct of all measures of a text column; null counts as empty."""
    return text_function(lambda: measurer(model).measure, MEASURES)(text)


def base_failed(m: Column) -> Column:
    """Too few words, or over a fifth of them in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def n_tokens(m: Column) -> Column:
    return m["word_chars"] / m["chars_per_token"]


def length_class(m: Column) -> Column:
    """Doublings of the token count; entropy grows with length, so bands hold for texts of like length."""
    return F.least(F.floor(F.log2(n_tokens(m))), F.lit(11)).cast("string")


def learn_bands(measured: DataFrame, labels: DataFrame | None = None) -> dict[str, tuple[float, ...]]:
    """Bands per language or script and length class: quantiles of clean text, keyed ``name:class``.

    ``measured (doc_id, lang, m)`` holds the measures of all documents.  Clean are those that pass
    the text rules and that ``labels (doc_id, quality)`` gives quality 1; without labels, all that pass.
    """
    m = F.col("m")
    clean = measured.filter(~base_failed(m))
    if labels is not None:
        clean = clean.join(labels.filter("quality = 1").select("doc_id"), "doc_id", "left_semi")
    # Bounds are rounded away from the clean text.
    least, most = (lambda x: F.floor(x * STEPS) / STEPS), (lambda x: F.ceil(x * STEPS) / STEPS)
    bounds = [F.percentile(step(m[name]), F.lit(tail)) for name, step, tail in
              zip(("chars_per_token", "chars_per_token", "byte_share", "entropy"), (least, most, most, least), TAILS)]
    rows = (clean.select("m", F.explode(F.array("lang", "m.script")).alias("name")).filter("name is not null")
            .groupBy(F.concat_ws(":", "name", length_class(m)).alias("group"))
            .agg(F.count("*").alias("n"), F.array(*bounds).alias("band")).filter(F.col("n") >= BAND_DOCS).collect())
    return {row["group"]: tuple(row["band"]) for row in rows}


def outside_bands(m: Column, lang: Column, learned: dict[str, tuple[float, ...]]) -> Column:
    """Whether tokeniser fertility is outside the bands of the language, or of the script where the language has none."""
    def look_up(bands: dict, key: Column, n: int) -> Column:
        pairs = [F.lit(x) for name, own in bands.items() if name for x in (name, own[n])]
        return F.try_element_at(F.create_map(*pairs), key) if pairs else F.lit(None).cast("double")

    def band(n: int) -> Column:
        known = F.coalesce(look_up(BANDS, lang, n), look_up(BANDS, m["script"], n), F.lit(BANDS[None][n]))
        if n == 3:
            known = known * F.log2(F.least(n_tokens(m), F.lit(256.0)))  # bits that a text of this length could have, up to a page
        own = F.coalesce(*(look_up(learned, F.concat_ws(":", name, length_class(m)), n) for name in (lang, m["script"])))
        # A few signs outside the vocabulary, such as emoji, are no fault even where clean text has none.
        return F.coalesce(F.greatest(own, F.lit(BANDS["en"][2])) if n == 2 else own, known)

    return F.coalesce((m["chars_per_token"] < band(0)) | (m["chars_per_token"] > band(1))
                      | (m["byte_share"] > band(2)) | (m["entropy"] < band(3)), F.lit(False))


def judge(docs: DataFrame, model: bytes, labels: DataFrame | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the measures, ``base_failed`` and ``kept``.

    Bands come from ``learn_bands``.  Null and empty texts have no words and fail; a null or unknown language
    is held against the bands of the text's script.  Repeated rows are judged each, an empty
    table gives an empty result, and other columns are not read.
    """
    measured = stored(docs.select("doc_id", "lang", measures(F.col("text"), model).alias("m")))
    learned = learn_bands(measured, labels)
    failed = base_failed(F.col("m"))
    return measured.select("doc_id", "m.*", failed.alias("base_failed"),
                           (~failed & ~outside_bands(F.col("m"), F.col("lang"), learned)).alias("kept"))


def keep_good(docs: DataFrame, model: bytes, labels: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns as they are."""
    judged = stored(docs.select(F.struct("*").alias("row"), measures(F.col("text"), model).alias("m")))
    learned = learn_bands(judged.select("row.doc_id", "row.lang", "m"), labels)
    return judged.filter(~base_failed(F.col("m")) & ~outside_bands(F.col("m"), F.col("row.lang"), learned)).select("row.*")
