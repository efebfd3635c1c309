"""Secret scanning with formats learned from labelled credentials.

Three plain rules find credentials in fixed surroundings.  Their finds, and
made-up examples of publicly documented key formats, are the labelled sample, from which
a probabilistic automaton is inferred per kind (the ALERGIA method): a prefix tree of the
sample, whose states merge where their continuations differ by no more than
chance.  Every other long token of the corpus is then scored by how much
likelier the automata make it than the corpus's ordinary words do; tokens above
a threshold are reported as ``format`` spans.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.texts import CACHE_WORDS, stored, text_function

#: Kinds of the plain rules, in the order that ties are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Tokens that the automata score.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}(?![A-Za-z0-9+/_=-])")

#: Publicly documented key formats: a fixed beginning, the characters after it, and their least and greatest number.
PUBLISHED = {
    "access": ("AKIA", ascii_uppercase + "234567", 16, 16),
    "hex": ("", "0123456789abcdef", 16, 64),
    "upper hex": ("", "0123456789ABCDEF", 16, 64),
    "base32": ("", ascii_uppercase + "234567", 16, 52),
    "base64": ("", ascii_letters + digits + "+/", 24, 64),
    "letters and digits": ("", ascii_letters + digits, 16, 64),
    "letters": ("", ascii_letters, 16, 64),
    "code host": ("ghp_", ascii_letters + digits, 36, 36),
    "code host, project": ("glpat-", ascii_letters + digits + "_-", 20, 20),
    "package index": ("npm_", ascii_letters + digits, 36, 36),
    "payments": ("sk_live_", ascii_letters + digits, 24, 24),
    "maps": ("AIza", ascii_letters + digits + "_-", 35, 35),
    "chat": ("xoxb-", digits + ascii_letters + "-", 40, 56),
    "signed claims": ("eyJ", ascii_letters + digits + "_-", 20, 60),
}
#: Made-up examples per published format.
EXAMPLES = 150
#: Credentials per kind that are taken from the corpus, and its distinct ordinary words, at most.
TRAIN_SPANS = 150
TRAIN_WORDS = 5_000
#: Longer credentials and words are scored like others, but nothing is learned from them.
LONGEST_EXAMPLE = 200
#: Score from which a token is reported.
THRESHOLD = 3.0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the plain rules' finds, in order; ends are exclusive."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


@dataclass
class Automaton:
    """``moves[state][symbol] = (next state, log probability)`` and each state's log probability to end."""

    moves: list[dict[str, tuple[int, float]]]
    ends: list[float]

    def log_likelihood(self, word: str, unseen: float) -> float:
        """Log probability of ``word``; a symbol without a move costs ``unseen`` and stays in its state."""
        state, total = 0, 0.0
        for symbol in word:
            step = self.moves[state].get(symbol)
            if step is None:
                total += unseen
                continue
            state = step[0]
            total += step[1]
        return total + self.ends[state]


def infer(words: list[str], alpha: float = 0.01) -> Automaton:
    """Infer a probabilistic automaton from sample words."""
    children: list[dict[str, int]] = [{}]
    passed, ended = [0], [0]
    for word in sorted(words):
        node = 0
        passed[0] += 1
        for symbol in word:
            if symbol not in children[node]:
                children[node][symbol] = len(children)
                children.append({})
                passed.append(0)
                ended.append(0)
            node = children[node][symbol]
            passed[node] += 1
        ended[node] += 1
    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def differ(x: int, n: int, y: int, m: int) -> bool:
        return abs(x / n - y / m) > bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def compatible(a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            if differ(ended[a], passed[a], ended[b], passed[b]):
                return False
            for symbol in children[a].keys() | children[b].keys():
                x, y = children[a].get(symbol), children[b].get(symbol)
                if differ(passed[x] if x is not None else 0, passed[a], passed[y] if y is not None else 0, passed[b]):
                    return False
                if x is not None and y is not None:
                    waiting.append((x, y))
        return True

    def fold(a: int, b: int) -> None:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            passed[a] += passed[b]
            ended[a] += ended[b]
            for symbol, y in children[b].items():
                if symbol in children[a]:
                    waiting.append((children[a][symbol], y))
                else:
                    children[a][symbol] = y

    kept = [0]
    joined: dict[int, set[str]] = {0: set()}  # symbols per kept state that lead to kept states
    while (parent := next((state for state in kept if len(joined[state]) < len(children[state])), None)) is not None:
        symbol = min(children[parent].keys() - joined[parent])
        joined[parent].add(symbol)
        node = children[parent][symbol]
        for state in kept:
            if compatible(state, node):
                children[parent][symbol] = state
                fold(state, node)
                break
        else:
            kept.append(node)
            joined[node] = set()
    number = {state: i for i, state in enumerate(kept)}
    alphabet = len({c for w in words for c in w}) + 1
    moves, ends = [], []
    for state in kept:
        flow = Counter({c: passed[n] for c, n in children[state].items()})
        # Transition weights: what the sample sent along each edge, smoothed over the alphabet.
        total = sum(flow.values()) + ended[state] + alphabet * 0.1
        moves.append({c: (number[children[state][c]], math.log((flow[c] + 0.1) / total)) for c in flow})
        ends.append(math.log((ended[state] + 0.1) / total))
    return Automaton(moves, ends)


def published_examples(count: int = EXAMPLES, seed: int = 11) -> dict[str, list[str]]:
    """Random, made-up credentials in every published format."""
    chosen = random.Random(seed)
    return {kind: [start + "".join(chosen.choices(letters, k=chosen.randint(least, most))) for _ in range(count)]
            for kind, (start, letters, least, most) in PUBLISHED.items()}


class OrdinaryWords:
    """How likely characters follow each other in ordinary words, and in words joined by signs or capitals.

    A tenth of each pair's chance comes from how frequent the second character is, and a
    tenth of that from a uniform choice, so that one rare pair makes no word look strange.
    """

    SYMBOLS, RARE = 37, 0.1
    #: Log probabilities of a further sign, a capital after a small letter, and a small letter after a capital.
    SIGN, CAPITAL, SMALL = math.log(0.5), math.log(0.05), math.log(0.3)

    def __init__(self, counts: dict[str, int]):
        pairs, before, after = Counter(), Counter(), Counter()
        # Numbers are ordinary, however few the corpus has.
        seen = [(a + b, 10) for a in digits + " " for b in digits + " "]
        seen += [(self.plain(a) + self.plain(b), n) for word, n in counts.items() for a, b in zip(" " + word, word + " ")]
        for pair, n in seen:
            pairs[pair] += n
            before[pair[0]] += n
            after[pair[1]] += n
        total = sum(after.values())
        self.single = {c: n / total for c, n in after.items()}
        self.pairs, self.before = pairs, before
        self.known: dict[str, float] = {}

    @staticmethod
    def plain(symbol: str) -> str:
        """A letter in lower case, a digit, or a space for whatever parts words."""
        return symbol.lower()[0] if symbol.isalnum() else " "

    def step(self, a: str, b: str) -> float:
        """Log probability of ``b`` after ``a``."""
        first, second = self.plain(a), self.plain(b)
        if first == second == " ":
            return self.SIGN
        alone = (1 - self.RARE) * self.single.get(second, 0.0) + self.RARE / self.SYMBOLS
        paired = self.pairs[first + second] / self.before[first] if first in self.before else alone
        case = self.CAPITAL if a.islower() and b.isupper() else self.SMALL if a.isupper() and b.islower() else 0.0
        return case + math.log((1 - self.RARE) * paired + self.RARE * alone)

    def log_likelihood(self, word: str) -> float:
        total = 0.0
        for a, b in zip(" " + word, word + " "):
            value = self.known.get(a + b)
            if value is None:
                value = self.known[a + b] = self.step(a, b)
            total += value
        return total


#: Log probability of a character that an automaton has no move for.
NO_MOVE = -8.0


@dataclass
class Formats:
    """Automata of credentials, and the ordinary words they are held against."""

    automata: list[Automaton]
    ordinary: OrdinaryWords

    def score(self, word: str) -> float:
        """Log likelihood ratio of the best format against ordinary words, over the square root of the length.

        Chance moves the ratio of a word by about that root.
        """
        best = max(a.log_likelihood(word, NO_MOVE) for a in self.automata)
        return (best - self.ordinary.log_likelihood(word)) / math.sqrt(len(word))


def learn_formats(credentials: dict[str, list[str]], words: dict[str, int]) -> Formats:
    """Infer an automaton per kind of credential; ``words`` counts ordinary words."""
    return Formats([infer(own) for _, own in sorted(credentials.items()) if own], OrdinaryWords(words))


def learn_from(docs: DataFrame, spans: int = TRAIN_SPANS, words: int = TRAIN_WORDS) -> Formats:
    """Learn formats from published ones and from the corpus.

    The plain rules label credentials in all of ``docs``; of each kind the
    ``spans`` distinct ones that come first by a hash join the made-up examples.  Ordinary
    words are the ``words`` distinct other ones that come first by a hash, with their counts over all texts.
    """
    def label(texts: list[str]) -> list[tuple]:
        credentials, ordinary = set(), Counter()
        for text in texts:
            found = base_spans(text)
            credentials |= {(KINDS[k], ASSIGN.match(text, s)[2] if k == 0 else text[s:e]) for s, k, e in found}
            at = 0
            for start, _, end in found:
                ordinary.update(text[at:start].split())
                at = max(at, end)
            ordinary.update((text[at:] if at else text).split())
        # Whatever is among the first words of the corpus is among the first of its own texts.
        first = heapq.nsmallest(words, (w for w in ordinary if len(w) <= LONGEST_EXAMPLE), key=word_order)
        rows = [{"kind": k, "value": v, "place": word_order(v), "n": 1} for k, v in credentials if len(v) <= LONGEST_EXAMPLE]
        rows += [{"kind": "word", "value": w, "place": word_order(w), "n": ordinary[w]} for w in first]
        return [(rows,), *[([],)] * (len(texts) - 1)]

    schema = "found array<struct<kind: string, value: string, place: long, n: long>>"
    labelled = stored(docs.select(text_function(lambda: label, schema)(F.col("text")).alias("r"))
                      .select(F.explode("r.found").alias("r")).groupBy("r.kind", "r.value", "r.place").agg(F.sum("r.n").alias("n")))

    def sample(kind: str, most: int) -> dict[str, int]:
        chosen = labelled.filter(F.col("kind") == kind).orderBy("place", "value").limit(most)
        return {r["value"]: r["n"] for r in chosen.collect()}

    credentials = published_examples()
    for kind in KINDS:
        credentials[kind] = credentials.get(kind, []) + list(sample(kind, spans))
    return learn_formats(credentials, sample("word", words))


def word_order(word: str) -> int:
    """Place of a word in a fixed, arbitrary order."""
    return zlib.crc32(word.encode("utf-8", "surrogatepass"))


def recogniser(formats: Formats, threshold: float) -> Callable[[str], bool]:
    """Whether a token's format is a credential's; repeated tokens are scored once."""
    known: dict[str, bool] = {}

    def is_credential(token: str) -> bool:
        verdict = known.get(token)
        if verdict is None:
            verdict = formats.score(token) >= threshold
            if len(known) >= CACHE_WORDS:
                known.clear()
            if len(token) <= LONGEST_EXAMPLE:
                known[token] = verdict
        return verdict

    return is_credential


def all_spans(text: str, is_credential: Callable[[str], bool]) -> list[tuple[int, int, int]]:
    """The plain finds, and tokens outside them whose format is a credential's (kind number 3)."""
    found = base_spans(text)
    starts = [start for start, _, _ in found]
    reach = list(accumulate((end for _, _, end in found), max))
    more = []
    for m in CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if not (before and reach[before - 1] > m.start()) and is_credential(m[0]):
            more.append((m.start(), len(KINDS), m.end()))
    return sorted(found + more)


def listed(spans: list[tuple[int, int, int]]) -> str:
    names = (*KINDS, "format")
    return ",".join(f"{names[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(text: Column, formats: Formats, threshold: float = THRESHOLD) -> Column:
    """Struct of span counts, the digest of the plain finds, and all spans of a text column."""
    def scan(texts: list[str], is_credential: Callable[[str], bool]) -> list[tuple]:
        rows = []
        for text in texts:
            spans = all_spans(text, is_credential)
            base = [s for s in spans if s[1] < len(KINDS)]
            rows.append((*(sum(s[1] == k for s in base) for k in range(len(KINDS))),
                         hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
        return rows

    return text_function(lambda: partial(scan, is_credential=recogniser(formats, threshold)), "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")(text)


def find_secrets(docs: DataFrame, formats: Formats, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, counts per kind, ``base_sha256`` and ``spans``.

    Spans are ``kind:start:end`` in code points, by start, comma-joined.  Null
    and empty texts have none.  Repeated rows are scanned each, an empty
    table gives an empty result, and other columns are not read.
    """
    return docs.select("doc_id", secret_spans(F.col("text"), formats, threshold).alias("s")).select("doc_id", "s.*")
