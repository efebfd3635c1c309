"""Personal data: candidate spans, boosted trees over their format and context, and redaction.

Everything runs as DataFrame expressions.  Generators propose wide, overlapping
candidates: whatever resembles an e-mail address, a network address, a card or
a phone number.  Validated finds of the plain rules, as they are and rewritten in looser forms, label them;
gradient-boosted trees learn to tell them by format and by the words around, and are
then written out as one SQL expression that scores every candidate in place.  A
threshold per kind, set on held-out candidates, selects what is reported besides
the plain finds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.texts import stored

#: Kinds in the order that ties are listed.
KINDS = ("email", "ip", "card", "phone")
#: What the plain rules match.  Possessive repeats and look-behinds keep the
#: time linear in texts of any length; they change no match.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Wide candidates: looser forms of the same kinds.
WIDE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().:/-]{0,2}[0-9])++",
}
#: What all candidates of a label weigh in training, at most: the commoner label does not drown the other.
LABEL_WEIGHT = 10_000
#: Precision that a kind's threshold must reach on held-out candidates.
PRECISION = 0.99
#: Characters before a candidate in which its name is looked for.
CONTEXT = 24
#: Longer candidates are no personal data of these kinds.
LONGEST = 64

SPAN = "array<struct<start: int, kind: int, end: int>>"
PLACED = "array<struct<start: int, end: int, value: string, before: string>>"


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All matches with their places in code points and the text just before them.

    Places follow from the lengths of the matches and of the text between them.
    """
    def place(found: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            gap, value = found["gaps"][i], found["values"][i]
            start = done["end"] + F.length(gap)
            end = start + F.length(value)
            own = F.struct(start.alias("start"), end.alias("end"), value.alias("value"),
                           F.right(gap, F.lit(CONTEXT)).alias("before"))
            return F.struct(end.alias("end"), F.concat(done["spans"], F.array(own)).alias("spans"))

        none = F.struct(F.lit(0).alias("end"), F.array().cast(PLACED).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found["values"]) - 1), none, add)["spans"]

    def located(values: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        return F.when(F.size(values) > 0, let(F.struct(values.alias("values"), gaps.alias("gaps")), place)).otherwise(
            F.array().cast(PLACED))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(digits: Column) -> Column:
    """Whether 14 to 19 digits pass the Luhn check."""
    def value(i: Column) -> Column:
        digit = digits.substr(i, F.lit(1)).cast("int")
        return F.when((F.length(digits) - i) % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(places, F.lit(0), lambda total, i: total + value(i))
    return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(F.lit(False))


def octets(value: Column) -> Column:
    """Whether all dot-separated parts are numbers up to 255."""
    return F.forall(F.split(value, "[.]"), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


VALID = {
    "email": lambda value: F.lit(True),
    "ip": octets,
    "card": lambda value: let(digits_of(value), luhn),
    "phone": lambda value: F.length(digits_of(value)).between(10, 15),
}


def base_spans(text: Column) -> Column:
    """Valid finds of the plain rules, by start, then kind."""
    def spans(kind: str) -> Column:
        valid = F.filter(matches(text, RULES[kind]), lambda m: VALID[kind](m["value"]))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                                     m["end"].alias("end")))

    none = F.array().cast(SPAN)
    mails = F.when(F.contains(text, F.lit("@")), spans("email")).otherwise(none)
    numbers = F.when(text.rlike("[0-9]"), F.concat(*map(spans, KINDS[1:]))).otherwise(none)
    return F.array_sort(F.concat(mails, numbers))


def candidates(text: Column) -> Column:
    """Wide candidates with their likeliest kind, value and the words before them."""
    def kind(value: Column) -> Column:
        digits = F.length(digits_of(value))
        return (F.when(value.rlike("^[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+$"), 1).when(value.rlike("^[+(]"), 3)
                .when(digits >= 13, 2).otherwise(3))

    def fit(found: Column, kind_of) -> Column:
        short = F.filter(found, lambda m: F.length(m["value"]).between(7, LONGEST))
        return F.transform(short, lambda m: F.struct(m["start"].alias("start"), kind_of(m["value"]).alias("kind"),
                                                     m["end"].alias("end"), m["value"].alias("value"), m["before"].alias("before")))

    none = F.array().cast("array<struct<start: int, kind: int, end: int, value: string, before: string>>")
    mails = F.when(text.rlike(r"@|[(\[]at[)\]]"), fit(matches(text, WIDE["email"]), lambda value: F.lit(0))).otherwise(none)
    numbers = F.when(text.rlike("[0-9]"), fit(matches(text, WIDE["number"]), kind)).otherwise(none)
    return F.concat(mails, numbers)


def features(c: Column) -> dict[str, Column]:
    """Format and context of a candidate as numbers."""
    value, before = c["value"], F.lower(c["before"])

    def count(characters: str) -> Column:
        return F.length(value) - F.length(F.regexp_replace(value, characters, ""))

    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: F.length(g) > 0)
    found = {
        "kind": c["kind"], "length": F.length(value), "digits": count("[0-9]"), "letters": count("[A-Za-z]"),
        "dots": count("[.]"), "dashes": count("[-/:]"), "spaces": count(" "), "brackets": count("[()]"), "plus": count("[+]"),
        "at": count("@"), "groups": F.size(groups),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "luhn": let(digits_of(value), luhn), "octets": octets(value),
        "names_phone": before.rlike("phone|tel|call|fax|mobil"), "names_card": before.rlike("card|visa|carte|karte|tarjeta"),
        "names_mail": before.rlike("mail|contact|write to"), "names_address": before.rlike("ip|host|addr|server"),
    }
    return {name: column.cast("double") for name, column in found.items()}


def overlaps(spans: Column, c: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))


def named(c: Column) -> Column:
    """Whether the words before a candidate name personal data."""
    f = features(c)
    return reduce(add, (f[name] for name in f if name.startswith("names_"))) > 0


def loosened(c: Column) -> Column:
    """Candidates that a plain find would give if it were written in a form that the plain rules miss."""
    value, digits = c["value"], digits_of(c["value"])
    local = F.right(digits, F.lit(10))
    forms = {
        0: [F.regexp_replace(value, "@", " (at) "), F.regexp_replace(value, "@", "[at]"), F.regexp_replace(value, "@", " @ "),
            F.regexp_replace(F.regexp_replace(value, "[.](?=[^@]*$)", " (dot) "), "@", " (at) ")],
        2: [F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1."), F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1/")],
        3: [F.regexp_replace(value, "[+]", ""), F.regexp_replace(local, "^(...)(...)(....)$", "($1) $2-$3"),
            F.regexp_replace(local, "^(...)(...)(....)$", "$1-$2-$3"), F.regexp_replace(local, "^(...)(...)(....)$", "$1.$2.$3")],
    }
    pick = F.xxhash64(value, c["start"])
    form = F.coalesce(*(F.when(c["kind"] == kind, F.array(*own)[F.pmod(pick, F.lit(len(own))).cast("int")]) for kind, own in forms.items()),
                      F.lit(""))
    return F.filter(candidates(F.concat(c["before"], form)), lambda new: new["end"] > F.length(c["before"]))


def tree_expression(text: str, f: Column, names: list[str]) -> Column:
    """A decision tree, as MLlib prints it, as a column expression over ``f``."""
    lines = [line.strip() for line in text.splitlines() if re.match(r"\s*(If|Else|Predict)", line)]

    def node() -> Column:
        line = lines.pop(0)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        below = node()
        lines.pop(0)  # Else
        return F.when(f[names[int(feature)]] <= float(bound), below).otherwise(node())

    return node()


@dataclass(frozen=True)
class Selector:
    """Boosted trees as printed text with their weights, and the least score per kind that is reported."""

    trees: tuple[tuple[float, str], ...]
    names: tuple[str, ...]
    thresholds: dict[int, float]

    def score(self, c: Column) -> Column:
        """Chance that a candidate is personal data."""
        def chance(f: Column) -> Column:
            margin = reduce(add, (F.lit(weight) * tree_expression(text, f, list(self.names)) for weight, text in self.trees))
            return 1 / (1 + F.exp(-2 * margin))

        return let(F.struct(*(column.alias(name) for name, column in features(c).items())), chance)

    def select(self, base: Column, wide: Column) -> Column:
        """Plain finds, and the candidates beside them that score above their kind's threshold."""
        if not self.thresholds:
            return base
        least = F.create_map(*(F.lit(x) for pair in self.thresholds.items() for x in pair))
        chosen = F.filter(wide, lambda c: ~overlaps(base, c) & F.coalesce(self.score(c) >= F.element_at(least, c["kind"]), F.lit(False)))
        more = F.transform(chosen, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
        return F.array_sort(F.concat(base, more))


def scanned(docs: DataFrame) -> DataFrame:
    """``doc_id, base, wide`` of every document: one pass over the texts."""
    text = F.coalesce("text", F.lit(""))
    return stored(docs.select("doc_id", base_spans(text).alias("base"), candidates(text).alias("wide")))


def learn_selector(found: DataFrame, seed: int = 5) -> Selector:
    """Train and calibrate on the candidates of ``found``, the result of ``scanned``.

    Candidates that a valid plain find overlaps are personal data, and so are these finds
    rewritten in looser forms.  Others are not, save those that may be just such looser forms: addresses, and
    numbers after words that name personal data, stay unlabelled.  All labelled candidates are used:
    half of them, by a hash, fit the trees and the others set the thresholds, by
    the looser forms, as plain finds are reported anyway.  Candidates of equal features count as one with their number as weight.
    """
    c = F.col("c")
    each = (found.select("base", F.explode("wide").alias("c"))
            .select(overlaps(F.col("base"), c).cast("double").alias("label"), "c",
                    F.exists("base", lambda s: (s["start"] == c["start"]) & (s["end"] == c["end"]) & (s["kind"] == c["kind"])).alias("whole"))
            .filter((F.col("label") == 1) | ((c["kind"] != 0) & ~named(c)))
            .withColumn("fits", F.pmod(F.xxhash64("c", F.lit(seed)), F.lit(2)) == 0))
    forms = F.when(F.col("whole"), loosened(c)).otherwise(F.array())
    own = F.struct((F.col("label") == 0).alias("sets"), F.lit(False).alias("loose"), c.alias("c"))
    loose = F.transform(forms, lambda new: F.struct(F.lit(True).alias("sets"), F.lit(True).alias("loose"), new.alias("c")))
    measured = features(c)
    groups = stored(each.select("label", "fits", F.inline(F.concat(F.array(own), loose)))
                    .select("label", "fits", "sets", "loose", *(column.alias(name) for name, column in measured.items()))
                    .groupBy("label", "fits", "sets", "loose", *measured).agg(F.count(F.lit(1)).alias("n")))
    sizes = {r["label"]: r["n"] for r in groups.filter("not loose").groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(sizes) < 2 or min(sizes.values()) < 20:
        return Selector((), (), {})
    fitted = groups.filter("fits")
    if fitted.select("label").distinct().count() < 2:
        return Selector((), (), {})
    share = {label: min(1.0, LABEL_WEIGHT / n) for label, n in sizes.items()}
    weight = F.col("n") * F.when(F.col("label") == 1, share[1.0]).otherwise(share[0.0])
    rows = VectorAssembler(inputCols=list(measured), outputCol="features").transform(fitted).select("label", "features", weight.alias("weight"))
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=seed, weightCol="weight").fit(rows)
    trees = tuple(zip(model.treeWeights, (tree.toDebugString for tree in model.trees)))
    selector = Selector(trees, tuple(measured), {})
    f = F.struct(*measured)
    margin = reduce(add, (F.lit(w) * tree_expression(text, f, list(measured)) for w, text in trees))
    scores = (groups.filter("sets and not fits").select(F.col("kind").cast("int").alias("kind"), "label", "n",
                                                        F.floor(100 / (1 + F.exp(-2 * margin))).alias("step"))
              .groupBy("kind", "step").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("all")).collect())
    thresholds = {}
    for kind in range(len(KINDS)):
        right = total = 0
        for row in sorted((r for r in scores if r["kind"] == kind), key=lambda r: -r["step"]):
            right, total = right + row["right"], total + row["all"]
            if right < PRECISION * total:
                break
            thresholds[kind] = row["step"] / 100
    return replace(selector, thresholds=thresholds)


def listed(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, base, found``, both arrays of ``(start, kind, end)``.

    Starts and ends are code points, ends exclusive; ``kind`` numbers ``KINDS``.  ``base`` holds
    the plain finds and ``found`` those and what the trees add.  Null and empty
    texts have none.  Repeated rows are searched each, an empty table gives an
    empty result, and other columns are not read.
    """
    found = scanned(docs)
    selector = learn_selector(found)
    return found.select("doc_id", "base", selector.select(F.col("base"), F.col("wide")).alias("found"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    def join(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], s["end"]).alias("end"))
        kept = F.slice(done, F.lit(1), F.size(done) - 1)
        return F.when((F.size(done) > 0) & (s["start"] < F.try_element_at(done, F.lit(-1))["end"]),
                      F.concat(kept, F.array(longer))).otherwise(F.concat(done, F.array(s)))

    name = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

    def write(merged: Column) -> Column:
        def part(s: Column, i: Column) -> Column:
            before = F.when(i > 0, merged[F.greatest(i - 1, F.lit(0))]["end"]).otherwise(0)
            return F.concat(text.substr(before + 1, s["start"] - before), name[s["kind"]])

        rest = text.substr(F.element_at(merged, -1)["end"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(merged, part), ""), rest)

    return F.when(F.size(spans) > 0, let(F.aggregate(spans, F.array().cast(SPAN), join), write)).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    All rows and columns stay; null texts stay null.
    """
    selector = learn_selector(scanned(docs))
    text = F.coalesce("text", F.lit(""))
    spans = docs.select(F.struct("*").alias("row"), selector.select(base_spans(text), candidates(text)).alias("spans"))
    clean = redacted(F.col("row.text"), F.col("spans"))
    return spans.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
