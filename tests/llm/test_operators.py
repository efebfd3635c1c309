"""Corpus operators against brute force, round trips and held-out labels, on rows built here.

All credentials, addresses, chat turns and damaged texts below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from conftest import scale_dir

from tablescope.llm import (
    chat, mixing, neighbours, packing, pii, quality, queries, secret_formats, simhash, token_counts, toxicity,
)
from tablescope.llm.texts import vocabulary_bytes

SCHEMA = "doc_id long, text string, lang string, source string, score string, piece string, m string, row string"
WORDS = "the of and station river morning letter under green window a to in paper quiet house".split()


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "s", "ed", ",", "."]) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, repeated rows and ids, several scripts."""
    texts = [None, "", " \n\t ", "one", "日本語の文 \U0001F44D", "a\x00b <|endoftext|> </s> ▁x",
             "x  y   z \n\n  w ", prose(1, 30_000), "9" * 20_000 + "@" * 50, "a" * 3_000 + "." * 100]
    rows = [(n, t, "en", "s", "clash", "clash", "clash", "clash") for n, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id here", None, None, None, None, None, None), (3, prose(2, 40), "xx", None, "", "", "", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_by_id(rows=None) -> list[tuple]:
    return [(r[0], r[1] or "") for r in (rows or odd_rows())]


def test_token_counts_equal_the_library(docs, nothing):
    from sentencepiece import SentencePieceProcessor

    model = vocabulary_bytes("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    got = token_counts.count_tokens(docs, model, 100).collect()
    expected = Counter((i, len(t.encode()), len(library.encode(t)), len(library.encode(t)) > 100) for i, t in texts_by_id())
    assert Counter(map(tuple, got)) == expected
    assert token_counts.count_tokens(nothing, model, 100).count() == 0


def test_token_counts_of_random_texts_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    model = vocabulary_bytes("piece_bpe_32k.model")
    chosen = random.Random(3)
    parts = ["a", "b", " ", "  ", "the", "ing", "é", "中", "\n", "▁", "===", "1", "e", "s", "t"]
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 60))) for _ in range(3_000)]
    library = SentencePieceProcessor(model_proto=model).encode(texts)
    assert [n for _, n in token_counts.token_counter(model)(texts)] == [len(ids) for ids in library]


def test_token_counts_of_unbroken_runs_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    model = vocabulary_bytes("piece_bpe_32k.model")
    chosen = random.Random(31)
    runs = ["a" * 1_000_000, "ab" * 50_000, "the" * 20_000, "=-" * 30_000, "0123456789" * 5_000, "aab" * 777 + "b", "日本" * 9_999]
    runs += ["".join(chosen.choices(letters, k=chosen.randint(1, 400))) for letters in ("ab", "the", "aeinst", "abc1", "-=a", "ing") for _ in range(300)]
    library = SentencePieceProcessor(model_proto=model)
    assert [n for _, n in token_counts.token_counter(model)(runs)] == [len(library.encode(run)) for run in runs]


def test_packed_pieces_rebuild_every_document_without_gaps(docs, nothing):
    from tokenizers import Tokenizer

    model = vocabulary_bytes("byte_bpe_50k.json")
    library = Tokenizer.from_str(model.decode())
    rows = packing.pack(packing.token_pieces(docs, model, 512), 512).toPandas()
    sequences = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, own in sequences:
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= 512
    assert len(sequences) <= -(-rows["length"].sum() // 512) + 1
    expected = Counter()
    for doc_id, text in texts_by_id():
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 512 + 1
        for n, start in enumerate([0, *range(first, len(ids), 512)]):
            stop = first if n == 0 else start + 512
            expected[(doc_id, n, start, np.array(ids[start:stop], dtype="<u4").tobytes())] += 1
    ids = rows["doc_id"].astype(object).where(rows["doc_id"].notna(), None)
    assert Counter(zip(ids, rows["piece"], rows["start"], map(bytes, rows["ids"]))) == expected
    assert packing.pack(packing.token_pieces(nothing, model, 512), 512).count() == 0


def test_byte_ids_of_random_texts_equal_the_library():
    from tokenizers import Tokenizer

    model = vocabulary_bytes("byte_bpe_50k.json")
    chosen = random.Random(4)
    parts = ["a", " ", "  ", " the", "é", "\n", "\x1c", "\x85", "'s", "'", "1", "<|endoftext|>", "\xa0", "中"]
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 40))) for _ in range(3_000)]
    expected = Tokenizer.from_str(model.decode()).encode_batch(texts, add_special_tokens=False)
    own = packing.byte_vocabulary(model)
    assert [np.frombuffer(own.encode(t), dtype="<u4").tolist() for t in texts] == [e.ids for e in expected]


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """Exhaustive search, for a handful of pieces."""
    best = len(lengths)

    def place(n: int, free: tuple[int, ...]) -> None:
        nonlocal best
        if len(free) >= best:
            return
        if n == len(lengths):
            best = len(free)
            return
        for at in {room: i for i, room in enumerate(free) if room >= lengths[n]}.values():
            place(n + 1, (*free[:at], free[at] - lengths[n], *free[at + 1:]))
        place(n + 1, (*free, capacity - lengths[n]))

    place(0, ())
    return best


def test_dominance_reduction_keeps_the_optimum():
    chosen = random.Random(5)
    for _ in range(150):
        lengths = sorted((chosen.randint(1, 20) for _ in range(chosen.randint(0, 9))), reverse=True)
        counts = np.bincount(lengths, minlength=21).astype(np.int64)
        fixed = packing.reduce_by_dominance(counts)
        rest = [n for n in range(20, 0, -1) for _ in range(counts[n])]
        assert sum(many for many, _ in fixed) + fewest_sequences(rest, 20) == fewest_sequences(lengths, 20)


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], distance: int) -> list[int]:
    root = list(range(len(prints)))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return [find(x) for x in range(len(prints))]


def test_near_duplicates_equal_brute_force(spark, docs, nothing):
    chosen = random.Random(6)
    base = [prose(n, 120) for n in range(15)]
    copies = []
    for n in range(150):  # near copies with a few changed words, so that chains form
        words = base[n % 5].split()
        for _ in range(n % 4):
            words[chosen.randrange(len(words))] = "changed"
        copies.append(" ".join(words))
    rows = [(100 + n, t) for n, t in enumerate(base + copies)] + [r for r in texts_by_id() if r[0] is not None]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    prints = {t: plain_fingerprint(t) for _, t in rows}
    order = sorted(rows)
    component = {(i, t): order[c][0] for (i, t), c in zip(order, plain_components([prints[t] for _, t in order], 4))}
    expected = Counter((i, prints[t] - (prints[t] >> 63 << 64), component[i, t]) for i, t in rows)
    assert Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in got) == expected
    kept = simhash.keep_one_of_each(docs, 4, 4)
    assert kept.columns == docs.columns
    groups = simhash.near_duplicates(docs, 4, 4).select("root").distinct().count()
    assert kept.count() == groups
    assert simhash.near_duplicates(nothing, 4, 4).count() == simhash.keep_one_of_each(nothing, 4, 4).count() == 0


def test_close_fingerprints_are_linked_across_batches(spark):
    """Random neighbourhoods, with Arrow batches smaller than a key's group."""
    chosen = random.Random(7)
    prints = []
    for _ in range(20):
        centre = chosen.getrandbits(64)
        prints += [centre ^ sum(1 << b for b in set(chosen.choices(range(64), k=chosen.randint(0, 5)))) for _ in range(25)]
    prints = sorted(set(prints))
    signed = [p - (p >> 63 << 64) for p in prints]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4)
        roots = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    order = sorted(signed)
    expected = plain_components([p & (1 << 64) - 1 for p in order], 4)
    assert [roots.get(p, p) for p in order] == [order[c] for c in expected]


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {j for own in places.values() if len(own) > 1 for i in own for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_quality_measures_equal_brute_force_and_noise_is_rejected(spark, docs, nothing):
    model = vocabulary_bytes("piece_bpe_32k.model")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = quality.judge(docs, model)
    assert Counter(tuple(r[n] for n in ["doc_id", *names]) for r in got.collect()) == Counter(
        (i, *plain_measures(t)) for i, t in texts_by_id())
    assert got.filter("base_failed and kept").count() == 0
    good = "The committee met on Tuesday to discuss the new library, which opens to readers in the spring of next year."
    noise = " ".join(f"{c}{d}" for c in "ༀ༁༂༃༄" for d in "ሀሁሂሃ")
    judged = quality.judge(spark.createDataFrame([(1, good, "en"), (2, noise, "en")], "doc_id long, text string, lang string"), model)
    assert {r["doc_id"]: r["kept"] for r in judged.collect()} == {1: True, 2: False}
    assert quality.keep_good(docs, model).columns == docs.columns
    assert quality.keep_good(docs, model).count() == got.filter("kept").count()
    assert quality.judge(nothing, model).count() == 0


def test_quality_bands_reject_junk_by_held_out_labels(spark):
    tables = scale_dir("0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(toxicity.held_out("doc_id"))
    judged = queries.quality_verdicts(spark, tables).filter("not base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] < 0.15 and kept[1] > 0.97, kept


def test_quality_bands_are_learned_from_all_clean_documents(spark):
    """Just enough documents of a rare language for a band, among many others."""
    text = F.lit("The committee met on Tuesday to discuss the new library, which opens to readers in the spring of next year.")
    lang = F.when(F.col("doc_id") % 250 == 0, "nn").otherwise("en")
    docs = spark.range(250 * quality.BAND_DOCS).withColumnRenamed("id", "doc_id").select("doc_id", lang.alias("lang"), text.alias("text"))
    measured = docs.select("doc_id", "lang", quality.measures(F.col("text"), vocabulary_bytes("piece_bpe_32k.model")).alias("m"))
    assert {"en:4", "nn:4"} <= set(quality.learn_bands(measured))


def test_pipeline_learns_quality_from_every_label(spark, docs, scratch_dir, monkeypatch):
    import corpus_pipeline

    spark.range(30).selectExpr("id AS doc_id", "1 AS quality").write.parquet(f"{scratch_dir}/labels.parquet")
    seen = []
    monkeypatch.setattr(quality, "learn_bands", lambda measured, labels: seen.append(labels.count()) or {})
    corpus_pipeline.quality_rules(spark, docs, scratch_dir)
    assert seen == [30]


def test_quality_bands_follow_the_script_where_the_language_is_unknown(spark):
    chosen = random.Random(4)
    words = ("il di la che per una con sono del anche come questo alla dei nel più casa tempo anno giorno vita mano parte occhi "
             "donna uomo mondo paese lavoro acqua strada notte città terra punto gruppo nome stato fatto guerra").split()
    signs = "### &&& %%% $$$ *** <<< >>> |||".split()
    noise = " ".join(chosen.choice(words) + chosen.choice(signs) for _ in range(150))  # made up for the test
    texts = [("it", noise), (None, noise),
             ("it", "Il comitato si è riunito martedì per discutere della nuova biblioteca, che apre ai lettori in primavera."),
             (None, "Комитет собрался во вторник, чтобы обсудить новую библиотеку, которая откроется для читателей весной будущего года."),
             ("el", "Η επιτροπή συνεδρίασε την Τρίτη για τη νέα βιβλιοθήκη που ανοίγει για τους αναγνώστες την άνοιξη.")]
    df = spark.createDataFrame([(n, *t) for n, t in enumerate(texts)], "doc_id long, lang string, text string")
    judged = quality.judge(df, vocabulary_bytes("piece_bpe_32k.model")).orderBy("doc_id").collect()
    assert not any(r["base_failed"] for r in judged)
    assert [r["kept"] for r in judged] == [False, False, True, True, True]


def test_plain_secret_rules_and_learned_formats(spark, docs, nothing):
    chosen = random.Random(8)
    key = lambda letters, n: "".join(chosen.choices(letters, k=n))
    hexa, upper = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    rows = [(n, f'{prose(n, 9)} token = "{key(hexa, 40)}" and AKIA{key(upper, 16)} {prose(n + 1, 9)}') for n in range(60)]
    alone = key(upper, 4) + key(hexa, 10)
    rows += [(900, "password: token: abcdefghijklmnop API_KEY='short' apikey=ABCDEFGHIJKL"), (901, f"see {key(hexa, 15)}1 {alone}"),
             (902, "hello-world-2024-07-01 covid19-vaccination")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    formats = secret_formats.learn_from(df)
    got = {r["doc_id"]: r for r in secret_formats.find_secrets(df, formats).collect()}
    for doc_id, text in rows:
        spans = []
        for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
            spans += [(m.start(), 0, m.end())] * (len(m[2]) >= 12)
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        digest = hashlib.sha256(secret_formats.listed(sorted(spans)).encode()).hexdigest()
        assert got[doc_id]["base_sha256"] == digest
        assert got[doc_id]["n_assign"] == sum(k == 0 for _, k, _ in spans)
    assert got[902]["spans"] == ""
    assert formats.score(key(hexa, 40)) > secret_formats.THRESHOLD > formats.score("international7comparison")
    assert secret_formats.find_secrets(docs, secret_formats.learn_from(docs)).count() == len(odd_rows())
    assert secret_formats.find_secrets(nothing, secret_formats.learn_from(nothing)).count() == 0


def test_secrets_of_published_formats_are_found_in_prose(spark):
    # All keys are random and made up for the test.
    chosen = random.Random(21)
    keys = [k for own in secret_formats.published_examples(20, seed=77).values() for k in own]
    ordinary = ["internationalisation", "hello-world-2024-07-01", "MAX_CONNECTION_COUNT", "getElementsByTagName", "123456789012",
                "--------------------", "/usr/share/local/green"]
    rows = [(n, f"{prose(n, 300)} {k} {prose(n + 1, 300)}") for n, k in enumerate(keys)]
    rows += [(1_000 + n, f"{prose(n, 200)} {chosen.choice(ordinary)} {w} {prose(n, 5)}") for n, w in enumerate(ordinary * 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in secret_formats.find_secrets(df, secret_formats.learn_from(df)).collect()}
    added = 0
    for n, key in enumerate(keys):
        start = rows[n][1].index(key)
        added += f"format:{start}:{start + len(key)}" in got[n]
    plain = sum(bool(secret_formats.base_spans(k)) for k in keys)
    assert added >= 0.95 * (len(keys) - plain)
    assert all(got[n] == "" for n, _ in rows if n >= 1_000)


def plain_personal_data(text: str) -> list[tuple]:
    digits = lambda s: re.sub("[^0-9]", "", s)

    def card(s: str) -> bool:
        d = [int(c) for c in reversed(digits(s))]
        return 14 <= len(d) <= 19 and sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(d)) % 10 == 0

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", card),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m[0]))


def test_personal_data_equals_brute_force(spark, nothing):
    chosen = random.Random(9)
    parts = ["a.b@c.de", "_x@y.z-1.com", "@", ".", "+1 (555) 010-9999", "+", "4111 1111 1111 1111", "4111111111111111", "10.0.0.255",
             "1.2.3.4.5.6.7.8", "300.1.1.1", " ", " ", "-", "(", "1", "22", "é\U0001F600", "word", "\n", "000000000255.1.1.1"]
    texts = ["".join(chosen.choices(parts, k=chosen.randint(1, 12))) for _ in range(1_500)]
    texts += ["", None, "1" * 50_000, "a" * 50_000 + "@b" + ".c" * 20_000, "+1" + " " * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(df).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [tuple(s) for s in row["base"]] == plain_personal_data(texts[row["doc_id"]] or ""), repr(texts[row["doc_id"]])[:200]
        assert set(row["base"]) <= set(row["found"])
    assert pii.find_personal_data(nothing).count() == pii.redact(nothing).count() == 0


def test_personal_data_thresholds_come_from_all_candidates(spark):
    """A few card numbers, made up for the test, among many addresses and order numbers."""
    text = (F.when(F.col("doc_id") < 8, F.concat(F.lit("paid with 411111111111111"), F.lit("1 today")))
            .when(F.col("doc_id") % 2 == 0, F.format_string("mail user%d@example.org today", "doc_id"))
            .otherwise(F.format_string("order %08d came", "doc_id")))
    docs = spark.range(200_000).withColumnRenamed("id", "doc_id").select("doc_id", text.alias("text"))
    cards = docs.filter("doc_id < 8").select("doc_id", F.concat(F.col("doc_id").cast("string"), F.lit(" "), "text").alias("text"))
    selector = pii.learn_selector(pii.scanned(docs.filter("doc_id >= 8").unionByName(cards)))
    assert pii.KINDS.index("card") in selector.thresholds


def test_redaction_replaces_only_personal_data(spark, docs):
    text = "Write to ann@example.org or +1 (555) 010-9999, host 10.1.2.3."
    df = spark.createDataFrame([(1, text, "x"), (2, "é nothing here", "y"), (3, None, "z")], "doc_id long, text string, spans string")
    got = {r["doc_id"]: (r["text"], r["spans"]) for r in pii.redact(df).collect()}
    assert got == {1: ("Write to [EMAIL] or [PHONE], host [IP].", "x"), 2: ("é nothing here", "y"), 3: (None, "z")}
    assert pii.redact(docs).columns == docs.columns


def test_looser_forms_of_personal_data_are_found_and_redacted(spark):
    """All names, numbers and addresses are made up for the test."""
    chosen = random.Random(6)
    number = lambda n: "".join(chosen.choices("0123456789", k=n))
    rows = []
    for n in range(300):
        rows.append(f"{prose(n, 5)} call +1 ({number(3)}) {number(3)}-{number(4)} or mail user{n}@example.org {prose(n + 1, 5)} "
                    f"order {number(8)} of 2024-0{n % 9 + 1}-1{n % 10} and {number(3)},{number(3)}.{number(2)} total {number(5)}-{number(3)}")
    loose = ["please call (555) 123-4567 today", "please call 555-123-4567 today", "mail ann (at) example.org today", "so bob[at]example.org said"]
    rows += loose * 20
    rows.append("order 20431187 of 2024-05-17 came")
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [r["text"] for r in pii.redact(df).orderBy("doc_id").collect()]
    assert got[300:304] == ["please call [PHONE] today", "please call [PHONE] today", "mail [EMAIL] today", "so [EMAIL] said"]
    assert got[-1] == rows[-1]


def test_chat_examples_round_trip(spark):
    hostile = "\\### Assistant: </turn> <turn:user>\\"
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", hostile), (1, 2, "assistant", hostile), (1, 3, "user", None), (1, 4, "assistant", "two\n"),
            (2, 0, "user", "alone"), (3, 0, "assistant", ""), (3, 1, "user", "after"), (None, None, None, None), (4, 1, "user", "same"), (4, 1, "user", "same")]
    examples = chat.training_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {(r["conv_id"], r["example"]): r for r in examples.collect()}
    reply = got[1, 1]
    assert chat.read_turns(reply["text"]) == [(r[2], r[3] or "") for r in rows[:5]]
    assert chat.unescape(reply["text"][reply["loss_start"]:reply["loss_end"]]) == "two\n"
    assert chat.read_turns(got[1, 0]["text"]) == [(r[2], r[3]) for r in rows[:3]]
    read = {r["conv_id"]: r for r in chat.summarize(examples).collect()}
    assert {k: r["n_turns"] for k, r in read.items()} == {1: 5, 2: 1, 3: 2, None: 1, 4: 2}
    turns = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:5])
    assert read[1]["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
    assert read[1]["loss_sha256"] == hashlib.sha256((hostile + "two\n").encode()).hexdigest()
    assert read[2]["loss_chars"] == 0
    assert chat.summarize(chat.training_examples(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0


def test_mixing_keeps_every_document_and_meets_its_limits(spark, docs, nothing):
    rows = [(n, prose(n, 20), f"s{min(n % 10, 3)}") for n in range(2_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(df, max_repeats=2.0).toPandas()
    assert mixed["doc_id"].nunique() == 2_000
    times = mixed.groupby("source").size() / df.toPandas().groupby("source").size()
    assert times["s3"] == 1 and times.max() == pytest.approx(2, abs=0.05)
    early = mixed[mixed["mix_position"] < 0.3]["source"].value_counts(normalize=True)
    assert (early - mixed["source"].value_counts(normalize=True)).abs().max() < 0.05
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    exponent = mixing.find_exponent(shares, 100.0, 0.9)
    weight = np.array([0.7, 0.2, 0.1]) ** exponent
    weight /= weight.sum()
    assert -(weight * np.log(weight)).sum() / np.log(3) == pytest.approx(0.9, abs=1e-3)
    half = mixing.mix(df, 2.0, token_budget=20_000).select(F.sum(mixing.words(F.col("text")))).first()[0]
    assert half == pytest.approx(20_000, rel=0.05)
    odd = mixing.mix(docs, 1.0)
    assert odd.columns == [*docs.columns, "mix_epoch", "mix_position"]
    assert odd.select("text").distinct().count() == docs.select("text").distinct().count()
    assert mixing.mix(nothing, 2.0).count() == 0


def test_nearest_vectors_reach_recall_and_exact_scores(spark):
    random_numbers = np.random.default_rng(10)
    centres = random_numbers.normal(size=(20, 32))
    vectors = np.concatenate([centres[np.arange(1_000) % 20] + 0.1 * random_numbers.normal(size=(1_000, 32)),
                              random_numbers.normal(size=(1_000, 32))]).astype(np.float32)
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    rows += [(5_000, None), (5_001, [0.0] * 32), (5_002, [float("nan")] * 32), (5_003, [float("inf")] * 32), (5_004, []),
             (5_005, [None] + [1.0] * 31), rows[7], (None, [1.0] * 32), (5_010, vectors[20].tolist()), (5_011, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, 5, block_rows=700).toPandas()
    assert not set(range(5_000, 5_006)) & (set(got["vec_id"]) | set(got["query_id"]))
    ids = np.append(np.arange(2_000), 5_010)
    units = np.append(vectors, vectors[20:21], axis=0).astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    hits = total = 0
    for at in np.flatnonzero(ids % 20 == 0):
        score = units @ units[at]
        best = [ids[i] for i in np.lexsort((ids, -score)) if i != at][:5]
        own = got[got["query_id"] == ids[at]].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        exact = [score[np.flatnonzero(ids == i)[0]] for i in own["vec_id"]]
        assert np.allclose(own["score"], exact, atol=1e-12)
        hits += len(set(best) & set(own["vec_id"]))
        total += 5
    assert hits / total >= 0.9
    assert neighbours.nearest(df.filter("false"), F.lit(True), 5).count() == 0


def test_toxicity_finds_unseen_inflections(spark, docs, nothing):
    chosen = random.Random(11)
    stem = "zorgul"  # made-up insult with changing ends

    def text(n: int, toxic: bool) -> str:
        words = prose(n, chosen.randint(20, 200)).split()
        for _ in range(3 * toxic):
            words.insert(chosen.randrange(len(words)), stem + "".join(chosen.choices("aeioustr", k=3)))
        return " ".join(words)

    rows = [(n, text(n, n % 4 == 0), int(n % 4 == 0)) for n in range(1_200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = toxicity.held_out("doc_id")
    assert {r[0] for r in df.filter(held).select("doc_id").collect()} == {n for n, *_ in rows if zlib.crc32(str(n).encode()) % 3 == 1}
    model = toxicity.train_on(df, df.filter(~held))
    scored = toxicity.score_toxicity(df.filter(held), model).join(df, "doc_id").toPandas()
    assert scored[scored["toxic"] == 1]["predicted"].mean() > 0.95
    assert scored[scored["toxic"] == 0]["predicted"].mean() < 0.02
    odd = toxicity.score_toxicity(docs, model).toPandas()
    assert len(odd) == len(odd_rows()) and odd["score"].between(0, 1).all()
    assert toxicity.score_toxicity(nothing, toxicity.train_on(df, df.filter("false"))).count() == 0


def test_queries_over_the_documents_table_equal_plain_computations(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tables = scale_dir("0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = lambda query: {r["doc_id"]: r for r in query(spark, tables).collect()}
    library = SentencePieceProcessor(model_proto=vocabulary_bytes("piece_bpe_32k.model"))
    sizes, secrets, personal = map(rows, (queries.document_token_counts, queries.secrets_found, queries.personal_data_found))
    groups = rows(queries.near_duplicate_groups)
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    for doc_id, text in texts.items():
        size = sizes[doc_id]
        tokens = len(library.encode(text))
        assert (size["n_bytes"], size["n_tokens"], size["over_limit"]) == (len(text.encode()), tokens, tokens > 4096)
        keys = [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert secrets[doc_id]["n_hex"] == len(keys)
        found = plain_personal_data(text)
        listed = ",".join(f"{pii.KINDS[kind]}:{start}:{end}" for start, kind, end in found)
        assert personal[doc_id]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [personal[doc_id][f"n_{kind}"] for kind in pii.KINDS] == [sum(k == n for _, k, _ in found) for n in range(4)]
        assert groups[doc_id]["fingerprint"] == f"{prints[doc_id]:016x}"
    assert len(sizes) == len(secrets) == len(personal) == len(groups) == len(texts)

    vocabulary = Tokenizer.from_str(vocabulary_bytes("byte_bpe_50k.json").decode())
    pieces = queries.packed_sequences(spark, tables).collect()
    ids = {doc_id: [*vocabulary.encode(text, add_special_tokens=False).ids, 0] for doc_id, text in texts.items()}
    assert sum(p["length"] for p in pieces) == sum(map(len, ids.values()))
    for p in pieces:
        own = ids[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        assert p["ids_crc32"] == zlib.crc32(np.array(own, dtype="<u4").tobytes())


def test_pipeline_runs_on_odd_and_empty_tables(spark, docs, nothing, scratch_dir):
    import corpus_pipeline

    for number, df in enumerate((docs, nothing)):
        for name, stage in corpus_pipeline.STAGES:
            path = os.path.join(scratch_dir, str(number), name)
            stage(spark, df, scratch_dir).write.parquet(path)
            if name != "packing":
                assert spark.read.parquet(path).columns == df.columns
            df = spark.read.parquet(path)
    assert isinstance(df.toPandas(), pd.DataFrame)
