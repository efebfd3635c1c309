"""Chat conversations as training examples, one per assistant turn.

A turn is written ``<turn:ROLE>TEXT</turn>`` with a line break after it.
Backslashes and angle brackets inside roles and texts get a backslash before them,
so no text can pass for a mark and every text can be read back.  Each
assistant turn becomes an example of its own: all turns before it as context, then the
reply, of which only the text is trained on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.texts import BLOCK_CHARS

ESCAPED = re.compile(r"([\\<>])")
UNESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn:((?:[^\\<>]|\\.)*+)>((?:[^\\<>]|\\.)*+)</turn>\n", re.DOTALL)
EXAMPLE = "conv_id string, example int, text string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return ESCAPED.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return UNESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _text(value: object) -> str:
    return value if isinstance(value, str) else ""


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Examples of conversations whose turns arrive in order, one conversation after another."""
    names = [part.split()[0] for part in EXAMPLE.split(", ")]
    rows: list[tuple] = []
    size = 0
    current, known, context, example, open_end = None, False, "", 0, False
    for batch in batches:
        for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
            conv_id = conv_id if isinstance(conv_id, str) else None
            if not known or conv_id != current:
                if open_end:
                    rows.append((current, example, context, None, None))
                current, known, context, example = conv_id, True, "", 0
            start = len(context) + len("<turn:") + len(escape(_text(role))) + 1
            context += f"<turn:{escape(_text(role))}>{escape(_text(text))}</turn>\n"
            open_end = role != "assistant"
            if not open_end:
                rows.append((current, example, context, start, len(context) - len("</turn>\n")))
                example += 1
                size += len(context)
            if size > BLOCK_CHARS:
                yield pd.DataFrame(rows, columns=names)
                rows, size = [], 0
    if open_end:
        rows.append((current, example, context, None, None))
    yield pd.DataFrame(rows, columns=names)


def training_examples(turns: DataFrame) -> DataFrame:
    """Examples ``conv_id, example, text, loss_start, loss_end`` of ``turns (conv_id, turn, role, text)``.

    The loss span holds the escaped reply, in code points of ``text``.  Turns
    after the last reply form a last example without a loss span, so no turn is lost.
    Rows of a conversation are ordered by turn, then role and text; repeated
    rows are turns of their own.  Null texts and roles are empty, null turn
    numbers come first, and rows with a null ``conv_id`` are one conversation.
    An empty table gives an empty result.

    Rows of the result stay together by conversation, in order.  A task holds
    one conversation's text at a time; examples grow with the square of its turns, as each
    repeats its context.
    """
    order = ["conv_id", "turn", "role", "text"]
    return (turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
            .select(F.col("conv_id").cast("string"), "role", "text")
            .mapInPandas(_expand, EXAMPLE).withColumn("conv_id", F.col("conv_id").cast("long")))


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, known, last = None, False, ""
    loss, loss_chars, chars = hashlib.sha256(), 0, 0

    def row() -> tuple:
        turns = read_turns(last)
        content = "".join(f"{role}\n{text}\n" for role, text in turns)
        return current, len(turns), hashlib.sha256(content.encode()).hexdigest(), loss_chars, loss.hexdigest(), chars

    for batch in batches:
        rows = []
        for conv_id, text, start, end in zip(batch["conv_id"], batch["text"], batch["loss_start"], batch["loss_end"]):
            conv_id = conv_id if isinstance(conv_id, str) else None
            if not known or conv_id != current:
                if known:
                    rows.append(row())
                current, known, loss, loss_chars, chars = conv_id, True, hashlib.sha256(), 0, 0
            last = text
            chars += len(text)
            if not pd.isna(start):
                reply = unescape(text[int(start):int(end)])
                loss.update(reply.encode())
                loss_chars += len(reply)
        yield pd.DataFrame(rows, columns=names)
    if known:
        yield pd.DataFrame([row()], columns=names)


def summarize(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from the result of ``training_examples``.

    Turns are parsed from the last example, which holds them all; replies are
    cut out by the loss spans of each.
    """
    return (examples.withColumn("conv_id", F.col("conv_id").cast("string"))
            .mapInPandas(_read_back, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
            .withColumn("conv_id", F.col("conv_id").cast("long")))
