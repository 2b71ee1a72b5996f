"""Chat conversations as training text that can be read back exactly.

Each turn stands between an opening and a closing mark.  The text is read back with the template's
grammar and compared with the turns it came from; turns that do not survive are escaped, and the
text is read again, until both are identical.  Escaping puts a backslash into control strings
(``[INST]`` becomes ``[\\INST]``), and one more where there are some already, so it can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkveil.llm.groups import ready

Turn = tuple[str, str]

#: Opening and closing marks of the usual roles; others are named in the mark.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
ROLE_OF = {mark: role for role, (mark, _) in MARKS.items()}
CONTROL = re.compile(r"</?s>|<</?SYS>>|\[/?INST\]|\[/?ROLE(?: [^\[\]\s]*)?\]")
_TAILS = r"(?:/?s>|</?SYS>>|/?INST\]|/?ROLE[ \]])"
TO_ESCAPE, ESCAPED = re.compile(rf"([<\[])(\\*{_TAILS})"), re.compile(rf"([<\[])\\(\\*{_TAILS})")
#: Text of one conversation that is held and returned as one row.
PART_CHARS = 4_000_000


def escape(text: str) -> str:
    return TO_ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def render(turn: Turn, escaped: bool) -> tuple[str, str, str]:
    """A turn's opening, text and closing."""
    role, text = turn
    first, last = MARKS.get(role) or (f"[ROLE {quote(role, safe='')}]", "[/ROLE]")
    return first + " ", escape(text) if escaped else text, " " + last


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted text, or None if it does not follow the grammar.

    turns := (opening " " text " " closing)*, where text holds no control string.
    """
    turns, at = [], 0
    marks = CONTROL.finditer(formatted)
    for first in marks:
        last = next(marks, None)
        if last is None or first.start() != at:
            return None
        role = ROLE_OF.get(first[0]) or (unquote(first[0][6:-1]) if first[0].startswith("[ROLE ") else None)
        text = formatted[first.end() : last.start()]
        if role is None or last[0] != (MARKS.get(role) or ("", "[/ROLE]"))[1] or len(text) < 2 or text[0] + text[-1] != "  ":
            return None
        turns.append((role, unescape(text[1:-1])))
        at = last.end()
    return turns if at == len(formatted) else None


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of the turns, and the ranges of assistants' texts in it (the loss mask)."""
    escaped: set[int] = set()
    while True:
        pieces, loss, at = [], [], 0
        for i, turn in enumerate(turns):
            first, text, last = render(turn, i in escaped)
            if turn[0] == "assistant":
                loss.append((at + len(first), at + len(first) + len(text)))
            pieces += [first, text, last]
            at += len(first) + len(text) + len(last)
        formatted = "".join(pieces)
        if parse(formatted) == turns:
            return formatted, loss
        wrong = {i for i, t in enumerate(turns) if i not in escaped and parse("".join(render(t, False))) != [t]}
        if not wrong:
            raise ValueError("turns cannot be formatted reversibly")
        escaped |= wrong


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Rows ``conv_id, part, formatted, loss`` from rows ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, then role and text, so ties have one order; repeated rows are turns
    of their own.  Null roles and texts count as empty, and a null ``conv_id`` is a conversation.  A
    conversation of more than ``PART_CHARS`` characters comes in several parts, cut between turns;
    joined in order they are its text.  ``loss`` holds the assistants' texts as start and end in the part.
    Rows of one partition follow one another by conversation and part.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Turn] = []
        chars, part, current, begun = 0, 0, None, False
        rows: list[tuple] = []

        def flush() -> None:
            formatted, loss = format_turns(held)
            rows.append((current, part, formatted, [{"start": a, "end": b} for a, b in loss]))
            held.clear()

        for batch in batches:
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if begun and (conv != current or chars > PART_CHARS):
                    flush()
                    part, chars = (part + 1 if conv == current else 0), 0
                current, begun = conv, True
                held.append((role, text))
                chars += len(text)
                if len(rows) >= 1000 or chars > PART_CHARS and rows:
                    yield _batch(rows)
                    rows.clear()
        if begun:
            flush()
            yield _batch(rows)

    ready(conversations)
    turns = conversations.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


FORMATTED = "conv_id long, part int, formatted string, loss array<struct<start:long,end:long>>"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    types = {"conv_id": pa.int64(), "part": pa.int32(), "formatted": pa.string(), "loss": span}
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of :func:`format_conversations` holds, read from the text alone: one row per conversation.

    ``turns_sha256`` digests role, line feed, text, line feed of each turn; ``loss_sha256`` the texts under
    the loss mask.  Must follow the formatting without a shuffle between, as parts are digested in order.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["part"] == 0:
                    if state:
                        done.append(_digests(current, *state))
                    current, state = row["conv_id"], (hashlib.sha256(), hashlib.sha256(), [0, 0, 0])
                turns, loss, counts = state
                for role, text in parse(row["formatted"]) or []:
                    turns.update(f"{role}\n{text}\n".encode())
                    counts[0] += 1
                for span in row["loss"]:
                    text = unescape(row["formatted"][span["start"] : span["end"]])
                    loss.update(text.encode())
                    counts[1] += len(text)
                counts[2] += len(row["formatted"])
            yield pa.RecordBatch.from_pylist(done, DIGESTS)
        if state:
            yield pa.RecordBatch.from_pylist([_digests(current, *state)], DIGESTS)

    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def _digests(conv_id: int | None, turns: "hashlib._Hash", loss: "hashlib._Hash", counts: list[int]) -> dict:
    return dict(zip(DIGESTS.names, (conv_id, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])))
