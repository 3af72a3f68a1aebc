"""Conversations as training text, with the places of every turn and of what the model should learn.

A template is any function from a list of turns to a text; nothing is known
about how it works.  It is run on one more turn at a time.  Where the new
output begins with the one before, the rest is the new turn.  Where it doesn't,
the template has rewritten what it had said, and no place in the text can be
trusted.  The text of an assistant turn is found in the same way: two outputs
that differ in one letter of it show where it begins and what follows it.

The work for a conversation grows with the square of its turns, as a template
can only be asked for whole outputs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Span = tuple[int, int]

START, END, LINE_END = "<|im_start|>", "<|im_end|>", "<|n|>"
#: Roles whose texts are learned.
LEARNED = ("assistant",)


def escape(text: str) -> str:
    """The text without ``<|``, which only the template writes: a backslash goes between, one more if some are there."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: Turns) -> str:
    """A template that marks where turns begin and end; :func:`read_turns` reads it back exactly."""
    return "".join(f"{START}{escape(role).replace(chr(10), LINE_END)}\n{escape(text)}{END}\n" for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns that :func:`marked_turns` has written."""
    parts = (part.removesuffix(f"{END}\n").split("\n", 1) for part in formatted.split(START)[1:])
    return [(unescape(role.replace(LINE_END, "\n")), unescape(text)) for role, text in parts]


def text_place(render: Callable[[Turns], str], turns: Turns, before: str, whole: str) -> Span:
    """Where the last turn's text stands in ``whole``; ``before`` is the output without that turn."""
    *earlier, (role, _) = turns
    one, other = (render([*earlier, (role, letter)])[len(before):] for letter in "01")
    start = len(commonprefix([one, other]))
    return len(before) + start, len(whole) - (len(one) - start - 1)


def places(render: Callable[[Turns], str], turns: Turns) -> tuple[str, list[Span], list[Span], int | None]:
    """(output, place of each turn, places of learned texts, first turn that rewrote earlier output or None)."""
    whole, spans, learned = render([]), [], []
    for k, (role, _) in enumerate(turns):
        before, whole = whole, render(turns[:k + 1])
        if not whole.startswith(before):
            return render(turns), [], [], k
        spans.append((len(before), len(whole)))
        if role in LEARNED:
            learned.append(text_place(render, turns[:k + 1], before, whole))
    return whole, spans, learned, None


SPANS = "array<struct<start:bigint,end:bigint>>"


def formatted(conversations: DataFrame, render: Callable[[Turns], str] = marked_turns) -> DataFrame:
    """(conv_id, formatted, turns, learned, rewritten) of every row of (conv_id, turns).

    Places are counted in characters, their ends left out.  ``rewritten`` is
    the first turn, from 0, at which the template changed its earlier output;
    such a conversation has no places, so nothing of it is learned by mistake.
    A conversation without turns is what the template makes of none.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [places(render, [(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            texts, turns, learned, rewritten = zip(*found, strict=True) if found else ((), (), (), ())
            pairs = [pa.array([[{"start": a, "end": b} for a, b in row] for row in column], spans) for column in (turns, learned)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()), *pairs, pa.array(rewritten, pa.int64())],
                ["conv_id", "formatted", "turns", "learned", "rewritten"])

    rows = conversations.select("conv_id", "turns")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(work, f"conv_id {kind}, formatted string, turns {SPANS}, learned {SPANS}, rewritten long")


def read_back(rows: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns, learned) as texts again, from the output of :func:`formatted` with the default template."""
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": role, "text": text} for role, text in read_turns(t)] for t in texts]
            learned = [[unescape(t[s["start"]:s["end"]]) for s in spans]
                       for t, spans in zip(texts, batch.column("learned").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("formatted"), pa.array(turns, turn), pa.array(learned, pa.list_(pa.string()))],
                ["conv_id", "formatted", "turns", "learned"])

    rows = rows.select("conv_id", "formatted", "learned")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(
        work, f"conv_id {kind}, formatted string, turns array<struct<role:string,text:string>>, learned array<string>")


def digests(conversations: DataFrame) -> DataFrame:
    """Each formatted conversation read back: its turns, what is learned of it, and its length."""
    back = read_back(formatted(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
