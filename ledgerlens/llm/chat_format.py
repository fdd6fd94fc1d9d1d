"""Render conversations as training text that parses back into the same turns.

User turns stand between ``[INST] `` and `` [/INST]``, assistant turns between
``<s>`` and ``</s>``, and turns of any other role between ``<|"role"|>`` and
``<|end|>``. Texts are rendered as they are first. The parser then reads the
result, and every turn that does not come back as it was is escaped: marks
inside it get a backslash, and backslashes before a mark or at the end are
doubled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")}
OTHER_END = "<|end|>"
_MARK = r"\[/?INST\]|</?s>|<\|"
_ESCAPABLE = re.compile(rf"(\\*)({_MARK}|\Z)")
_ESCAPED = re.compile(rf"(\\+)({_MARK}|\Z)")
_FREE_MARK = re.compile(rf"(?<!\\)(?:\\\\)*({_MARK})")
_OTHER = re.compile(r'<\|("(?:[^"\\]|\\.)*")\|>')


def escape(text: str) -> str:
    """Make every mark inside a text, and backslashes at its end, ordinary."""
    return _ESCAPABLE.sub(lambda m: m[1] * 2 + ("\\" if m[2] else "") + m[2], text)


def unescape(text: str) -> str:
    """Undo ``escape``; a text without escaped marks and without a backslash at its end stays as it is."""
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def marks_of(role: str) -> tuple[str, str]:
    """What stands before and after a turn of a role."""
    return MARKS.get(role) or (f"<|{json.dumps(role)}|>", OTHER_END)


def parse(rendered: str) -> list[tuple[str, int, int]]:
    """Role, and begin and end of the escaped text, of each turn; text that breaks the grammar raises ValueError."""
    turns, at = [], 0
    while at < len(rendered):
        role = next((r for r, (start, _) in MARKS.items() if rendered.startswith(start, at)), None)
        if role is None:
            if not (other := _OTHER.match(rendered, at)):
                raise ValueError(f"no turn starts at {at}")
            role = json.loads(other[1])
        start, stop = marks_of(role)
        begin = at + len(start)
        mark = _FREE_MARK.search(rendered, begin)
        end = mark.start(1) - (len(stop) - len(stop.lstrip())) if mark else -1
        if end < begin or not rendered.startswith(stop, end):
            raise ValueError(f"the turn at {at} does not end")
        turns.append((role, begin, end))
        at = end + len(stop)
    return turns


def _comes_back(role: str, text: str, shown: str) -> bool:
    start, stop = marks_of(role)
    rendered = start + shown + stop
    try:
        return [(r, unescape(rendered[a:b])) for r, a, b in parse(rendered)] == [(role, text)]
    except ValueError:
        return False


def render(turns: list[tuple[str, str]]) -> str:
    """The conversation as one string, with as few escaped turns as the parser allows."""
    shown = [text for _, text in turns]
    while True:
        wrong = [k for k, (role, text) in enumerate(turns) if not _comes_back(role, text, shown[k])]
        if not wrong:
            return "".join(start + text + stop for (start, stop), text in zip((marks_of(role) for role, _ in turns), shown, strict=True))
        for k in wrong:
            if shown[k] != turns[k][1]:
                raise ValueError("an escaped turn does not parse back")
            shown[k] = escape(shown[k])


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: id, formatted text, and loss_spans over the assistant's texts.

    Turns stand in the order of their number, then role, then text; null
    numbers come first, and repeated rows are repeated turns. A null role or
    text is empty. Spans are begin and end in code points of ``formatted``. A
    conversation is one string and has to fit in a task's memory. Other
    columns are ignored.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(F.col(role_column), F.lit("")).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns")).select("id", "turns.role", "turns.text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render(list(zip(roles, own, strict=True))) for roles, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            spans = [[{"begin": a, "end": b} for role, a, b in parse(text) if role == "assistant"] for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))], ["id", "formatted", "loss_spans"])

    id_type = turns.schema[id_column].dataType.simpleString()
    return grouped.mapInArrow(run, f"id {id_type}, formatted string, loss_spans array<struct<begin: long, end: long>>").withColumnRenamed("id", id_column)


def read_conversations(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Read formatted conversations back: id, turns (role, text), loss_text under the loss spans, and formatted_chars."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            turns = [[{"role": role, "text": unescape(text[a:b])} for role, a, b in parse(text)] for text in texts]
            loss = ["".join(unescape(text[s["begin"] : s["end"]]) for s in spans) for text, spans in zip(texts, batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(loss, pa.string()), pa.array([len(x) for x in texts], pa.int64())], ["id", "turns", "loss_text", "formatted_chars"])

    id_type = formatted.schema[id_column].dataType.simpleString()
    return formatted.select(F.col(id_column).alias("id"), "formatted", "loss_spans").mapInArrow(run, f"id {id_type}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long").withColumnRenamed("id", id_column)
