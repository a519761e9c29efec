r"""Render conversations for chat training, with a template that can always be read back.

A user's turn is ``[INST] text [/INST]``, a system's ``[SYS] text [/SYS]``, an assistant's
``<s>text</s>``, and any other role's ``[ROLE name] text [/ROLE]``. A text may hold such marks
itself. So every rendered turn is read by the same parser that reads training data; if the role
and text that come back differ from the source, the text is rendered again with a backslash
before each backslash and bracket. The parser takes those backslashes away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Role -> marks before and after its text.
MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")}
_OTHER = "[ROLE {}] ", " [/ROLE]"
_TURN = re.compile(
    "|".join(rf"{re.escape(a)}(?P<{role}>(?:[^\\]|\\.)*?){re.escape(b)}" for role, (a, b) in MARKS.items())
    + r"|\[ROLE (?P<name>(?:[^\\\]]|\\.)*)\] (?P<other>(?:[^\\]|\\.)*?) \[/ROLE\]", re.DOTALL)
_ESCAPED = re.compile(r"\\([\\<\[\]])")


def escape(text: str) -> str:
    return re.sub(r"[\\<\[\]]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(rendered: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text and the text's place (start, end) of each turn; raises ValueError where no turn starts."""
    at = 0
    while at < len(rendered):
        turn = _TURN.match(rendered, at)
        if turn is None:
            raise ValueError(f"no turn at {at}")
        group = turn.lastgroup
        role = unescape(turn["name"]) if group == "other" else group
        yield role, unescape(turn[group]), *turn.span(group)
        at = turn.end()


def render(role: str | None, text: str | None) -> str:
    """One turn, escaped if it would not read back as it is. Null roles and texts count as empty."""
    role, text = role or "", text or ""
    before, after = MARKS.get(role) or (_OTHER[0].format(escape(role)), _OTHER[1])
    plain = before + text + after
    first = _TURN.match(plain)
    if first and first.end() == len(plain) and [t[:2] for t in parse(plain)] == [(role, text)]:
        return plain
    escaped = before + escape(text) + after
    if [t[:2] for t in parse(escaped)] != [(role, text)]:
        raise ValueError(f"turn of {role!r} does not read back")
    return escaped


def formatted_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text") -> DataFrame:
    """``conv_id, turn, formatted`` for each row. A conversation's training text is its turns joined in order."""
    @F.pandas_udf("string")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([render(r, t) for r, t in zip(roles, texts)], dtype=object)

    return turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        formatted(F.col(role_col), F.col(text_col)).alias("formatted"))


class _Digest:
    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        self.chars += len(formatted)
        for role, text, _, _ in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if role == "assistant":
                self.loss_chars += len(text)
                self.loss.update(text.encode())


def read_back(formatted: DataFrame) -> DataFrame:
    """What the parser recovers from ``formatted_turns``, one row per conversation.

    ``n_turns``; ``turns_sha256`` over role, line break, text, line break of each turn;
    ``loss_chars`` and ``loss_sha256`` over the assistant's texts, on which a model is trained;
    and ``formatted_chars``. Turns with equal numbers, repeated rows included, all count, in the
    order of their rendered text; null numbers come first, and null ids are one conversation.
    Sorted turns are streamed, so a very long conversation is never held in memory.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            key_type, rows = batch.schema.field("conv_id").type, []
            for key, text in zip(batch.column("conv_id").to_pylist(), batch.column("formatted").to_pylist()):
                if digest is None or key != current:
                    if digest is not None:
                        rows.append((current, digest))
                    current, digest = key, _Digest()
                digest.add(text)
            yield _rows(rows, key_type)
        if digest is not None:
            yield _rows([(current, digest)], key_type)

    def _rows(done: list[tuple[object, _Digest]], key_type: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([k for k, _ in done], key_type)]
        columns += [pa.array([getattr(d, c) for _, d in done], pa.int64()) for c in ("turns", "loss_chars", "chars")]
        columns += [pa.array([getattr(d, c).hexdigest() for _, d in done], pa.string()) for c in ("all", "loss")]
        return pa.RecordBatch.from_arrays([columns[i] for i in (0, 1, 4, 2, 5, 3)], names)

    order = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return order.select("conv_id", "formatted").mapInArrow(
        digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
