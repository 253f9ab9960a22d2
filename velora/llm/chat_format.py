"""Chat formatting: a finite-state machine over roles writes conversations as training text.

A declarative template names, for each role, the control strings around a turn,
whether its text carries the loss, and the roles that may follow. Rows stream
through in turn order, one conversation after the other, so that memory follows
a single turn, however long a conversation is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = object()


@dataclass(frozen=True)
class Turn:
    """How a role's turns are written: control strings around the text, its loss, and what may follow."""

    opening: str
    closing: str
    loss: bool
    next: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    turns: dict[str, Turn]
    first: tuple[str, ...]
    #: Control strings around the role name of a turn whose role the template doesn't name.
    other: tuple[str, str] = ("<<ROLE>>", "<</ROLE>>")

    @property
    def controls(self) -> list[str]:
        found = {c.strip() for t in self.turns.values() for c in (t.opening, t.closing)} | {*self.other}
        return sorted(found - {""}, key=len, reverse=True)

    def escape(self, text: str) -> str:
        """Put one more backslash into whatever reads as a control string."""
        return re.sub(self._escaped(r"\\*"), lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return re.sub(self._escaped(r"\\+"), lambda m: m[0][0] + m[0][2:], text)

    def _escaped(self, slashes: str) -> str:
        return "|".join(re.escape(c[0]) + slashes + re.escape(c[1:]) for c in self.controls)


INSTRUCT = Template(
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>", loss=False, next=("user",)),
        "user": Turn("[INST] ", " [/INST]", loss=False, next=("assistant",)),
        "assistant": Turn("<s>", "</s>", loss=True, next=("user",)),
    },
    first=("system", "user"),
)


def segments_of(role: str | None, text: str, template: Template) -> list[tuple[str, bool]]:
    """The (text, loss) segments of one turn."""
    turn = template.turns.get(role)
    if turn:
        return [(turn.opening, False), (template.escape(text), turn.loss), (turn.closing, False)]
    before, after = template.other
    return [(before + template.escape(role or "") + after, False), (template.escape(text), False), (before + after, False)]


def _format(template: Template):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, segment = object(), START, 0
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    current, state, segment = conv, START, 0
                allowed = template.first if state is START else template.turns[state].next if state in template.turns else ()
                valid, state = role in allowed, role
                for piece, loss in segments_of(role, text or "", template):
                    out.append((conv, segment, piece, loss, valid))
                    segment += 1
            columns = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(c, t)
                    for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()))
                ],
                ["conv_id", "segment", "text", "loss", "valid"],
            )

    return run


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Segments (conv_id, segment, text, loss, valid) of all conversations, three for each turn.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The
    segments of a conversation lie in one partition, in order, and joined give
    its training text. ``valid`` tells whether the turn's role may stand there.
    Turns with equal or NULL numbers follow each other by role and text (NULL
    first); a NULL text counts as empty. A role that the template doesn't name,
    NULL included, is written out and carries no loss. Control strings inside
    texts are escaped reversibly. Rows without a conv_id form one conversation.
    """
    return (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            "turn",
            F.col("role").cast("string").alias("role"),
            F.col("text").cast("string").alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_format(template), "conv_id long, segment long, text string, loss boolean, valid boolean")
    )


def read_turn(opening: str, text: str, template: Template) -> tuple[str, str]:
    """Role and text of a turn from its first two segments."""
    for role, turn in template.turns.items():
        if opening == turn.opening:
            return role, template.unescape(text)
    before, after = template.other
    return template.unescape(opening.removeprefix(before).removesuffix(after)), template.unescape(text)
