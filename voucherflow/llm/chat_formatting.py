"""Format conversations with any chat template and find out what it did.

A template is only called, never looked into. It renders each conversation's
turns one more at a time, and what an output adds to the one before is that
turn's part. Where an output changes text that was there before, the template
rewrites history: the turns concerned are marked and not trained on, as their
text can't be told from the rest. To find a turn's own text inside its part, the
turn is also rendered with two short texts instead; the outputs differ only
where the text belongs.

Rendering every prefix whole would cost the square of a conversation's length.
So only the last ``context`` turns are rendered before each new one, and a
conversation streams through its task, however long it is.

Turns are put in order by ``turn``, then role and text, NULL first; rows that
repeat are turns of their own. A NULL text or role counts as empty. Rows without
``conv_id`` form one conversation. An empty table gives an empty result; further
columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

# Turns that a template may look back at or change.
CONTEXT = 8
TRAINED = ("assistant",)
ROWS = 1000

# The control strings of the template below, which texts can contain too.
CONTROL = re.compile(r"<(\\*/?(?:turn|text)>)")
GUARDED = re.compile(r"<\\(\\*/?(?:turn|text)>)")
WHOLE_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def guard(text: str) -> str:
    """Put a backslash into control strings, also into those that have some already."""
    return CONTROL.sub(r"<\\\1", text)


def unguard(text: str) -> str:
    return GUARDED.sub(r"<\1", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The library's own template: role and text between marks that no text can imitate."""
    return "".join([f"<turn>{guard(role)}<text>{guard(text)}</turn>\n" for role, text in turns])


class Conversation:
    """The parts of one conversation, as rows (position, role, part, loss_start, loss_end, rewritten)."""

    def __init__(self, template: Template, trained: Sequence[str], context: int):
        self.template, self.trained, self.context = template, trained, context
        self.turns: list[Turn] = []
        self.parts: list[list] = []
        self.count = 0

    def render(self, turns: Sequence[Turn]) -> str:
        return self.template(turns) if turns else ""

    def add(self, turn: Turn) -> list[list]:
        """Append a turn; return parts that no later turn can change."""
        before, after = self.render(self.turns), self.render([*self.turns, turn])
        kept = len(before) if after.startswith(before) else len(os.path.commonprefix([before, after]))
        self.take_back(len(before) - kept)
        part = [self.count, turn[0], after[kept:], None, None, False]
        if turn[0] in self.trained:
            x, y = (self.render([*self.turns, (turn[0], probe)]) for probe in "xy")
            start = len(os.path.commonprefix([x, y]))
            end = len(after) - (len(x) - start - 1)
            # Equal outputs: the template leaves this text out.
            if x != y and kept <= start <= end:
                part[3:5] = start - kept, end - kept
        self.parts.append(part)
        self.count += 1
        self.turns = [*self.turns, turn][-self.context :]
        done = self.parts[: -self.context]
        self.parts = self.parts[-self.context :]
        return done

    def take_back(self, chars: int) -> None:
        """Remove text from the end of what has been rendered so far."""
        for part in reversed(self.parts):
            if not chars:
                return
            cut = min(chars, len(part[2]))
            part[2:] = part[2][: len(part[2]) - cut], None, None, True
            chars -= cut
        if chars:
            raise ValueError("the template changes turns further back than its context")


FORMATTED = "conv_id {id}, position long, role string, part string, loss_start long, loss_end long, rewritten boolean"


def format_conversations(conversations: DataFrame, template: Template = marked_turns, trained: Sequence[str] = TRAINED, context: int = CONTEXT) -> DataFrame:
    """One row per turn. A conversation's parts, joined in order, are its formatted
    text; ``loss_start`` and ``loss_end`` tell which characters of a part to train on.

    The rows of a conversation lie in order in one partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key, rows = None, None, []
        schema = pa.schema([("conv_id", kind), ("position", pa.int64()), ("role", pa.string()), ("part", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("rewritten", pa.bool_())])
        table = lambda: pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
        for batch in batches:
            kind_rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            for conv_id, role, text in kind_rows:
                if current is None or conv_id != key:
                    if current is not None:
                        rows += [[key, *part] for part in current.parts]
                    current, key = Conversation(template, trained, context), conv_id
                rows += [[key, *part] for part in current.add((role, text))]
                if len(rows) >= ROWS:
                    yield table()
                    rows = []
        if current is not None:
            rows += [[key, *part] for part in current.parts]
        if rows:
            yield table()

    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(conversations.schema["conv_id"].dataType)
    known = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)
    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", known("role"), known("text")).mapInArrow(run, FORMATTED.format(id=conversations.schema["conv_id"].dataType.simpleString()))


class Reader:
    """Reads a conversation back from text formatted by :func:`marked_turns`."""

    def __init__(self):
        self.waiting = ""
        self.turns = self.chars = self.loss_chars = 0
        self.digest, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, part: str, loss_start: int | None, loss_end: int | None) -> None:
        self.chars += len(part)
        if loss_start is not None:
            text = unguard(part[loss_start:loss_end])
            self.loss_chars += len(text)
            self.loss.update(text.encode())
        self.waiting, at = self.waiting + part, 0
        while turn := WHOLE_TURN.match(self.waiting, at):
            self.turns, at = self.turns + 1, turn.end()
            self.digest.update(f"{unguard(turn[1])}\n{unguard(turn[2])}\n".encode())
        self.waiting = self.waiting[at:]

    def row(self) -> tuple:
        if self.waiting:
            raise ValueError(f"formatted text ends inside a turn: {self.waiting[:80]!r}")
        return self.turns, self.digest.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of all turns and of
    the text to train on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, key = None, None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types, strict=True)], names=names)
        for batch in batches:
            rows = []
            for conv_id, part, start, end in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if reader is None or conv_id != key:
                    if reader is not None:
                        rows.append((key, *reader.row()))
                    reader, key = Reader(), conv_id
                reader.read(part, start, end)
            if rows:
                yield table(rows)
        if reader is not None:
            yield table([(key, *reader.row())])

    from pyspark.sql.pandas.types import to_arrow_type

    of_id = conversations.schema["conv_id"].dataType
    kind = to_arrow_type(of_id)
    parts = format_conversations(conversations).select("conv_id", "part", "loss_start", "loss_end")
    return parts.mapInArrow(run, f"conv_id {of_id.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
