"""Chat turns as training text, from typed content parts.

A turn's content is a list of parts: text, images, audio, documents.  A visitor
flattens them in order into one text, with a placeholder for each attachment,
and records what each placeholder refers to and how many tokens it will take
once the model expands it.  The template then marks the turn, and says which
part of it the model is to learn.

Texts may hold strings that control a model, from this template or others.
They are escaped: a control string gets a `~` after its first character, and
one that has such marks already gets one more.  Taking one away gives the text
again, whatever it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>\n"

#: Control strings of common chat formats, after their first character; <|...|> covers this template's own.
_CONTROL = re.compile(r"(<)(~*)(?=\|[^|<>]*\|>|/?s>)|(\[)(~*)(?=/?INST\])|(<)(~*)(?=</?SYS>>)")

_SEGMENT = re.compile(re.escape(TURN) + r"(.*?)" + re.escape(BODY) + r"(.*)" + re.escape(END), re.S)

#: Columns of a content part.  Only `type` is needed; the others apply where the type has them.
PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"

FORMATTED = (
    "formatted string, loss_start bigint, loss_end bigint, "
    "attachments array<struct<kind: string, ref: string, at: bigint, tokens: bigint>>, attachment_tokens bigint"
)


def escaped(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "~", text)


def unescaped(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][:-1] if m[0].endswith("~") else m[0], text)


@dataclass
class Flattener:
    """Visits content parts in order and builds the text of one turn."""

    text: str = ""
    pending: str = ""  # texts in a row; together they may spell a control string
    attachments: list[dict] = field(default_factory=list)
    patch: int = 28  # pixels, each way, that become one token
    audio_rate: float = 25.0  # tokens a second
    page_tokens: int = 1024

    def visit(self, part: Mapping | None) -> None:
        """Parts that are missing add nothing; parts of an unknown type raise an error."""
        if part is not None:
            getattr(self, f"visit_{part['type']}", self.unknown)(part)

    def unknown(self, part: Mapping) -> None:
        raise ValueError(f"no content part has the type {part['type']!r}")

    def visit_text(self, part: Mapping) -> None:
        self.pending += part["text"] or ""

    def flushed(self) -> str:
        self.text, self.pending = self.text + escaped(self.pending), ""
        return self.text

    def visit_image(self, part: Mapping) -> None:
        self.attach("image", part, ceil((part["width"] or 0) / self.patch) * ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: Mapping) -> None:
        self.attach("audio", part, ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: Mapping) -> None:
        self.attach("document", part, (part["pages"] or 0) * self.page_tokens)

    def attach(self, kind: str, part: Mapping, tokens: int) -> None:
        self.attachments.append({"kind": kind, "ref": part["ref"], "at": len(self.flushed()), "tokens": tokens})
        self.text += f"<|{kind}|>"


def format_turn(role: str | None, parts: Iterable[Mapping | None] | None) -> dict:
    """One turn as the template writes it; the model learns what assistants say."""
    content = Flattener()
    for part in parts or ():
        content.visit(part)
    head, text = TURN + escaped(role or "") + BODY, content.flushed()
    start, end = len(head), len(head) + len(text)
    return {
        "formatted": head + text + END,
        "loss_start": start,
        "loss_end": end if role == "assistant" else start,
        "attachments": [a | {"at": a["at"] + start} for a in content.attachments],
        "attachment_tokens": sum(a["tokens"] for a in content.attachments),
    }


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, as they were; placeholders stay in the text."""
    role, body = _SEGMENT.fullmatch(formatted).groups()
    return unescaped(role), unescaped(body)


def text_content(text: Column) -> Column:
    """A turn's content as one text part."""
    kinds = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()]
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), *missing))


def format_turns(turns: DataFrame, content_col: str = "content") -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end, attachments, attachment_tokens) for each row.

    `turns` has conv_id, turn, role and the content, an array of PART.  A conversation's text is
    that of its turns in order.  The model learns the text from loss_start to loss_end; `at` is an
    attachment's placeholder.  Missing texts, roles and contents count as empty.
    """
    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    item = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())])
    types = [pa.string(), pa.int64(), pa.int64(), pa.list_(item), pa.int64()]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turn(r.as_py(), c.as_py()) for r, c in zip(batch["role"], batch["content"], strict=True)]
            names = list(format_turn(None, None))
            columns = [pa.array([d[name] for d in done], kind) for name, kind in zip(names, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *columns], ["conv_id", "turn", *names])

    return turns.select("conv_id", "turn", "role", F.col(content_col).alias("content")).mapInArrow(
        rows, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, {FORMATTED}"
    )


def conversation_checksums(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says, read back from format_turns, as sizes and SHA-256 digests.

    turns_sha256 covers role, line feed, text, line feed of each turn, loss_sha256 all text that the
    model learns.  Turns are read in order of `turn`, equal ones in order of their text.  A
    conversation is read turn by turn, so its length takes time but no memory.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, turns, loss, counts, done = None, sha256(), sha256(), [0, 0, 0], []

        def finished() -> tuple:
            return current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        for batch in batches:
            for row in batch.to_pylist():
                if counts[0] and row["conv_id"] != current:
                    done.append(finished())
                    turns, loss, counts = sha256(), sha256(), [0, 0, 0]
                current = row["conv_id"]
                role, text = read_turn(row["formatted"])
                learned = unescaped(row["formatted"][row["loss_start"] : row["loss_end"]])
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(row["formatted"])]
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done], schema)
                done = []
        if counts[0]:
            yield pa.RecordBatch.from_pylist([dict(zip(names, finished(), strict=True))], schema)

    columns = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    schema = to_arrow_schema(StructType([formatted.schema["conv_id"], *StructType.fromDDL(columns)]))
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        rows, f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, {columns}"
    )
