r"""Conversations as training text: marked turns, placeholders for attachments, and a loss mask.

A turn becomes ``<|turn|>role<|says|>content<|end|>``. Control strings that occur in a role or a text
get a backslash behind their first character, so no text can end its own turn. Where a text has such
backslashes already it gets one more, so taking one away restores every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What control strings of common templates begin with, and how they go on: <|...|>, <s>, [INST], <<SYS>>.
_HEADS, _TAILS = r"[<\[]", r"\||/?s>|/?INST\]|/?SYS>>"
_CONTROL = re.compile(rf"({_HEADS})(\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"({_HEADS})\\(\\*)(?={_TAILS})")
_PARTS = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*)<\|end\|>", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(image|audio|document)\|>")

CONTENT = "array<struct<kind: string, text: string, uri: string, width: long, height: long, seconds: double, pages: long>>"
_FORMATTED = "conv_id long, turn long, formatted string, loss array<struct<start: long, end: long>>, attachments array<struct<kind: string, uri: string, n_tokens: long, at: long>>"
_SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escaped(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@dataclass(frozen=True)
class Expansion:
    """How many tokens a model puts in an attachment's place; what has no size gets one token."""

    pixels_per_patch: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024


@dataclass
class Flattened:
    """The content of a turn, built by visiting its parts in order.

    Neighbouring texts are joined before they are escaped: a control string may be spread over them.
    Parts of any other kind count as texts.
    """

    expansion: Expansion
    start: int = 0
    pieces: list[str] = field(default_factory=list)
    texts: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _waiting: list[str] = field(default_factory=list)

    def visit(self, parts: Sequence[Mapping | None]) -> Flattened:
        visitors = {"image": self._image, "audio": self._audio, "document": self._document}
        for part in parts:
            if part is not None:
                visitors.get(part["kind"], self._text)(part)
        self._close_text()
        return self

    def _text(self, part: Mapping) -> None:
        self._waiting.append(part["text"] or "")

    def _image(self, part: Mapping) -> None:
        patches = [ceil((part[side] or 0) / self.expansion.pixels_per_patch) for side in ("width", "height")]
        self._attach(part, patches[0] * patches[1])

    def _audio(self, part: Mapping) -> None:
        self._attach(part, ceil((part["seconds"] or 0) * self.expansion.tokens_per_second))

    def _document(self, part: Mapping) -> None:
        self._attach(part, (part["pages"] or 0) * self.expansion.tokens_per_page)

    def _attach(self, part: Mapping, n_tokens: int) -> None:
        self._close_text()
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "n_tokens": max(1, n_tokens), "at": self.start})
        self._add(f"<|{part['kind']}|>")

    def _close_text(self) -> None:
        text = escaped("".join(self._waiting))
        self._waiting.clear()
        if text:
            self.texts.append({"start": self.start, "end": self.start + len(text)})
            self._add(text)

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.start += len(piece)


def text_content(text: Column) -> Column:
    """The content of a turn that consists of one text."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text"), text, *[nothing] * 5)).cast(CONTENT)


def formatted(turns: DataFrame, learned: Sequence[str] = ("assistant",), expansion: Expansion | None = None) -> DataFrame:
    """One row for each row of ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``content``.

    ``content`` is an array of typed parts as in ``CONTENT``. ``loss`` has the spans of ``formatted``,
    in characters, that a model learns to write: the texts of the ``learned`` roles. ``attachments``
    lists what each placeholder stands for, the tokens it takes, and its place. Null roles, contents
    and texts count as empty. Turns are rows of their own, so a conversation may have any length.
    """
    sizes = expansion or Expansion()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, losses, attachments = [], [], []
            for role, content in zip(batch.column("role").to_pylist(), batch.column("content").to_pylist(), strict=True):
                head = f"{TURN}{escaped(role or '')}{SAYS}"
                found = Flattened(sizes, len(head)).visit(content or [])
                texts.append("".join([head, *found.pieces, END]))
                losses.append(found.texts if role in learned else [])
                attachments.append(found.attachments)
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            attachment = pa.struct([("kind", pa.string()), ("uri", pa.string()), ("n_tokens", pa.int64()), ("at", pa.int64())])
            columns = [batch.column("conv_id"), batch.column("turn"), pa.array(texts, pa.string()), pa.array(losses, pa.list_(span)), pa.array(attachments, pa.list_(attachment))]
            yield pa.record_batch(columns, names=["conv_id", "turn", "formatted", "loss", "attachments"])

    rows = turns.select(*[F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")], "role", F.col("content").cast(CONTENT).alias("content"))
    return rows.mapInArrow(write, _FORMATTED)


def read_turn(text: str) -> tuple[str, list[tuple[str, str | None]]]:
    """The role of a formatted turn and its parts: ``("text", text)``, or an attachment's kind and None."""
    match = _PARTS.fullmatch(text)
    if match is None:
        raise ValueError(f"not a formatted turn: {text[:80]!r}")
    found = _PLACEHOLDER.split(match[2])
    parts = [("text", unescaped(piece)) if i % 2 == 0 else (piece, None) for i, piece in enumerate(found)]
    return unescaped(match[1]), [part for part in parts if part[1] != ""]


class _Summary:
    """Running checksums of one conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self._conv_id, self._turns, self._loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self._n_turns = self._loss_chars = self._chars = 0

    def add(self, text: str, loss: Sequence[Mapping]) -> None:
        role, parts = read_turn(text)
        said = "".join(part or "" for _, part in parts)
        self._turns.update(f"{role}\n{said}\n".encode())
        for span in loss:
            learned = unescaped(text[span["start"] : span["end"]])
            self._loss.update(learned.encode())
            self._loss_chars += len(learned)
        self._n_turns += 1
        self._chars += len(text)

    def row(self) -> tuple:
        return self._conv_id, self._n_turns, self._turns.hexdigest(), self._loss_chars, self._loss.hexdigest(), self._chars


def summarised(turns: DataFrame) -> DataFrame:
    """Sizes and checksums of the conversations that formatted turns hold, as read back from them.

    They tell whether a written corpus still says what its source says. Turns count in ascending
    order, those without a number first and those with the same number by their text. Rows stream
    through sorted, so memory doesn't grow with a conversation.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = [column.split()[0] for column in _SUMMARY.split(", ")]
        last: tuple[int | None, _Summary] | None = None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for batch in batches:
            done = []
            for conv_id, text, loss in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "formatted", "loss")), strict=True):
                if last is None or last[0] != conv_id:
                    if last:
                        done.append(last[1].row())
                    last = (conv_id, _Summary(conv_id))
                last[1].add(text, loss)
            if done:
                yield batch_of(done)
        if last:
            yield batch_of([last[1].row()])

    rows = turns.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(read, _SUMMARY)
