"""Encoding into SentencePiece pieces in the order of the model's merges, and decoding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendlake.llm.columns import documents, slices

SPACE = "▁"
#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 20


class PieceCoder:
    """Encodes texts as the SentencePiece library does, and decodes them without loss.

    Texts of more than ``part`` characters are cut first, only between two characters that no piece
    holds side by side. No merge reaches over such a place, so the parts have the ids of the whole.
    """

    def __init__(self, path: str, part: int = PART_CHARS) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(Path(path).read_bytes())
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model changes texts before it encodes them, so they can't be decoded without loss")
        # Only the first part of a text starts with an added space, so the model must not add its own.
        proto.normalizer_spec.add_dummy_prefix = False
        self._model, self._part = SentencePieceProcessor(model_proto=proto.SerializeToString()), part
        ids = range(self._model.get_piece_size())
        if sum(map(self._model.is_byte, ids)) < 256:
            raise ValueError("the model has no piece for each byte, so some texts can't be encoded")
        pieces = {i: self._model.id_to_piece(i) for i in ids if not (self._model.is_control(i) or self._model.is_unknown(i))}
        self._bytes = {i: bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in pieces.items()}
        self._joined = {piece[i : i + 2] for own, piece in pieces.items() if not self._model.is_byte(own) for i in range(len(piece) - 1)}

    def parts(self, text: str) -> Iterator[str]:
        """The text behind an added space, cut where no piece can cross; nothing for an empty text."""
        if not text:
            return
        text = SPACE + text.replace(" ", SPACE)
        start, end = 0, self._part
        while end < len(text):
            if text[end - 1 : end + 1] in self._joined:
                end += 1
            else:
                yield text[start:end]
                start, end = end, end + self._part
        yield text[start:]

    def encode_part(self, part: str) -> bytes:
        return np.array(self._model.encode(part), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.encode_part, self.parts(text)))

    def decode(self, ids: bytes) -> str:
        """The text that :meth:`encode` was given; its own space signs come back as spaces."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode()[1:]


@lru_cache(maxsize=2)
def piece_coder(path: str, part: int = PART_CHARS) -> PieceCoder:
    """The coder of a model file, one for each Python worker."""
    return PieceCoder(path, part)


def encoded(docs: DataFrame, model: str, part: int = PART_CHARS) -> DataFrame:
    """``doc_id``, ``n_pieces`` and ``ids`` of every whole text; null and empty texts have no piece.

    Texts of more than ``part`` characters are dealt to tasks in parts, whose ids are then joined.
    """
    texts = documents(docs)
    long = F.char_length("text") > part

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model, part)
        for batch in slices(batches):
            yield _rows(batch.column("doc_id"), [coder.encode(text) for text in batch.column("text").to_pylist()])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model, part)
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(name).to_pylist() for name in ("row", "doc_id", "text")), strict=True):
                for number, own in enumerate(coder.parts(text)):
                    yield pa.record_batch([pa.array([row]), pa.array([doc_id], pa.int64()), pa.array([number]), pa.array([own])], names=["row", "doc_id", "number", "text"])

    def encode_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model, part)
        for batch in slices(batches):
            ids = pa.array([coder.encode_part(own) for own in batch.column("text").to_pylist()], pa.binary())
            yield pa.record_batch([*(batch.column(name) for name in ("row", "doc_id", "number")), ids], names=["row", "doc_id", "number", "ids"])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (own for batch in batches for own in zip(*(batch.column(name).to_pylist() for name in ("row", "doc_id", "ids")), strict=True))
        for (_, doc_id), own in groupby(parts, lambda part: part[:2]):
            yield _rows(pa.array([doc_id], pa.int64()), [b"".join(ids for _, _, ids in own)])

    schema = "doc_id long, n_pieces long, ids binary"
    cuts = texts.where(long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, "row long, doc_id long, number long, text string")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = cuts.repartition(tasks, "row", "number").mapInArrow(encode_parts, "row long, doc_id long, number long, ids binary")
    joined = pieces.repartition(tasks, "row").sortWithinPartitions("row", "number").mapInArrow(join, schema)
    return texts.where(~long).mapInArrow(encode, schema).union(joined)


def _rows(doc_ids: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch([doc_ids, pa.array([len(own) // 4 for own in ids], pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "n_pieces", "ids"])


def decoded(rows: DataFrame, model: str) -> DataFrame:
    """The rows with the ``text`` that their ``ids`` stand for; null ids give an empty text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model)
        for batch in batches:
            texts = [coder.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("text", StringType())]))
