"""Removal of documents whose texts are equal but for the case of A-Z."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.columns import text_or_empty


def _lowered(text: Column) -> Column:
    """``text`` with A-Z as a-z and all other letters as they are."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _hashed(docs: DataFrame) -> DataFrame:
    lowered = docs.select("*", _lowered(text_or_empty()).alias("lowered"))
    return lowered.withColumns({"digest": F.unhex(F.md5("lowered")), "text_sha256": F.sha2("lowered", 256)})


def _groups(hashed: DataFrame, keep: str) -> DataFrame:
    """One row for each different text: rows meet by their 128-bit hash, then compare bytes."""
    stays = {"smallest": F.min, "largest": F.max}[keep]("doc_id")
    grouped = hashed.groupBy("digest", "lowered", "text_sha256").agg(stays.alias("keep_id"), F.count("*").alias("group_size"))
    return grouped.drop("lowered")


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Every document with the ``keep_id`` of the copy that stays in its group of equal texts.

    ``keep`` says whether the ``smallest`` or the ``largest`` id stays. A null text equals an empty
    one. Copies collapse before the shuffle, so a text may recur any number of times. Rows without
    an id never stay if a copy has one. Rows that repeat the id that stays are all ``kept``;
    :func:`without_exact_duplicates` returns one of them.
    """
    hashed = _hashed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    rows = hashed.select("doc_id", "digest", "text_sha256")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return rows.join(_groups(hashed, keep), ["digest", "text_sha256"]).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def without_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of ``docs`` for each different text, with all its columns as they were."""
    row = docs.select(F.col("doc_id"), F.col("text"), F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    hashed = _hashed(row)
    groups = _groups(hashed, keep).drop("group_size")
    stays = hashed.select("doc_id", "row", "digest", "text_sha256").join(groups, ["digest", "text_sha256"])
    return stays.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).dropDuplicates(["digest", "text_sha256"]).select("row.*")
