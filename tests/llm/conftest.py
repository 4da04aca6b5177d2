"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts with copies, shared passages, nulls, empty and long texts, and a repeated row."""
    draw = random.Random(7)
    passages = ["".join(draw.choices("ab cdé\n", k=draw.randint(60, 260))) for _ in range(8)]
    texts = ["".join(draw.choice(passages)[draw.randint(0, 40) :] for _ in range(draw.randint(0, 5))) for _ in range(120)]
    texts += [None, "", " ", "one", "é" * 300, "a" * 5000, "<|endoftext|> x", "Word  with\n\n spaces "]
    return [*enumerate(texts), (5, texts[5]), (None, "no id"), (None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    frame = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, kept string, slot int")
    return frame.repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
