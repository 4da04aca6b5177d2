"""Each stage of the corpus pipeline on odd rows, and all of them in turn."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars int, `meta.lang` string"
SHARED = "a passage that two documents have in common, long enough to be cut from the later one of them, word for word"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A made-up corpus: nulls, empty texts, exact copies, a shared passage and a row without an id."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [None, "", " ", "Same text here", "same text here", f"first {SHARED} one", f"second and quite other words before {SHARED} two and more words after it", "x " * 3000]
    rows = [(i, text, None, None if text is None else len(text), "x") for i, text in enumerate(texts)] + [(None, "no id", "en", 5, "y")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0, 0), (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_decide(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns
        texts[name] = sorted((row.doc_id is None, row.doc_id or 0, row.text) for row in kept.collect())
        assert stage(spark, docs.limit(0), corpus).count() == 0
    assert len(texts["toxicity"]) == 9
    assert len(texts["exact copies"]) == 7
    assert [i for _, i, _ in texts["near copies"]] == [0, 3, 5, 6, 7, 0]
    cut = next(text for _, i, text in texts["repeated passages"] if i == 6)
    assert cut.startswith("second") and SHARED not in cut


def test_all_stages_in_turn(spark, corpus):
    found = corpus_pipeline.run(spark, corpus).collect()
    assert {row.doc_id for row in found} >= {3, 5, 6, 7} or {row.doc_id for row in found} >= {4, 5, 6, 7}
    ends = {}
    for row in sorted(found, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0) and row.length > 0
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048
