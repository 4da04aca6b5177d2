"""Classifiers by held-out accuracy, fingerprints by true similarity, and placement."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from spendlake.llm import placement, quality, toxicity, weighted

#: Made-up words; the last three stand for insults.
WORDS = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "ame") for b in ("um", "or", "ix", "ena", "ut", "is")]
INSULTS = ["grumblet", "snorkwit", "flobbers"]


def texts_with(draw, n, extra):
    out = []
    for i in range(n):
        words = draw.choices(WORDS, k=draw.randint(5, 60))
        if i % 4 == 0:
            words.insert(draw.randint(0, len(words)), draw.choice(extra))
        out.append(" ".join(words))
    return out, [int(i % 4 == 0) for i in range(n)]


def test_toxic_texts_and_spans(spark, docs):
    draw = random.Random(1)
    tagger = toxicity.fitted(*texts_with(draw, 400, INSULTS))
    texts, labels = texts_with(draw, 200, INSULTS)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in toxicity.scored(frame, tagger).collect():
        assert (row.score >= 0.7) == bool(labels[row.doc_id])
        if labels[row.doc_id]:
            assert [texts[row.doc_id][span.start : span.end] in INSULTS for span in row.spans] == [True]
    kept = toxicity.without_toxic(docs, tagger)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_marginals_match_all_label_sequences():
    draw = np.random.default_rng(6)
    for n in range(1, 9):
        own, bias, pairs = draw.normal(0, 2, n), -0.7, draw.normal(0, 1, (2, 2))
        tagger, mass = toxicity.Tagger({}, bias, tuple(map(tuple, pairs.tolist()))), np.zeros((n, 2))
        for labels in product((0, 1), repeat=n):
            energy = sum(label * (x + bias) for label, x in zip(labels, own, strict=True)) + sum(pairs[a, b] for a, b in pairwise(labels))
            mass[np.arange(n), labels] += np.exp(energy)
        assert np.allclose(tagger.marginals(own.tolist()), np.log(mass[:, 1] / mass[:, 0]))


def test_words_far_from_any_cue_have_settled():
    tagger = toxicity.Tagger({}, -3.0, ((1.5, -1.5), (-1.5, -0.5)))
    highest = [tagger.marginals([0.0] * n).max() for n in (64, 65, 5000)]
    assert np.allclose(highest, highest[0], rtol=0, atol=1e-12)


def test_rejecting_keeps_columns_with_dots(spark, no_docs):
    frame = spark.createDataFrame([(1, None, "a"), (2, "", "b")], "doc_id long, text string, `meta.lang` string")
    tagger = toxicity.fitted([], [])
    assert sorted(map(tuple, toxicity.without_toxic(frame, tagger).collect())) == [(1, None, "a"), (2, "", "b")]
    assert toxicity.without_toxic(no_docs, tagger).count() == 0


def test_a_tagger_without_examples_scores_all_texts(docs):
    assert all(0 <= row.score < 0.7 for row in toxicity.scored(docs, toxicity.fitted([], [])).collect())


def test_grades_in_order(spark, docs):
    draw = random.Random(2)
    grades = [draw.randint(0, 3) for _ in range(600)]
    texts = [" ".join(draw.choice(WORDS) if draw.random() < grade / 3 else "@@##" for _ in range(40)) for grade in grades]
    grader = quality.fitted(texts[:400], grades[:400])
    assert np.all(np.diff(grader.thresholds) > 0)
    found = quality.graded(spark.createDataFrame(list(enumerate(texts[400:])), "doc_id long, text string"), grader, wanted=2).collect()
    assert np.mean([round(row.expected_grade) == grades[400 + row.doc_id] for row in found]) > 0.85
    assert np.mean([row.selected == (grades[400 + row.doc_id] >= 2) for row in found]) > 0.9
    assert quality.graded(docs, grader).count() == docs.count()


def test_texts_without_white_space_are_graded_whole(spark):
    draw = random.Random(3)
    grades = [draw.randint(0, 1) for _ in range(300)]
    texts = ["x" * 64 + "".join(draw.choice(WORDS if grade else ["@@##", "#@"]) for _ in range(40)) for grade in grades]
    grader = quality.fitted(texts[:200], grades[:200])
    found = quality.graded(spark.createDataFrame(list(enumerate(texts[200:])), "doc_id long, text string"), grader).collect()
    assert all(row.selected == bool(grades[200 + row.doc_id]) for row in found)


def test_signatures_estimate_the_similarity():
    draw, errors = np.random.default_rng(0), []
    for _ in range(40):
        a = draw.zipf(1.3, 300) % 200
        b = np.concatenate([a[: draw.integers(0, 300)], draw.zipf(1.3, 150) % 200])
        first, second = Counter(a.tolist()), Counter(b.tolist())
        true = sum((first & second).values()) / sum((first | second).values())
        errors.append(weighted.likeness(*(weighted.signature(" ".join(map(str, own))) for own in (a, b))) - true)
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.08


def test_long_texts_without_a_common_word_are_unlike():
    first, second = (weighted.signature(" ".join(f"{name}{i}" for i in range(50_000))) for name in "ab")
    assert weighted.likeness(first, second) < 0.04


def test_each_text_meets_the_next(spark, no_docs):
    texts = [None, "", "abc def", "ghi", "jklm nopq rstu", "jklm nopq rstu"]
    found = sorted(weighted.compared(spark.createDataFrame([(10 * i, text) for i, text in enumerate(texts)], "doc_id long, text string")).collect())
    known = [text or "" for text in texts]
    halves = [(a, len(a) // 2, b) for a, b in zip(known, known[1:] + known[:1], strict=True)]
    assert [row.edited for row in found] == [a[: len(a) - n] + b[:n] for a, n, b in halves]
    assert found[4].near_next == 1 and found[4].fingerprint == found[5].fingerprint
    assert weighted.compared(no_docs).count() == 0


@pytest.mark.parametrize("part_bytes", [1, 60, 1 << 25])
def test_large_negative_and_repeated_ids_keep_all_documents(spark, part_bytes):
    draw = random.Random(4)
    ids = [draw.randint(-(1 << 62), 1 << 62) for _ in range(300)] + [(1 << 62) + i for i in range(20)] + [None]
    rows = [(i, " ".join(draw.choices(WORDS, k=draw.randint(0, 9)))) for i in ids]
    rows += rows[:3]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = weighted.compared(frame, samples=8, part_bytes=part_bytes).collect()
    order = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    edited = [(i, a[: len(a) - len(a) // 2] + b[: len(a) // 2]) for (i, a), (_, b) in zip(order, order[1:] + order[:1], strict=True)]
    assert Counter((row.doc_id, row.edited) for row in found) == Counter(edited)


def test_shards_share_alike_and_stay(docs, rows):
    names = [f"s{i}" for i in range(12)]
    before, after = placement.lookup_table(names, 4099), placement.lookup_table(names[:-1], 4099)
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    assert np.mean([a != b for a, b in zip(before, after, strict=True) if a != 11]) < 0.1
    found = placement.place(docs, names).collect()
    assert len(found) == len(rows) and len({row.shard for row in found if row.doc_id == 5}) == 1
    with pytest.raises(ValueError):
        placement.lookup_table(names, 4100)
