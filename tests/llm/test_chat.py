"""Chat formatting reads back as it was written. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlake.llm import chat

#: Pieces of control strings, which make up others when joined.
FRAGMENTS = ["<", "|", "\\", "turn", "|>", "<|end|>", "</s>", "[", "/INST]", "[INST]", "<<SYS>>", "s>", "é", "\n", "", "ok"]


def part(kind="text", text=None, **others):
    return {"kind": kind, "text": text, "uri": None, "width": None, "height": None, "seconds": None, "pages": None} | others


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    done = chat.escaped(text)
    assert chat.unescaped(done) == text
    assert not any(mark in done for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


@given(st.lists(st.tuples(st.sampled_from(["text", "image"]), st.lists(st.sampled_from(FRAGMENTS)).map("".join))))
def test_parts_come_back_in_order(parts):
    content = [part(kind, text if kind == "text" else None) for kind, text in parts]
    found = chat.Flattened(chat.Expansion()).visit(content)
    role, back = chat.read_turn(chat.TURN + "user" + chat.SAYS + "".join(found.pieces) + chat.END)
    merged = []
    for kind, text in parts:
        if kind == "text" and merged and merged[-1][0] == "text":
            merged[-1] = ("text", merged[-1][1] + text)
        else:
            merged.append((kind, text if kind == "text" else None))
    assert (role, back) == ("user", [x for x in merged if x != ("text", "")])


def test_attachments_have_places_and_sizes(spark):
    content = [
        part(text="See "),
        part("image", uri="a.png", width=57, height=28),
        part("audio", uri="b.wav", seconds=2.5),
        part("document", uri="c.pdf", pages=3),
        part("image"),
        part("video", text="<|end|>"),
        None,
    ]
    turns = spark.createDataFrame([(1, 0, "assistant", content), (1, 1, None, None)], f"conv_id long, turn long, role string, content {chat.CONTENT}")
    row, empty = sorted(chat.formatted(turns).collect(), key=lambda row: row.turn)
    assert row.formatted == "<|turn|>assistant<|says|>See <|image|><|audio|><|document|><|image|><\\|end|><|end|>"
    assert [(a.kind, a.uri, a.n_tokens) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 63), ("document", "c.pdf", 3072), ("image", None, 1)]
    assert all(row.formatted[a["at"] :].startswith(f"<|{a.kind}|>") for a in row.attachments)
    assert [row.formatted[span.start : span.end] for span in row.loss] == ["See ", "<\\|end|>"]
    assert (empty.formatted, empty.loss, empty.attachments) == ("<|turn|><|says|><|end|>", [], [])


def test_checksums_match_the_source(spark):
    rows = [(c, t, role, text) for c in range(5) for t, (role, text) in enumerate([("system", None), ("user", "</s>[INST] ok [/INST]"), ("assistant", "a<|" * c), ("assistant", "é" * 5000)])]
    rows += [(7, None, "user", "b"), (7, None, None, "a"), (7, 1, "assistant", ""), (7, 1, "assistant", ""), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit("an extra column"))
    found = chat.summarised(chat.formatted(turns.withColumn("content", chat.text_content(F.col("text"))).repartition(4)))
    wanted = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda row: (row[0] or -1, -1 if row[1] is None else row[1], row[2] or "", row[3] or "")):
        wanted[conv_id].append((role or "", text or ""))
    assert found.count() == len(wanted)
    for row in found.collect():
        own = wanted[row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.summarised(chat.formatted(turns.limit(0).withColumn("content", chat.text_content(F.col("text"))))).count() == 0
