"""Token ids, packing, compressed files and pieces: exact round trips."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spendlake.llm import packing, pieces, queries, token_files
from spendlake.llm.ans import SCALE_BITS, Coder, frequencies
from spendlake.llm.tokens import TokenReader


@pytest.fixture(scope="module")
def wanted(rows, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    return [(i, np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, text in rows]


def test_packed_pieces_make_up_the_documents(docs, no_docs, rows, tokenizer, wanted):
    found = packing.packed(docs, tokenizer, end_id=2, length=256, piece=64, group=4).collect()
    by_sequence, starts = defaultdict(list), defaultdict(list)
    for row in found:
        by_sequence[row.sequence_id].append(row)
        starts[row.doc_id].append(row)
    for own in by_sequence.values():
        own.sort(key=lambda row: row.offset)
        assert [row.offset for row in own] == [sum(row.length for row in own[:i]) for i in range(len(own))]
        assert sum(row.length for row in own) <= 256
    once = {i: ids for i, ids in wanted if i not in (None, 5)}
    for i, ids in once.items():
        assert b"".join(row.ids for row in sorted(starts[i], key=lambda row: row.start)) == ids
    assert sum(row.length for row in found) == sum(len(ids) // 4 for _, ids in wanted)
    assert packing.packed(no_docs, tokenizer, end_id=2).count() == 0


def test_words_that_recur_stay_remembered(tokenizer, monkeypatch):
    library, asked = Tokenizer.from_file(tokenizer), []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    reader = TokenReader(tokenizer, remembered=12)
    monkeypatch.setattr(reader, "_tokenizer", Watched())
    # Made-up texts: "common" and "words" recur in all of them, every other word is new, and one text has a double space.
    texts = [f"common words a{i} b{i} c{i}" for i in range(12)] + ["common  words \n end", ""]
    for text in texts:
        assert reader.encode([text]) == [np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    assert sum(" words" in text for text in asked[:-1]) <= 2


def test_words_are_encoded_once_whatever_marks_follow(tokenizer, monkeypatch):
    library, asked = Tokenizer.from_file(tokenizer), []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    reader = TokenReader(tokenizer)
    monkeypatch.setattr(reader, "_tokenizer", Watched())
    # Made-up texts: one word with different marks behind it, clitics, special tokens, and letters outside the plain alphabets.
    texts = ["a river, a river. a river!\nNo river(s)", "it's a<|endoftext|>b x<| river's", "été, e\u0301, \u017f. naïve\u2014yes", "", ",", "river; "]
    assert reader.encode(texts) == [np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert sum(text.count(" river") for text in asked if text not in texts) <= 2  # once alone, once before a clitic


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(2).integers(1, 512, 1000).tolist()
    dealt = packing.balanced(sizes, 130)
    sums = [sum(sizes[i] for i in own) for own in dealt]
    assert sorted(i for own in dealt for i in own) == list(range(1000))
    assert max(sums) - min(sums) < 40
    assert len(packing.windows_within([60, 60, 60], 100)) == 3  # two windows would do if sizes could be cut


def test_ids_come_back_from_files(spark, docs, no_docs, tokenizer, wanted, tmp_path):
    token_files.write_tokens(docs, str(tmp_path / "all"), tokenizer, end_id=2)
    found = sorted(token_files.read_tokens(spark, str(tmp_path / "all")).collect(), key=lambda row: row.start)
    assert sorted((row.doc_id or -1, bytes(row.ids)) for row in found) == sorted((i or -1, ids) for i, ids in wanted)
    assert [row.start for row in found] == [sum(row.n_tokens for row in found[:i]) for i in range(len(found))]
    ids = [row.doc_id for row in found if row.doc_id is not None]
    assert ids == sorted(ids)
    token_files.write_tokens(no_docs, str(tmp_path / "none"), tokenizer, end_id=2)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000])
def test_coder_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 900).astype(np.uint32)
    coder = Coder(frequencies(np.bincount(ids, minlength=2)), lanes=64, rows=8)
    code = coder.encode(ids)
    assert np.array_equal(coder.decode(code, n), ids)
    assert np.array_equal(coder.decode(code, n, n // 2, n // 2 + 9), ids[n // 2 : n // 2 + 9])


def test_rare_ids_keep_a_frequency():
    scaled = frequencies(np.array([10**12, 0, *[1] * 50_000]))
    assert scaled.sum() == 1 << SCALE_BITS and scaled[1] == 0 and scaled[2:].min() == 1


def test_pieces_are_those_of_the_library(docs, rows, model):
    library = SentencePieceProcessor(model_file=model)
    whole, cut = pieces.PieceCoder(model), pieces.PieceCoder(model, part=8)
    made_up = ["the other  theatre\n\tthere " * 20, "漢字かな交じり文" * 30, "▁ \0 </s> 🙂é" * 9]
    for text in [text or "" for _, text in rows] + made_up:
        for coder in (whole, cut):
            ids = coder.encode(text)
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text)
            assert coder.decode(ids) == text.replace(pieces.SPACE, " ")
    assert len(list(cut.parts(made_up[0]))) > 20
    found = pieces.decoded(pieces.encoded(docs, model), model).collect()
    assert sorted(row.text for row in found) == sorted(text or "" for _, text in rows)


def test_long_texts_are_encoded_in_parts(spark, docs, rows, model, tmp_path):
    coder = pieces.PieceCoder(model)
    found = pieces.encoded(docs, model, part=40).collect()
    assert sorted((row.doc_id or -1, row.n_pieces, bytes(row.ids)) for row in found) == sorted((i or -1, len(ids) // 4, ids) for i, ids in ((i, coder.encode(text or "")) for i, text in rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    hashes = sorted(row.text_sha256 for row in queries.piece_encoding(spark, str(tmp_path)).collect())
    assert hashes == sorted(sha256((text or "").encode()).hexdigest() for _, text in rows)
