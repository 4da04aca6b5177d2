"""Token ids of whole texts, as a tokenizer file gives them."""

from __future__ import annotations

import gc
import itertools
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MARKS = r"!-&(-/:-@\[-`{-~"
#: A word with the white space before it. A byte-level tokenizer never joins a word to the space or
#: mark behind it, so such parts have the same ids alone as in their text.
_PARTS = re.compile(rf"[{_SPACE}]*(?:[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+(?![^{_SPACE}{_MARKS}])|[^{_SPACE}]+)|[{_SPACE}]+")
#: A word, with the space before it, and what stands behind it from the first mark on.
_MARKED = r"^(?P<word> ?[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}]+)(?P<rest>[" + _MARKS + r"](?s:.*))$"


@contextmanager
def _without_cycle_search() -> Iterator[None]:
    """Pauses Python's search for reference cycles, which would walk through all remembered words."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


def _gathered(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The ids of ``parts``, one after the other, from where each part's ids start."""
    lengths = lengths[parts]
    stops = np.cumsum(lengths)
    return ids[np.repeat(starts[parts] - stops + lengths, lengths) + np.arange(lengths.sum())]


class _Numbered(dict):
    """Numbers each new key, and lists it in ``new``."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        self.new.append(part)
        return number


class TokenReader:
    """Encodes texts with a byte-level tokenizer and remembers the ids of words.

    Special tokens in a text count as the tokenizer counts them; none are added. Once the memory holds
    ``remembered`` words, only those that have come up again since stay, so it doesn't grow with the corpus.
    """

    def __init__(self, path: str, remembered: int = 1_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self._n_bytes[i] = len(token)  # one character stands for one byte
        self._remembered = remembered
        self._numbers = _Numbered()
        #: The ids of all numbered parts in one array, with each part's place there; its length is -1 if it has none.
        self._ids, self._starts, self._lengths = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)
        #: Whether a part came up again after the texts in which it was new.
        self._again = np.empty(0, bool)
        self._forget()

    def _forget(self) -> None:
        """Forgets the words that didn't come up again, or all if most did."""
        kept = np.flatnonzero(self._again)
        if len(kept) > self._remembered // 2:
            kept = kept[:0]
        numbers = np.full(len(self._again), -1)
        numbers[kept] = np.arange(len(kept))
        numbers, known = numbers.tolist(), self._numbers
        self._numbers = _Numbered()
        self._numbers.update((part, numbers[i]) for part, i in known.items() if numbers[i] >= 0)
        self._words: dict[str, bytes] = {}
        self._ids, self._lengths = self._ids_of(kept), self._lengths[kept]
        self._starts = np.cumsum(np.maximum(self._lengths, 0)) - np.maximum(self._lengths, 0)
        self._again = np.zeros(len(kept), bool)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        with _without_cycle_search():
            return self._encoded(texts)

    def _encoded(self, texts: Sequence[str]) -> list[bytes]:
        if len(self._starts) + len(self._words) > self._remembered:
            self._forget()
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        starts, words = np.asarray(split.offsets, dtype=np.int64), split.values.dictionary_encode()
        firsts, places = starts[:-1], np.array(words.indices, dtype=np.int64)
        is_later = np.ones(len(places), bool)
        is_later[firsts] = False
        later = np.flatnonzero(np.bincount(places[is_later], minlength=len(words.dictionary)))
        # Each different word is looked up once: the first ones of texts, then all others with the space before them.
        different = pa.concat_arrays([split.values.take(pa.array(firsts)), pc.binary_join_element_wise("", words.dictionary.take(pa.array(later)), " ")])
        new_places = np.zeros(len(words.dictionary), np.int64)
        new_places[later] = np.arange(len(firsts), len(different))
        places = new_places[places]
        places[firsts] = np.arange(len(firsts))

        parts = self._parts_of(different)
        lengths = np.maximum(self._lengths[parts], 0).sum(axis=1)
        ids = _gathered(self._ids_of(parts.ravel()), np.cumsum(lengths) - lengths, lengths, places)
        ends = np.concatenate([[0], np.cumsum(lengths[places])])[starts].tolist()
        raw = ids.tobytes()
        found = [raw[4 * start : 4 * end] for start, end in itertools.pairwise(ends)]
        cut = np.flatnonzero((self._lengths[parts] < 0).any(axis=1)[places])
        for i in np.unique(np.searchsorted(starts, cut, side="right") - 1).tolist():
            found[i] = self._in_parts(texts[i])
        return found

    def _parts_of(self, words: pa.Array) -> np.ndarray:
        """The numbers of each word and of the marks behind it, which are remembered apart."""
        marked = pc.extract_regex(words, _MARKED)
        alone, rest = pc.coalesce(pc.struct_field(marked, "word"), words), pc.fill_null(pc.struct_field(marked, "rest"), "")
        different, n_known = pa.concat_arrays([alone, rest]).dictionary_encode(), len(self._starts)
        numbers = np.fromiter(map(self._numbers.__getitem__, different.dictionary.to_pylist()), np.int64, len(different.dictionary))
        parts = numbers[np.asarray(different.indices)].reshape(2, -1).T
        self._learn_parts()
        self._again[parts[parts < n_known]] = True
        return parts

    def _ids_of(self, parts: np.ndarray) -> np.ndarray:
        """The ids of numbered parts, one after the other."""
        return _gathered(self._ids, self._starts, np.maximum(self._lengths, 0), parts)

    def _in_parts(self, text: str) -> bytes:
        """The ids of a text in which a run of white space was cut."""
        parts = _PARTS.findall(text)
        self._learn_words(parts)
        return b"".join(map(self._words.__getitem__, parts))

    def _learn_parts(self) -> None:
        """Finds the ids of what stands between spaces; a part that ends in white space has none."""
        parts = self._numbers.new
        lengths = np.array([-1 if part else 0 for part in parts], dtype=np.int64)
        starts, end, found = np.zeros(len(parts), np.int64), len(self._ids), [self._ids]
        whole = [i for i, part in enumerate(parts) if part and not part[-1].isspace()]
        joined = [i for i in whole if parts[i][0] == " "]
        alone = [i for i in whole if parts[i][0] != " "]
        groups = [joined[start : start + 1000] for start in range(0, len(joined), 1000)]
        encoded = [(group, self._encoded_together([parts[i] for i in group])) for group in groups]
        for group, (ids, own) in [*encoded, (alone, self._encoded_alone([parts[i] for i in alone]))]:
            lengths[group], starts[group] = own, end + np.cumsum(own) - own
            end += len(ids)
            found.append(ids)
        self._ids, self._starts, self._lengths = (np.concatenate(x) for x in (found, [self._starts, starts], [self._lengths, lengths]))
        self._again = np.concatenate([self._again, np.zeros(len(parts), bool)])
        self._numbers.new = []

    def _encoded_together(self, parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts, encoded as one text, which is faster, and how many belong to each."""
        ids = np.array(self._tokenizer.encode_batch_fast(["".join(parts)], add_special_tokens=False)[0].ids, dtype="<u4")
        stops = np.cumsum(np.asarray(pc.binary_length(pa.array(parts, pa.string())), dtype=np.int64))
        return ids, np.diff(np.searchsorted(np.cumsum(self._n_bytes[ids]), stops) + 1, prepend=0)

    def _encoded_alone(self, parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts, each encoded as a text of its own, and how many belong to each."""
        found = [encoded.ids for encoded in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.fromiter(itertools.chain.from_iterable(found), dtype="<u4"), np.fromiter(map(len, found), dtype=np.int64)

    def _learn_words(self, words: Iterable[str]) -> None:
        new = list(set(words).difference(self._words))
        joined = [word for word in new if word[0] == " " and not word[-1].isspace()]
        for start in range(0, len(joined), 1000):
            self._learn_joined(joined[start : start + 1000])
        alone = [word for word in new if word not in self._words]
        for word, encoded in zip(alone, self._tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            self._words[word] = np.array(encoded.ids, dtype="<u4").tobytes()

    def _learn_joined(self, words: list[str]) -> None:
        ids, lengths = self._encoded_together(words)
        raw, start = ids.tobytes(), 0
        for word, stop in zip(words, (4 * np.cumsum(lengths)).tolist(), strict=True):
            self._words[word], start = raw[start:stop], stop


@lru_cache(maxsize=2)
def token_reader(path: str) -> TokenReader:
    """The reader of a tokenizer file, one for each Python worker."""
    return TokenReader(path)
