"""Encode whole text columns with a ``tokenizers`` file, each word form once.

Byte-pair tokenizers first split a text into words and punctuation and then
merge bytes inside each part, so the ids of a text are the ids of its parts in
order. Texts are cut only where the split always has a border, each distinct
part is encoded once by the library, and the ids are gathered by array
indexing. Corpora repeat their words, which makes this several times faster
than encoding every text, with the same ids.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from topicflow.llm import byte_words

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[33:48] = _PUNCTUATION[58:65] = _PUNCTUATION[91:97] = _PUNCTUATION[123:127] = True
_SPACE = np.zeros(256, bool)
_SPACE[9:14] = _SPACE[32] = True
#: White space beyond ASCII, as UTF-8: two-byte and three-byte characters.
_WIDE_SPACES = np.array(
    sorted(
        int.from_bytes(chr(c).encode(), "big")
        for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
    )
)


class WordCachedTokenizer:
    """Ids of texts by the tokenizer file at ``path``.

    ``lower`` may be set for vocabularies that fold case anyway: the forms
    ``The`` and ``the`` then share one entry. At most ``max_forms`` word forms
    are remembered; then the memory starts afresh.
    """

    def __init__(self, path: str, lower: bool = False, max_forms: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self._lower = lower
        self._max_forms = max_forms
        self._forget()

    def _forget(self) -> None:
        self._forms = np.empty(0, np.uint64)
        self._slots = np.empty(0, np.int64)
        self._ids = np.empty(1 << 16, np.int32)
        self._starts = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the index of each text's first id."""
        data, offsets = byte_words.text_buffer(texts)
        if self._lower:
            data = byte_words._LOWER[data]
        starts = self._borders(data, offsets)
        ends = np.append(starts[1:], len(data))
        forms, first, form_of = np.unique(
            byte_words.span_hashes(data, starts, ends), return_index=True, return_inverse=True
        )
        slots = self._lookup(forms, first, data, starts, ends)[form_of]
        lengths = self._starts[slots + 1] - self._starts[slots]
        begin = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(begin[-1]) + np.repeat(self._starts[slots] - begin[:-1], lengths)
        return self._ids[at], begin[np.searchsorted(starts, offsets)]

    @staticmethod
    def _borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Positions where a part starts: each text, each run of white space,
        and ASCII punctuation after an ASCII letter."""
        if not len(data):
            return np.empty(0, np.int64)
        space = _SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = (space[1:] & ~space[:-1]) | (_PUNCTUATION[data[1:]] & _LETTER[data[:-1]])
        wide = np.flatnonzero(cut[3:] & (data[2:-1] >= 0x80)) + 3
        if len(wide):  # a run of white space that began with a character beyond ASCII isn't cut
            two = data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
            three = two | data[wide - 3].astype(np.int64) << 16
            cut[wide[np.isin(two, _WIDE_SPACES) | np.isin(three, _WIDE_SPACES)]] = False
        if len(data) > 2 and data[0] == 0xC2 and data[1] in (0x85, 0xA0):
            cut[2] = False
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def _lookup(self, forms: np.ndarray, first: np.ndarray, data, starts, ends) -> np.ndarray:
        """The slot of each of the sorted ``forms``; unknown ones are encoded."""
        if len(self._forms) > self._max_forms:
            self._forget()
        at = np.searchsorted(self._forms, forms)
        known = np.zeros(len(forms), bool)
        inner = at < len(self._forms)
        known[inner] = self._forms[at[inner]] == forms[inner]
        new = np.flatnonzero(~known)
        slots = np.empty(len(forms), np.int64)
        slots[known] = self._slots[at[known]]
        if len(new):
            parts = [data[s:e].tobytes().decode() for s, e in zip(starts[first[new]], ends[first[new]], strict=True)]
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            slots[new] = np.arange(len(new)) + len(self._starts) - 1
            self._forms = np.insert(self._forms, at[new], forms[new])
            self._slots = np.insert(self._slots, at[new], slots[new])
            used = int(self._starts[-1])
            self._starts = np.concatenate([self._starts, used + np.cumsum([len(part) for part in ids])])
            if self._starts[-1] > len(self._ids):
                self._ids = np.concatenate([self._ids, np.empty(len(self._ids) + int(self._starts[-1]), np.int32)])
            self._ids[used : self._starts[-1]] = np.fromiter(chain.from_iterable(ids), np.int32)
        return slots


@lru_cache(maxsize=2)
def process_tokenizer(path: str, lower: bool = False) -> WordCachedTokenizer:
    """A tokenizer that remembers its word forms for later tasks of the same process."""
    return WordCachedTokenizer(path, lower)
