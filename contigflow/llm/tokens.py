"""Token ids of whole texts from a public tokenizer that drops white space.

Such a tokenizer never joins characters across white space, so a text's ids are
those of its words in order. Words are told apart by 64-bit hashes; each new one
is encoded once and looked up from then on, which saves most of the work.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from contigflow.llm.words import WORDS, find_words, text_bytes

CACHE_BYTES = 64 << 20
ROWS = 256
_STOP, _COMMA = 1, 2  # stand for a full stop or comma that ends a word
_KINDS = WORDS.copy()
_KINDS[[_STOP, _COMMA]] = 2
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_opened: dict[str, WordTokenizer] = {}


def _part_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """`data` with full stops and commas marked that follow a letter and end a word.

    The tokenizer parts these from the word anyway; parting them first leaves
    fewer distinct words.
    """
    if len(data) < 3 or np.any((data == _STOP) | (data == _COMMA)):
        return data
    ends = np.zeros(len(data), bool)
    ends[:-1] = WORDS[data[1:]] == 0
    ends[offsets[1:][offsets[1:] > 0] - 1] = True
    at = np.flatnonzero(((data == 46) | (data == 44)) & ends)
    at = at[at >= 2]
    before = data[at - 1]
    latin = (data[at - 2] == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    at = at[_ALNUM[before] | latin]
    at = at[~np.isin(at, offsets)]
    out = data.copy()
    out[at] = np.where(data[at] == 46, _STOP, _COMMA)
    return out


class WordTokenizer:
    """Encoder of whole texts, equal to the tokenizers library with the same definition."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # Lower-case words of letters alone need no clean-up and no splitting.
        self.plain = normalizers.Sequence([]), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.find_added = re.compile(b"|".join(map(re.escape, added)) or rb"(?!)", re.IGNORECASE).search
        vocabulary = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has."""
        words = [w if "Σ" in w else w.lower() for w in words]  # the tokenizer lowers a final capital sigma in its own way
        plain = np.array([w.isalpha() and (w.isascii() or w.islower() and unicodedata.is_normalized("NFC", w)) for w in words], bool)
        parts, sizes = [], np.zeros(len(words), np.int64)
        if plain.any():
            some = [w for w, p in zip(words, plain) if p]
            self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = self.plain
            ids = np.array(self.tokenizer.encode_batch_fast([some], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
            self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = self.whole
            sizes[plain] = np.diff(np.flatnonzero(self.word_end[ids]) + 1, prepend=0)
            parts.append(ids)
        if not plain.all():
            found = [e.ids for e in self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)]
            sizes[~plain] = [len(ids) for ids in found]
            parts.append(np.array([i for ids in found for i in ids], np.uint32))
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        self._starts = starts
        return np.concatenate(parts), sizes

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self._encode_words(words)
        while len(self.ids) < self.used + len(ids):
            self.ids = np.concatenate((self.ids, np.empty_like(self.ids)))
        self.ids[self.used : self.used + len(ids)] = ids
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, self._starts + self.used)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(ids)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text of a string column; null reads as empty."""
        for start in range(0, len(column), ROWS):
            data, offsets = text_bytes(column.slice(start, ROWS))
            whole, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            data = _part_ends(whole, offsets)
            starts, ends, hashes = find_words(data, offsets, WORDS if data is whole else _KINDS)
            if data is whole:
                hashes = ~hashes  # here bytes 1 and 2 are themselves
            distinct, first, row = np.unique(hashes, return_index=True, return_inverse=True)
            if 24 * len(self.hashes) + 4 * self.used > CACHE_BYTES:
                self._forget()
            at = np.searchsorted(self.hashes, distinct)
            new = np.ones(len(distinct), bool)
            new[at < len(self.hashes)] = self.hashes[at[at < len(self.hashes)]] != distinct[at < len(self.hashes)]
            if new.any():
                text = whole.tobytes()
                words = [text[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
                self._learn(distinct[new], words)
                at = np.searchsorted(self.hashes, distinct)
            begin, size = self.starts[at][row], self.sizes[at][row]
            total = np.concatenate(([0], np.cumsum(size)))
            ids = self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)]
            bounds = total[np.searchsorted(starts, offsets)]
            for a, b, first, last in zip(bounds[:-1], bounds[1:], offsets[:-1], offsets[1:]):
                # Words are looked up in lower case, but added tokens, such as an end mark, have a case.
                if self.find_added(whole[first:last]):
                    text = whole[first:last].tobytes().decode()
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[a:b]


def opened(definition: str) -> WordTokenizer:
    """The tokenizer with this definition, one for each Python worker, so that tasks share what it has learned."""
    if definition not in _opened:
        _opened.clear()
        _opened[definition] = WordTokenizer(definition)
    return _opened[definition]


def close_tokenizer() -> None:
    """Free what `opened` keeps in this Python worker, for tasks that need the memory and no tokenizer."""
    _opened.clear()
