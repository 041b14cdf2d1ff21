"""Byte-pair encoding by a depth-first walk over a trie of distinct words.

A text is parted into words by the tokenizer's own rule, and each distinct word is
encoded once. New words are sorted, so that walking through them is a depth-first
traversal of their trie: a word goes on where its common prefix with the last one
ends. Each node of the trie keeps one state, the last token of its prefix's
encoding. A token ends there if the tokenizer would not have merged across its left
border, which depends on two neighbouring tokens only. So a node's state follows
from those of its ancestors, and shared prefixes are computed once.

Tokens here are those of byte-level tokenizers, whose texts lose nothing in encoding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contigflow.llm.words import mix, text_bytes

ROWS = 1024
PIECE = 1 << 20
CACHE_BYTES = 96 << 20
SPACE, LETTER, NUMBER, SYMBOL = 1, 2, 3, 4
QUOTE = 0x27
NEVER = 1 << 62
_BASE = 0x9E3779B97F4A7C15


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Merges:
    """The merge table of a tokenizer, and which token ends a prefix."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        of = byte_characters()
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {vocabulary[a + b]: (rank, vocabulary[a], vocabulary[b]) for rank, (a, b) in enumerate(pairs)}
        known = {*(c for c in of if c in vocabulary), *(a + b for a, b in pairs)}
        self.tokens = {bytes(of[c] for c in t): vocabulary[t] for t in known}
        # A state is the longest end of the text so far with which a token begins. States are found as they are met.
        self.beginnings = {t[:k] for t in self.tokens for k in range(1, len(t) + 1)}
        self.states, self.texts, self.ends, self.next = {b"": 0}, [b""], [()], {}
        self.fits = lru_cache(1 << 18)(self._fits)
        self.border = lru_cache(None)(self._border)

    def _step(self, state: int, byte: int) -> int:
        """The state that follows `state` with one byte more."""
        text = self.texts[state] + bytes((byte,))
        while text not in self.beginnings:
            text = text[1:]
        if text not in self.states:
            self.states[text] = len(self.texts)
            self.texts.append(text)
            tails = ((text[k:], len(text) - k) for k in range(len(text)))
            self.ends.append(tuple((self.tokens[tail], size) for tail, size in tails if tail in self.tokens))
        self.next[state << 8 | byte] = self.states[text]
        return self.states[text]

    def _border(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts of a token that come to lie at its left (1) or right (2) end, each with the rank that ends it."""
        parts, until = [], NEVER
        while True:
            parts.append((until, token))
            if token not in self.parts:
                return parts[::-1]
            until, token = self.parts[token][0], self.parts[token][side]

    def _fits(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart.

        Played back in order of rank, the parts at their border grow. If two of
        them would merge before either grows, the tokens don't stay apart. Of
        equal ranks, the merge farther left comes first.
        """
        lefts, rights, i, j = self.border(left, 2), self.border(right, 1), 0, 0
        while True:
            (left_grows, a), (right_grows, b) = lefts[i], rights[j]
            rank = self.ranks.get((a, b), NEVER)
            if rank < left_grows and rank <= right_grows:
                return False
            if left_grows == right_grows == NEVER:
                return True
            if left_grows <= right_grows:
                i += 1
            else:
                j += 1

    def encode(self, words: list[bytes], added: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, sizes) of sorted words: their ids one after another, and how many each has.

        Words that are `added` have one id, which no merge makes.
        """
        following, ends, fits = self.next, self.ends, self.fits
        path, last, length = [0], [-1], [0]  # of each prefix of the current word: its state, last token and that token's size
        ids, sizes, before = [], [], b""
        for word in words:
            if word in added:
                ids.append(added[word])
                sizes.append(1)
                continue
            common = len(os.path.commonprefix((before, word)))
            del path[common + 1 :], last[common + 1 :], length[common + 1 :]
            state = path[-1]
            for at in range(common, len(word)):
                after = following.get(state << 8 | word[at])
                if after is None:
                    after = self._step(state, word[at])
                state = after
                for token, size in ends[state]:
                    if size > at or fits(last[at + 1 - size], token):
                        break
                path.append(state)
                last.append(token)
                length.append(size)
            own, at = [], len(word)
            while at:
                own.append(last[at])
                at -= length[at]
            ids += reversed(own)
            sizes.append(len(own))
            before = word
        return np.array(ids, np.uint32), np.array(sizes, np.int64)


class Decoder:
    """Texts of token ids."""

    def __init__(self, definition: str):
        model, of = json.loads(definition), byte_characters()
        table = {i: bytes(of[c] for c in token) for token, i in model["model"]["vocab"].items()}
        table |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
        known = [table.get(i, b"") for i in range(max(table) + 1)]
        self.sizes = np.array([*map(len, known), 0])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = np.frombuffer(b"".join(known), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of `ids`; unknown ids have none, and bytes that aren't UTF-8 become U+FFFD."""
        parts = []
        for at in range(0, len(ids), PIECE):
            known = np.minimum(ids[at : at + PIECE], len(self.sizes) - 1)
            size = self.sizes[known]
            total = np.append(0, np.cumsum(size))
            parts.append(self.text[np.arange(total[-1]) + np.repeat(self.starts[known] - total[:-1], size)].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


class Encoder:
    """Token ids of whole texts, equal to those of the tokenizers library with the same definition."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        model = json.loads(definition)
        self.merges = Merges(model["model"]["vocab"], model["model"]["merges"])
        self.added = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)").finditer
        bare = model | {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.splitter = Tokenizer.from_str(json.dumps(bare)).pre_tokenizer
        self.kinds = np.zeros(0x110000, np.uint8)
        self.kinds[:128] = [self._kind(chr(c)) for c in range(128)]
        self.up = self.down = np.ones(1, np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.begins, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0

    def _kind(self, char: str) -> int:
        """How the tokenizer's own splitter takes a character."""
        for kind, same in ((LETTER, "a"), (NUMBER, "1"), (SYMBOL, "!")):
            if len(self.splitter.pre_tokenize_str(same + char)) == 1:
                return kind
        return SPACE

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Kind of each byte's character."""
        kinds = self.kinds[np.where(data < 128, data, 0)]
        at = np.flatnonzero(data >= 0xC0)
        if not len(at):
            return kinds
        lead = data[at].astype(np.int64)
        more = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        code = lead & (0x3F >> more)
        for k in (1, 2, 3):
            long = more >= k
            code[long] = code[long] << 6 | data[at[long] + k] & 0x3F
        for c in np.unique(code[self.kinds[code] == 0]).tolist():
            self.kinds[c] = self._kind(chr(c))
        for k in range(4):
            long = more >= k
            kinds[at[long] + k] = self.kinds[code[long]]
        return kinds

    def _words(self, data: np.ndarray, hard: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Starts of all words in `data`.

        A text or an added token starts or ends at `hard` borders; `inner` are the
        bytes of added tokens but for their first ones.
        """
        kinds = self._kinds_of(data)
        start = hard.copy()
        start[1:] |= kinds[1:] != kinds[:-1]
        # The last of several spaces goes with what follows if it is a blank, and is a word of its own if not.
        after = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE) & ~hard[1:]) + 1
        blank = data[after - 1] == 0x20
        start[after[blank]] = False
        own = after - 1
        while (inside := (data[own] & 0xC0) == 0x80).any():
            own = own - inside
        start[own] = True
        # Endings such as 's and 'll are words, unless more symbols or a blank stand before.
        quote = np.flatnonzero((data == QUOTE) & start)
        padded = np.append(data, np.zeros(3, np.uint8))
        barred = np.append(hard, np.ones(3, bool))
        one, two = padded[quote + 1], padded[quote + 2]
        single = np.isin(one, np.frombuffer(b"stmd", np.uint8)) & ~barred[quote + 1]
        both = one.astype(np.uint16) << 8 | two
        double = np.isin(both, [int.from_bytes(e) for e in (b"re", b"ve", b"ll")]) & ~barred[quote + 1] & ~barred[quote + 2]
        for ending, size in ((single, 2), (double, 3)):
            start[quote[ending] + 1] = False
            rest = quote[ending] + size
            start[rest[rest < len(data)]] = True
        return np.flatnonzero(start & ~inner)

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            steps = [np.full(len(data) + 1, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
            for powers in steps:
                powers[0] = 1
            self.up, self.down = map(np.cumprod, steps)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        order = sorted(range(len(words)), key=words.__getitem__)
        ids, sizes = self.merges.encode([words[k] for k in order], self.added)
        counts = np.empty(len(words), np.int32)
        begins = np.empty(len(words), np.int64)
        counts[order], begins[order] = sizes, np.cumsum(sizes) - sizes + self.used
        while len(self.ids) < self.used + len(ids):
            self.ids = np.concatenate((self.ids, np.empty_like(self.ids)))
        self.ids[self.used : self.used + len(ids)] = ids
        at = np.searchsorted(self.hashes, hashes)
        self.begins, self.counts = np.insert(self.begins, at, begins), np.insert(self.counts, at, counts)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(ids)

    def _encode_piece(self, data: np.ndarray, hard: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, starts): the ids of `data`, and where each id's word starts."""
        starts = self._words(data, hard, inner)
        ends = np.append(starts[1:], len(data))
        distinct, first, row = np.unique(self._hash(data, starts, ends), return_index=True, return_inverse=True)
        if 20 * len(self.hashes) + 4 * self.used > CACHE_BYTES:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            text = data.tobytes()
            self._learn(distinct[new], [text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self.hashes, distinct)
        begin, size = self.begins[at][row], self.counts[at][row].astype(np.int64)
        total = np.append(0, np.cumsum(size))
        ids = self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)]
        return ids, np.repeat(starts, size)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text of a string column; null reads as empty."""
        for row in range(0, len(column), ROWS):
            data, offsets = text_bytes(column.slice(row, ROWS))
            data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            hard, inner = np.zeros(len(data) + 1, bool), np.zeros(len(data), bool)
            hard[offsets] = True
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                for found in self.find_added(data[a:b]):
                    hard[[a + found.start(), a + found.end()]] = True
                    inner[a + found.start() + 1 : a + found.end()] = True
            # No word goes on from a visible ASCII character to a space: there, texts can be parted.
            gap = ((data == 0x20) | (data >= 9) & (data <= 13)) & ~inner
            gap[1:] &= (data[:-1] > 0x20) & (data[:-1] < 0x7F)
            cuts = np.append(np.flatnonzero(gap | hard[:-1]), len(data))
            ids, starts, at = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], 0
            while at < len(data):
                end = cuts[max(np.searchsorted(cuts, at + PIECE, "right") - 1, np.searchsorted(cuts, at, "right"))]
                border = hard[at:end].copy()
                border[0] = True
                found, places = self._encode_piece(data[at:end], border, inner[at:end])
                ids.append(found)
                starts.append(places + at)
                at = end
            ids, bounds = np.concatenate(ids), np.searchsorted(np.concatenate(starts), offsets)
            yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


@lru_cache(2)
def opened(kind: type[Encoder] | type[Decoder], definition: str) -> Encoder | Decoder:
    """An encoder or decoder, one for each Python worker, so that tasks share what it has learned."""
    return kind(definition)


def read_definition(tokenizer: str | None) -> str:
    """A tokenizer file's text; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, tokenizer: str | None = None, with_text: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids) of each row; ids are little-endian unsigned 32-bit integers.

    The ids are those of the tokenizers library, without tokens that it would add
    around a text. Strings of added tokens in a text, such as an end mark, have that
    token's id. Null reads as empty and has no ids. Rows that share a doc_id or lack
    one come back once each. Other columns are ignored. `with_text` adds a column
    text, decoded from the ids in the same task, to prove that nothing is lost.
    """
    definition = read_definition(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                found = [np.ascontiguousarray(i, "<u4") for i in opened(Encoder, definition).encode(batch.column("text"))]
                columns = {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array([*map(len, found)], pa.int64()),
                    "ids": pa.array([i.tobytes() for i in found], pa.binary()),
                }
                if with_text:
                    columns["text"] = pa.array([opened(Decoder, definition).decode(i) for i in found], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    kind = dict(documents.dtypes)["doc_id"]
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary" + ", text string" * with_text)


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """`encoded`, which has `ids` as from `encode_documents`, with a column text in their place; null ids give an empty text."""
    definition = read_definition(tokenizer)
    others = [c for c in encoded.columns if c not in ("ids", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                texts = [opened(Decoder, definition).decode(np.frombuffer(i or b"", "<u4")) for i in batch.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(texts, pa.string())], [*others, "text"])

    schema = encoded.select(*others, F.lit("").alias("text")).schema
    return encoded.mapInArrow(run, schema)
