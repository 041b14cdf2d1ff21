"""Hashes of all words of whole texts, computed over Arrow string buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashing works on a few hundred kilobytes at a time,
cut between words, so memory does not grow with the length of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
WORDS = np.ones(256, np.uint8)
WORDS[[0x20, 9, 10, 11, 12, 13]] = 0
WORDS_AND_MARKS = WORDS * 2
WORDS_AND_MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_A, _B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(33))) * _A
    h = (h ^ (h >> np.uint64(33))) * _B
    return h ^ (h >> np.uint64(33))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), starts


def find_words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, hashes) of all words in `data`, whose texts begin at `offsets`.

    Letters A-Z count as lower case; equal words have equal 64-bit hashes. `kinds`
    gives the kind of each byte: words are runs of one kind, and kind 0 parts them.
    """
    at, end, size = int(offsets[0]), int(offsets[-1]), PIECE
    starts, ends, hashes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    while at < end:
        stop = min(at + size, end)
        if stop < end:
            gaps = np.flatnonzero(kinds[data[at:stop]] == 0)
            row = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            cut = max(at + int(gaps[-1]) + 1 if len(gaps) else at, row)
            if cut <= at:  # one word fills the piece
                size *= 2
                continue
            stop = cut
        piece = data[at:stop]
        kind = kinds[piece]
        border = np.zeros(len(piece) + 1, bool)
        border[[0, -1]] = True
        border[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)] - at] = True
        border[1:-1] |= kind[1:] != kind[:-1]
        first = np.flatnonzero(border[:-1] & (kind > 0))
        last = np.flatnonzero(border[1:] & (kind > 0)) + 1
        up, down = _power(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((LOWER[piece].astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=sums[1:])
        starts.append(first + at)
        ends.append(last + at)
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        at, size = stop, PIECE
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def word_hashes(column: pa.Array, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): row i of `column` has the words hashes[bounds[i]:bounds[i + 1]]."""
    data, offsets = text_bytes(column)
    starts, _, hashes = find_words(data, offsets, kinds)
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of each row's runs of `words` words, in order and with repeats.

    A row with fewer words has one shingle, the whole sequence; a row without
    words has none.
    """
    hashes, bounds = word_hashes(column)
    counts = np.diff(bounds)
    total = len(hashes)
    rolled = np.zeros(total, np.uint64)
    for k in range(min(words, total)):
        rolled[: total - k] = rolled[: total - k] * _B + hashes[k:]
    rolled = mix(rolled)
    keep = np.ones(total, bool)
    for row in np.flatnonzero((counts > 0) & (counts < words)):
        whole = np.uint64(counts[row])
        for h in hashes[bounds[row] : bounds[row + 1]]:
            whole = np.uint64((int(whole) * int(_A) + int(h)) & 0xFFFFFFFFFFFFFFFF)
        rolled[bounds[row]] = whole
    for k in range(1, words):  # the last starts of a row reach past its end
        keep[bounds[1:][counts > k] - k] = False
    kept = np.concatenate(([0], np.cumsum(keep)))
    return rolled[keep], kept[bounds]
