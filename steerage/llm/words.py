"""Hashes of words and word n-grams, computed with NumPy for many texts at once.

A word is a run of bytes other than ASCII white space; A-Z counts as a-z.  Hashes have
64 bits and are the same in every task, so that tasks can join on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEGMENT = 1 << 18
_CHUNK = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers over the whole range (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit integers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) * np.uint64(0x9E3779B97F4A7C15))


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE = stream(1, 256)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BYTE[_SPACE] = 0
_PLACE = stream(2, 64) | np.uint64(1)
_STEP = int(stream(3, 1)[0]) | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_STEP, _SEGMENT + 1)
_DOWN = _powers(pow(_STEP, -1, 1 << 64), _SEGMENT + 1)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _SPACE[data]


def _segment_hashes(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word in a buffer that cuts no word."""
    solid = ~_SPACE[buf]
    starts = np.flatnonzero(solid & ~np.concatenate(([False], solid[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64), starts
    up, down = (_UP, _DOWN) if len(buf) <= len(_UP) else (
        _powers(_STEP, len(buf)), _powers(pow(_STEP, -1, 1 << 64), len(buf)))
    return mix(np.add.reduceat(_BYTE[buf] * up[:len(buf)], starts) * down[starts]), starts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one bound more than texts).

    Long input is worked off in segments cut between words, so that the work space stays small.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + _SEGMENT, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            while not len(gaps):  # one word longer than a segment
                at_gap, end = end, min(end + _SEGMENT, len(data))
                gaps = np.flatnonzero(_SPACE[data[at_gap:end]]) + (at_gap - at)
            end = at + int(gaps[-1]) + 1
        h, s = _segment_hashes(data[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    first = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), first)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, or of the whole sequence when it is shorter."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * _PLACE[k]
    return mix(total + np.uint64(n))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def texts_with(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch of a few MB each (or one longer row), with their texts as bytes; null is empty."""
    column = batch.column(text).fill_null("").cast(pa.large_binary())
    sizes = np.concatenate(([0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + _CHUNK, "right")) - 1)
        yield batch.slice(at, end - at), column.slice(at, end - at).to_pylist()
        at = end


def per_text_words(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with the word hashes of each of their texts."""
    for batch in batches:
        for part, texts in texts_with(batch, text):
            words, bounds = word_hashes(texts)
            yield part, [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
