"""Hashes of the words and shingles of whole text columns, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts stay UTF-8 bytes throughout, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Rows are handled in blocks of about this many bytes of text.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of consecutive rows; those of row i are ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``BLOCK_BYTES`` of text, or one long row."""
    for batch in batches:
        _, bounds = utf8_bytes(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + BLOCK_BYTES, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the rows' boundaries in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def _powers(n: int) -> list[np.ndarray]:
    """The base's powers and inverse powers, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` takes the hash of any byte span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, whatever its place."""
    inverse = _powers(len(sums))[1]
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Every word of a text column; ``lower`` first turns A-Z into a-z."""
    data, bounds = utf8_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~IS_SPACE[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts] = inside[cuts]
    finishes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * _CODES[i] * np.uint64(2) + hashes[i : i + n]
    return mixed(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``size``-word shingles.

    A row with fewer words has its whole sequence as the only shingle, one without words
    has none.
    """
    runs = window_hashes(words.hashes, size)
    for start, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if stop - start >= size:
            found = np.sort(runs[start : stop - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield window_hashes(words.hashes[start:stop], stop - start)[: stop > start]
