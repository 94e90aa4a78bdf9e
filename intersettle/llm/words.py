"""Word hashes of Arrow text columns, computed for whole batches with numpy.

A word is a longest run of bytes other than space and the control characters
tab to carriage return. Texts are taken in slices of a few megabytes, so memory
does not depend on the batch size; only a single longer text makes a slice
larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of a slice of texts.

    ``hashes``, ``starts`` and ``ends`` (byte offsets into ``data``) have one
    entry per word; ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def words_left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts()) - np.arange(len(self.hashes))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that any bits of them can be used."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; a null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text, at least one row each."""
    if not len(column):
        return
    _, offsets = text_bytes(column)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1
        hi = min(max(hi, lo + 1), len(column))
        yield lo, hi
        lo = hi


def piece_hashes(data: np.ndarray, starts: np.ndarray, inside: np.ndarray | None = None) -> np.ndarray:
    """Hash of the bytes from each start to the next one; only those ``inside``, if given."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << (max(len(data), SLICE_BYTES) - 1).bit_length())
    value = data.astype(np.uint64)
    value += np.uint64(1)
    if inside is not None:
        value *= inside
    value *= up[: len(data)]
    return mix(np.add.reduceat(value, starts) * down[starts])


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of a text column; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(column)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = ~_SPACE[data]
    joined = np.zeros(n + 1, dtype=bool)  # whether a word continues across this position
    joined[1:n] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:n])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, piece_hashes(data, starts, inside), starts, ends, first)


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries (fewer at the end: none)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done = None, 0
    power, width = hashes, 1
    while True:
        if length & width:
            piece = power[done : done + n]
            out = piece.copy() if out is None else mix(out * np.uint64(0xD6E8FEB86659FD93) + piece)
            done += width
        if done == length:
            return out
        power = mix(power[:-width] * np.uint64(0xC2B2AE3D27D4EB4F) + power[width:])
        width *= 2


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span : width - span + n])
