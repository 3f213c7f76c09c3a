"""Vectorised text handling inside Spark tasks: Arrow batches as byte arrays.

A batch of texts is one ``uint8`` array with row bounds, taken from the Arrow
buffers without creating Python strings. Windows and words of all texts are
then hashed together with a prefix sum, so the work per byte is a few NumPy
passes whatever the length of the single texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once: keeps the work arrays (8 bytes per text byte) small.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 9, 10, 11, 12, 13]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        size = max(size, SLICE_BYTES + 1)
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class WindowHash:
    """Hashes of any stretch of a sequence of 64-bit codes, from one prefix sum."""

    def __init__(self, codes: np.ndarray):
        power, self._inverse = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[:len(codes)], out=self._sums[1:])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the codes from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every window of ``length`` codes, by start."""
        count = len(self._sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the bounds of each (one more than texts); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    empty = "" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b""
    texts = pc.fill_null(texts, empty)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text is a range of its own."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit code for each byte value."""
    return _BYTE_CODES[data]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs of bytes that are ``inside`` a word, and the first run of each text.

    A run never spans two texts. The third array has one entry more than there
    are texts.
    """
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(inside))]
    opens[inner], closes[inner - 1] = inside[inner], inside[inner - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of all words: bytes without ASCII white space."""
    return runs(~_WHITE[data], bounds)


def folded(data: np.ndarray) -> np.ndarray:
    """A copy with small letters for capitals, of ASCII and western Latin."""
    out = data.copy()
    out[(data >= ord("A")) & (data <= ord("Z"))] += 32
    out[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
    return out


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    out, done = values, 1
    while 2 * done <= width:
        out = np.minimum(out[:-done], out[done:])
        done *= 2
    rest = width - done
    return np.minimum(out[:-rest], out[rest:]) if rest else out
