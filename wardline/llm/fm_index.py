"""Compressed FM-index over word sequences, searched backwards for many streams at once."""

from __future__ import annotations

import numpy as np

from wardline.llm.textbatch import WindowHash, byte_codes, word_bounds


class WaveletTree:
    """A sequence of small integers as one bit vector per bit; counts a symbol before any position."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            padded = np.zeros(len(ones) // 64 * 64 + 64, np.uint8)
            padded[:len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self._levels.append((bit, words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])  # zeros first, order kept

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position, plus the start of the symbol's range."""
        for bit, words, before, zeros in self._levels:
            block, within = positions >> 6, (positions & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(words[block] & ((np.uint64(1) << within) - np.uint64(1)))
            positions = np.where((symbols >> bit) & 1 == 1, zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Index over ``symbols`` (1 and up; 0 ends a sequence of at most ``longest`` symbols)."""

    def __init__(self, symbols: np.ndarray, longest: int):
        size = len(symbols)
        rank, depth = symbols.astype(np.int64), 1
        while True:  # suffix order by doubling; order behind the end of a sequence does not matter
            following = np.zeros(size, np.int64)
            following[:-depth] = rank[depth:] if depth < size else 0
            key = rank * (int(rank.max()) + 1) + following
            order = np.argsort(key, kind="stable")
            changes = np.zeros(size, np.int64)
            changes[1:] = key[order][1:] != key[order][:-1]
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(changes)
            depth *= 2
            if depth > longest or rank[order[-1]] == size - 1:
                break
        bits = max(1, int(symbols.max()).bit_length())
        self._tree = WaveletTree(symbols[order - 1], bits)
        # The tree keeps equal symbols together, so its ranks start where the symbol's range in the last level does.
        self._base = self._tree.rank(np.arange(1 << bits), np.zeros(1 << bits, np.int64))
        self._first = np.searchsorted(np.sort(symbols), np.arange(1 << bits))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the matches with one more symbol in front."""
        shift = self._first[symbols] - self._base[symbols]
        return self._tree.rank(symbols, low) + shift, self._tree.rank(symbols, high) + shift


def equal_word_windows(pieces: list[bytes], piece: np.ndarray, unit: np.ndarray, length: int) -> np.ndarray:
    """Class of each window of ``length`` words, from matching statistics against an index of all pieces.

    The windows stream through the index from their last word to their first.
    One whose match range shrinks to a single place occurs nowhere else: its
    statistic ends there and it forms a class of its own. The others reach the
    threshold ``length`` with a range that holds exactly the equal windows.
    """
    if not len(piece):
        return np.zeros(0, np.int64)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    starts, ends, first = word_bounds(data, np.cumsum([0, *map(len, pieces)]))
    _, symbols = np.unique(WindowHash(byte_codes(data)).at(starts, ends), return_inverse=True)
    text = np.repeat(np.arange(len(pieces)), np.diff(first))
    sequence = np.zeros(len(symbols) + len(pieces), np.int64)
    sequence[np.arange(len(symbols)) + text] = symbols + 1
    index = FMIndex(sequence, int(np.diff(first).max()) + 1)

    begin = first[piece] + piece + unit  # in the sequence, one end mark per earlier piece
    classes = -1 - np.arange(len(piece))
    active = np.arange(len(piece))
    low, high = np.zeros(len(piece), np.int64), np.full(len(piece), len(sequence))
    for step in range(length - 1, -1, -1):
        low, high = index.extend(sequence[begin[active] + step], low, high)
        shared = high - low > 1
        active, low, high = active[shared], low[shared], high[shared]
    classes[active] = low
    return classes
