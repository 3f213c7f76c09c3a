"""Order of text suffixes by deep-shallow sorting.

Multikey quicksort, with eight bytes as one character, sorts the suffixes to a
shallow depth. What is still tied there shares a long prefix; blind tries,
which hold only the positions where strings branch, order those groups without
comparing the shared part again.
"""

from __future__ import annotations

import numpy as np

SHALLOW_DEPTH = 24


class BlindTrie:
    """Strings of one length, in order. A node is [branching position, {byte: node}] or a leaf: (string, numbers that have it)."""

    def __init__(self):
        self._root = None

    def add(self, string: bytes, number: int) -> None:
        if self._root is None:
            self._root = string, [number]
            return
        node = self._root
        while type(node) is list:  # blind: bytes between branching positions are not looked at
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        held = node[0]
        if held == string:
            node[1].append(number)
            return
        differs = int.from_bytes(held) ^ int.from_bytes(string)
        at, byte, leaf = len(string) - (differs.bit_length() + 7) // 8, None, (string, [number])
        parent, below = None, self._root
        while type(below) is list and below[0] < at:
            parent, byte = below, string[below[0]]
            below = parent[1][byte] if byte in parent[1] else None
        branch = [at, {held[at]: below, string[at]: leaf}]
        if below is None:
            parent[1][byte] = leaf
        elif type(below) is list and below[0] == at:
            below[1][string[at]] = leaf
        elif parent is None:
            self._root = branch
        else:
            parent[1][byte] = branch

    def __iter__(self):
        """The numbers of each different string, in the order of the strings."""
        stack = [self._root] if self._root is not None else []
        while stack:
            node = stack.pop()
            if type(node) is list:
                stack.extend(node[1][b] for b in sorted(node[1], reverse=True))
            else:
                yield node[1]


def _characters(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    return eight[starts].view(">u8").ravel().astype(np.uint64)


def suffix_order(text: bytes, starts: np.ndarray, length: int, shallow: int = SHALLOW_DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``length`` bytes.

    Returns the order and, for each place in it, whether the suffix differs from
    the one before. ``text`` holds ``length`` bytes after each start.
    """
    data = np.frombuffer(text + bytes(8), np.uint8)
    order, opens = np.arange(len(starts)), np.zeros(len(starts), bool)
    opens[:1] = True
    shallow = min(shallow, length) // 8 * 8
    for depth in range(0, shallow, 8):
        alone = opens & np.append(opens[1:], True)
        tied = np.flatnonzero(~alone)
        group = np.cumsum(opens)[tied]
        character = _characters(data, starts[order[tied]] + depth)
        within = np.lexsort((character, group))
        order[tied] = order[tied][within]
        character = character[within]
        opens[tied[1:]] |= character[1:] != character[:-1]
    bounds = np.append(np.flatnonzero(opens), len(starts))
    for i in np.flatnonzero(np.diff(bounds) > 1).tolist():
        first, last = int(bounds[i]), int(bounds[i + 1])
        trie = BlindTrie()
        for m in order[first:last].tolist():
            trie.add(text[starts[m] + shallow:starts[m] + length], m)
        for same in trie:
            order[first:first + len(same)] = same
            opens[first] = True
            first += len(same)
    return order, opens


def equal_windows(pieces: list[bytes], piece: np.ndarray, unit: np.ndarray, length: int) -> np.ndarray:
    """Class of each window of ``length`` bytes: neighbours in suffix order that do not differ."""
    offsets = np.cumsum([0, *map(len, pieces)])
    order, opens = suffix_order(b"".join(pieces), offsets[piece] + unit, length)
    classes = np.empty(len(order), np.int64)
    classes[order] = np.cumsum(opens)
    return classes
