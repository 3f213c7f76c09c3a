"""Benchmark items that leaked into documents, whole or edited.

Edit distance is slow to search by, so an item is first cut into more short pieces
than edits are allowed. However the edits lie, one piece then stands in the text
unchanged, the next one has at most one edit, the next two have at most two, and so
on. Places where that holds are candidates; their true edit distance decides. No item
within the limit is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.corpus import read_table, written
from wardline.llm.textbatch import folded, runs, slices, text_bytes

SIMILARITY = 0.8
# Items searched for in one pass over the documents.
ITEMS_AT_ONCE = 20_000
# Shorter items say too little. In UTF-8 bytes, which weigh a character of a script without spaces like a short word.
LEAST_BYTES = 12
# Pieces looked at after an unchanged one: at least and at most.
LEAST_AFTER, MOST_AFTER = 2, 6
# Places compared at once: keeps the work arrays small.
PLACES_AT_ONCE = 1 << 16
_TABLE_BITS = 20
_GAP, _FACTOR = ord("\n"), np.uint32(0x9E3779B1)
_LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
_WORD = np.zeros(256, bool)
_WORD[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(128, 256)]] = True


def plain_texts(data: np.ndarray, bounds: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts as small-letter words joined by a space, each text closed by a line break.

    Also returns where each text starts, and its number of words.
    """
    data = folded(data)
    starts, ends, first = runs(_WORD[data], bounds)
    words = np.diff(first)
    size = ends - starts + 1  # with the space or line break that follows
    closes = np.cumsum(size) - 1
    out = np.full(size.sum(), ord(" "), np.uint8)
    inner = np.ones(len(out), bool)
    inner[closes] = False
    out[inner] = data[_WORD[data]]
    out[closes[first[1:][words > 0] - 1]] = _GAP
    text = out.tobytes().decode()
    lengths = np.zeros(len(words), np.int64)
    lengths[words > 0] = np.diff(np.flatnonzero(_characters(text) == _GAP), prepend=-1)
    return text, np.append(0, np.cumsum(lengths)), words


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _grams(characters: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` characters from each place on; the array is padded at its end."""
    if not size:
        return np.zeros_like(characters)
    count = len(characters) - size + 1
    out = characters[:count].copy()
    for i in range(1, size):
        out *= _FACTOR
        out += characters[i:count + i]
    return out


def _eights(characters: np.ndarray) -> np.ndarray:
    """The low bytes of the eight characters from each place on, the first one lowest."""
    low = np.append(characters.astype(np.uint8), np.zeros(7, np.uint8))
    return np.ndarray(len(characters), "<u8", low, strides=(1,)).copy()


def edit_distance_within(item: str, text: str) -> int:
    """Least number of single-character edits between ``item`` and any part of ``text`` (bit-parallel)."""
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & last) - bool(left & last)
        best = min(best, distance)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
    return best


def allowed_edits(length: int, similarity: float) -> int:
    """Most edits that leave an item of ``length`` characters at least ``similarity`` alike."""
    edits = int(length * (1 - similarity)) + 1
    while edits and 1 - edits / length < similarity:
        edits -= 1
    return edits


class Pieces:
    """Pieces of one ``size`` of several items; ``behind`` says how many more follow each in its item, up to ``MOST_AFTER``.

    One edit in the next piece leaves its first or its last half as it is, and moves the
    last half by one character at most. So a piece is looked up together with such a half.
    """

    def __init__(self, characters: np.ndarray, places: np.ndarray, behind: np.ndarray, size: int):
        self.size, self._characters, self._behind = size, characters, behind
        self.margin = (size + 1) * (MOST_AFTER + 1)
        self._half, self._eights = size // 2, _eights(characters)
        tail = 2 * size - self._half
        self._lookups = []
        for own, offsets in ((size, (size,)), (tail, (tail - 1, tail, tail + 1))) if self._half else ((size, (size,)),):
            bucket = self._buckets(*self._grams(characters), own)[places]
            counts = np.bincount(bucket, minlength=1 << _TABLE_BITS).astype(np.int32)
            table = counts > 0, counts, (np.cumsum(counts) - counts).astype(np.int32), places[np.argsort(bucket, kind="stable")]
            self._lookups += [(offset, *table) for offset in offsets]

    def _grams(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _grams(characters, self.size) * _FACTOR, _grams(characters, self._half)

    def _buckets(self, pieces: np.ndarray, halves: np.ndarray, offset: int) -> np.ndarray:
        count = min(len(pieces), len(halves) - offset)
        out = pieces[:count] + halves[offset:offset + count]
        out ^= out >> np.uint32(15)
        out *= _FACTOR
        out >>= np.uint32(32 - _TABLE_BITS)
        return out

    def found(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in the text and in the items where a piece and those behind it agree well enough."""
        held, size = [], 0
        for pair in self._near(text):
            held.append(pair)
            size += len(pair[0])
            if size > PLACES_AT_ONCE:
                yield self._alike(text, *map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield self._alike(text, *map(np.concatenate, zip(*held)))

    def _near(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places where a piece and half of the next agree, and most of the characters behind are near by."""
        for begin in range(0, len(text) - self.margin, PLACES_AT_ONCE):
            part = text[begin:begin + PLACES_AT_ONCE + self.margin]
            grams, eights = self._grams(part), _eights(part)
            for offset, known, counts, firsts, places in self._lookups:
                bucket = self._buckets(*grams, offset)[:min(PLACES_AT_ONCE, len(part) - self.margin)]
                at = np.flatnonzero(known.take(bucket))
                bucket = bucket.take(at)
                count = counts.take(bucket)
                total = np.cumsum(count, dtype=np.int64)
                low = 0
                while low < len(at):
                    high = max(low + 1, int(np.searchsorted(total, total[low] - count[low] + PLACES_AT_ONCE, "right")))
                    some = count[low:high]
                    first = firsts[bucket[low:high]] - (np.cumsum(some) - some)
                    own = places.take(np.repeat(first, some) + np.arange(some.sum()))
                    close = np.repeat(at[low:high], some)
                    kept = self._at_hand(eights, close, own)
                    yield begin + close[kept], own[kept]
                    low = high

    def _at_hand(self, eights: np.ndarray, at: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Where all but one character of the next piece, and all but two of the next two, stand near their own places.

        Of these characters the first eight are looked at.
        """
        wanted, start = self._eights.take(own + self.size), at + self.size
        kept = np.arange(len(at))
        for pieces in (1, 2):
            missing = np.uint64(0x8080808080808080 >> 8 * max(0, 8 - pieces * self.size))
            for shift in range(-pieces, pieces + 1):
                differs = eights.take(start + shift)
                differs ^= wanted
                near = differs & _LOW_BITS
                near += _LOW_BITS
                near |= differs
                near &= missing
                missing = near
            good = np.flatnonzero(np.bitwise_count(missing) <= pieces)
            kept, wanted, start = kept[good], wanted[good], start[good]
        return kept

    def _alike(self, text: np.ndarray, at: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places where the next piece has at most one edit, the next two have at most two, and so on."""
        far = np.int8(99)
        # Edits between the characters behind the piece and as many of the text's, or up to ``after`` fewer or more.
        edits = {shift: np.full(len(at), shift, np.int8) for shift in range(MOST_AFTER + 1)}
        for row in range(self.size * MOST_AFTER):
            wanted, now = self._characters.take(own + (self.size + row)), {}
            reach = row // self.size + 1
            for shift in range(max(-reach, -row - 1), reach + 1):
                ways = []
                if shift in edits and row + shift >= 0:
                    ways.append(edits[shift] + (text.take(at + (self.size + row + shift)) != wanted))
                if shift + 1 in edits:
                    ways.append(edits[shift + 1] + np.int8(1))
                if shift - 1 in now:
                    ways.append(now[shift - 1] + np.int8(1))
                now[shift] = reduce(np.minimum, ways) if ways else np.full(len(at), far)
            edits = now
            if (row + 1) % self.size == 0:
                kept = np.flatnonzero((reduce(np.minimum, edits.values()) <= reach) | (self._behind[own] < reach))
                at, own, edits = at[kept], own[kept], {shift: e[kept] for shift, e in edits.items()}
        return at, own


class ItemIndex:
    """Pieces of up to some thousand benchmark items."""

    def __init__(self, texts: list[str], similarity: float):
        text, self.bounds, _ = plain_texts(*text_bytes(pa.array(texts, pa.string())))
        self.texts = [text[a:b - 1] for a, b in zip(self.bounds.tolist(), self.bounds[1:].tolist())]
        self.edits = np.array([allowed_edits(len(t), similarity) if t else 0 for t in self.texts], np.int64)
        longest = max(map(len, self.texts), default=0)
        characters = np.append(_characters(text), np.zeros((longest + 2) * (MOST_AFTER + 1), np.uint32))

        @cache
        def common(size: int) -> np.ndarray:
            """How often the items hold the characters from each place on."""
            _, which, count = np.unique(_grams(characters, size), return_inverse=True, return_counts=True)
            return count[which]

        groups: dict[int, list[np.ndarray]] = {}
        behind = np.zeros(len(characters), np.int8)
        for start, item, edits in zip(self.bounds.tolist(), self.texts, self.edits.tolist()):
            if len(item.encode()) >= LEAST_BYTES:
                size = max(1, len(item) // (edits + 1 + LEAST_AFTER))
                pieces = len(item) // size
                # Each piece more than `edits` is one more good place to start, so the commonest can be left out.
                places = start + size * np.arange(max(pieces - MOST_AFTER, edits + 1))
                chosen = np.argsort(common(size)[places], kind="stable")[:edits + 1]
                behind[places] = np.minimum(pieces - 1 - np.arange(len(places)), MOST_AFTER)
                groups.setdefault(size, []).append(places[chosen])
        self.pieces = [Pieces(characters, np.concatenate(places), behind, size) for size, places in groups.items()]

    def candidates(self, text: str, bounds: np.ndarray) -> np.ndarray:
        """Text, item, and first and last character of the stretches that may hold the item."""
        longest = max((p.margin for p in self.pieces), default=0)
        characters = np.append(_characters(text), np.zeros(longest, np.uint32))
        found = [(at, own) for p in self.pieces for at, own in p.found(characters) if len(at)]
        if not found:
            return np.zeros((0, 4), np.int64)
        at, own = (np.concatenate(x) for x in zip(*found))
        item, row = (np.searchsorted(b, x, "right") - 1 for b, x in ((self.bounds, own), (bounds, at)))
        start = at - (own - self.bounds[item])
        order = np.lexsort((start, item, row))
        row, item, start = row[order], item[order], start[order]
        # Stretches that overlap by most of the item are searched as one.
        opens = np.ones(len(row), bool)
        opens[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > self.edits[item[1:]])
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(row)) - 1
        row, item = row[first], item[first]
        low = np.maximum(start[first] - self.edits[item], bounds[row])
        high = np.minimum(start[last] + np.diff(self.bounds)[item] - 1 + self.edits[item], bounds[row + 1] - 1)
        return np.stack([row, item, low, high], 1)


def _search(docs: DataFrame, items: list, similarity: float, schema: str) -> DataFrame:
    index, ids = ItemIndex([r["text"] for r in items], similarity), [r["item_id"] for r in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, bounds = text_bytes(batch.column("text"))
            best: dict[tuple[int, int], float] = {}
            for i, j in slices(bounds):
                plain, first, _ = plain_texts(whole[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                for text, item, low, high in index.candidates(plain, first).tolist():
                    if best.get((i + text, item)) == 1.0:
                        continue
                    wanted, part = index.texts[item], plain[low:high]
                    found = 1.0 if wanted in part else 1 - edit_distance_within(wanted, part) / len(wanted)
                    if found >= similarity:
                        best[i + text, item] = max(found, best.get((i + text, item), 0.0))
            rows = pa.array([text for text, _ in best], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), pa.array([ids[item] for _, item in best], pa.int64()),
                                              pa.array(list(best.values()), pa.float64())], ["doc_id", "item_id", "similarity"])

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of a document and a benchmark item that stands in it, with their ``similarity``.

    Texts are compared as small-letter words joined by a space. Similarity is one
    minus the edits per character between the item and the best part of the
    document; all pairs of at least ``similarity`` are found. Items are searched in blocks
    of bounded size, each against all documents; the work grows with the items. Items of fewer than
    ``LEAST_BYTES`` bytes say too little and are not searched; nulls are empty. Rows that repeat a
    document or an item give a row each.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, similarity double"
    items = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    # Written block by block, so that the driver holds the items and the index of one block only.
    found = (written(_search(docs, items.where(block == b).collect(), similarity, schema), "leaks") for b in range(blocks))
    return reduce(DataFrame.unionByName, found)


def leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
