"""Repeated windows of a corpus: which stretches of a document occurred before.

A window is a run of ``length`` units (bytes or words) of one document. Every
window is assigned to an *anchor*, the smallest hash among the grams inside
it, so equal windows have equal anchors wherever they stand. Consecutive
windows with one anchor form a *stretch*; documents are covered by one stretch
per few dozen units instead of one row per position.

1. Stretches meet by anchor. Equal stretches repeat as a whole: all but the
   earliest are marked. Copies within one task collapse before the shuffle,
   so a text that fills a third of the corpus is a few rows per task.
2. Where one anchor has several different stretches (the edges of a repeated
   passage), the windows themselves have to be compared. These stretches
   travel with their text to the tasks of their anchor, where an index over
   the texts (suffix array or FM-index) groups equal windows. Anchors with
   very many different stretches are dealt by window instead of by anchor;
   the commonest, found in a first pass, also by stretch in step 1.
3. The marked runs are collected per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardline.llm.corpus import document_key, squeezed, text_version, unsqueezed, written
from wardline.llm.textbatch import WindowHash, byte_codes, mixed, slices, sliding_minimum, text_bytes, word_bounds

# Anchors that are dealt by content from the start.
CROWDED_MOST = 10_000
# Text that one index covers, and rows of a task that are held at once.
INDEX_BYTES = 4 << 20
HELD_BYTES = 32 << 20
_WIDTH, _START, _VERSION = 7, 31, 25  # bits of a place: windows less one, start, text version
_MARKS = "doc_key long, place long, units long, anchor long, spread boolean"
_STRETCHES = "route long, stretch long, doc_key long, place long"


@dataclass(frozen=True)
class WindowRule:
    """What a window is and when an equal window counts as an earlier one.

    ``classes(pieces, piece, unit, length)`` gets stretches as byte strings and, for
    each window, the number of its stretch and its first unit there; it returns a
    class number per window, the same for equal windows. With ``other_documents``, only a window of a
    smaller document id counts; otherwise also one that starts earlier in the
    same document. ``length - gram`` is at most 127. An anchor with more than
    ``spread_above`` different stretches is dealt out window by window.
    """

    length: int
    gram: int
    words: bool
    other_documents: bool
    classes: Callable[[list[bytes], np.ndarray, np.ndarray, int], np.ndarray]
    spread_above: int = 500

    def later(self, key: np.ndarray, start: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows (sorted by document, start) that come after row ``first`` of their group."""
        after = key > key[first]
        return after if self.other_documents else after | ((key == key[first]) & (start > start[first]))

    def units(self, data: np.ndarray, bounds: np.ndarray):
        """Codes of the units, bounds of the texts in units, and the units' byte starts and ends."""
        if not self.words:
            return byte_codes(data), bounds, None, None
        starts, ends, first = word_bounds(data, bounds)
        return WindowHash(byte_codes(data)).at(starts, ends), first, starts, ends


def _start(place: np.ndarray) -> np.ndarray:
    return (place >> _WIDTH) & ((1 << _START) - 1)


def _place(version: np.ndarray, start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return (version << (_START + _WIDTH)) | (start << _WIDTH) | (windows - 1)


def _firsts(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: whether a row opens a group, and the row that opened its group."""
    opens = np.zeros(len(keys[0]), bool)
    opens[:1] = True
    for k in keys:
        opens[1:] |= k[1:] != k[:-1]
    return opens, np.maximum.accumulate(np.where(opens, np.arange(len(opens)), 0))


def stretches(codes: np.ndarray, bounds: np.ndarray, rule: WindowRule):
    """Anchor, content hash, text number, start and window count of every stretch."""
    none = np.zeros(0, np.int64)
    if len(codes) < rule.length:
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    hashes = WindowHash(codes)
    grams = hashes.windows(rule.gram)
    low = np.uint64((1 << max(22, len(codes).bit_length())) - 1)
    smallest = sliding_minimum((grams & ~low) | np.arange(len(grams), dtype=np.uint64), rule.length - rule.gram + 1)
    anchor = (smallest & low).astype(np.int64)
    long_enough = np.diff(bounds) >= rule.length
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[bounds[:-1][long_enough]] += 1
    inside[bounds[1:][long_enough] - rule.length + 1] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:len(anchor)] > 0
    turns = anchor[1:] != anchor[:-1]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | turns
    closes[:-1] &= ~inside[1:] | turns
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    at = anchor[first]
    content = mixed(hashes.at(first, last + rule.length) * np.uint64(3) + (at - first).astype(np.uint64))
    text = np.searchsorted(bounds, first, "right") - 1
    return grams[at], content, text, first - bounds[text], last - first + 1


def _runs(key: np.ndarray, version: np.ndarray, start: np.ndarray, units: np.ndarray):
    """Joined overlapping or touching runs of one document version."""
    order = np.lexsort((start, version, key))
    key, version, start, end = key[order], version[order], start[order], (start + units)[order]
    changes, _ = _firsts(key, version)
    group = np.cumsum(changes)
    # Ends grow within a document once shifted by its number; the running maximum then never leaks over.
    reach = np.maximum.accumulate(end + group * (1 << 40)) - group * (1 << 40)
    opens = changes.copy()
    opens[1:] |= start[1:] > reach[:-1]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(key)) - 1
    return key[first], version[first], start[first], (reach[last] - start[first]) if len(first) else first


def _batch(schema: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in schema.values()], list(schema))


def _column(table, name: str) -> np.ndarray:
    return table.column(name).to_numpy() if isinstance(table, pa.Table) else table.column(name).to_numpy(False)


def _whole_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that are sorted by ``route``, in tables of about ``HELD_BYTES`` that each end with a route."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size > HELD_BYTES:
            route = _column(batch, "route")
            cut = int(np.searchsorted(route, route[-1]))
            if cut or len(held) > 1 and held[-2].column("route")[-1].as_py() != route[-1]:
                yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
                held = [batch.slice(cut)]
                size = held[0].nbytes
    if held:
        yield pa.Table.from_batches(held)


def _crowds(rule: WindowRule):
    """Anchors with several different stretches in one batch and their number; anchor 0 has the number of all stretches."""
    least = max(2, rule.spread_above // 64)

    def crowds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            parts = [np.zeros((2, 0), np.uint64)]
            for i, j in slices(bounds):
                codes, own, _, _ = rule.units(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                parts.append(np.stack(stretches(codes, own, rule)[:2]))
            anchor, content = np.concatenate(parts, 1)
            order = np.lexsort((content, anchor))
            anchor, content = anchor[order], content[order]
            anchor = anchor[_firsts(anchor, content)[0]]
            first = np.flatnonzero(_firsts(anchor)[0])
            count = np.diff(np.append(first, len(anchor)))
            many = count >= least
            yield _batch({"anchor": np.append(anchor[first[many]].view(np.int64), 0), "n": np.append(count[many], len(anchor))})
    return crowds


def crowded_anchors(docs: DataFrame, rule: WindowRule) -> np.ndarray:
    """The anchors that hold more than a ten-thousandth of all stretches (so at most ten thousand), sorted."""
    counts = docs.select("text").mapInArrow(_crowds(rule), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    counts = written(counts, "anchor-counts")
    total = counts.where("anchor = 0").first()
    least = max(rule.spread_above, total["n"] // CROWDED_MOST if total else 0)
    rows = counts.where((F.col("anchor") != 0) & (F.col("n") > least)).orderBy(F.desc("n"), "anchor").limit(CROWDED_MOST).collect()
    return np.sort(np.array([r["anchor"] for r in rows], np.int64))


def _scan(rule: WindowRule, crowded: np.ndarray):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, versions = _column(batch, "doc_key"), _column(batch, "version")
            data, bounds = text_bytes(batch.column("text"))
            parts = []
            for i, j in slices(bounds):
                codes, own, _, _ = rule.units(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                anchor, content, text, start, windows = stretches(codes, own, rule)
                parts.append((anchor, content, text + i, start, windows))
            if not parts:
                continue
            anchor, content, text, start, windows = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((start, keys[text], content))
            anchor, content, text, start, windows = (x[order] for x in (anchor, content, text, start, windows))
            key, version = keys[text], versions[text]
            _, first = _firsts(content)
            known = rule.later(key, start, first)
            k, v, s, n = _runs(key[known], version[known], start[known], windows[known] + rule.length - 1)
            left = ~known
            route, content = anchor[left].view(np.int64), content[left].view(np.int64) | 3
            apart = np.isin(route, crowded)
            route = np.where(apart, content, route)
            content = np.where(apart, content, content ^ 2)
            yield _batch({
                "route": np.concatenate([route, mixed(k.view(np.uint64)).view(np.int64)]),
                "stretch": np.concatenate([content, n << 1]),  # even: a run that is known to repeat; bit 1: dealt by content
                "doc_key": np.concatenate([key[left], k]),
                "place": np.concatenate([_place(version[left], start[left], windows[left]), _place(v, s, np.ones_like(s))]),
            })
    return scan


def _compare(rule: WindowRule):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(repeated, _whole_routes(batches))

    def repeated(table: pa.Table) -> pa.RecordBatch:
        anchor, content, key, place = (_column(table, c) for c in ("route", "stretch", "doc_key", "place"))
        run = (content & 1) == 0
        k, v, s, n = [key[run]], [place[run] >> (_START + _WIDTH)], [_start(place[run])], [content[run] >> 1]
        anchor, content, key, place = (x[~run] for x in (anchor, content, key, place))
        order = np.lexsort((_start(place), key, content, anchor))
        anchor, content, key, place = (x[order] for x in (anchor, content, key, place))
        start = _start(place)
        opens, first = _firsts(anchor, content)
        again = rule.later(key, start, first)
        new_anchor, first_anchor = _firsts(anchor)
        different = np.bincount(np.cumsum(new_anchor) - 1, weights=opens)[np.cumsum(new_anchor) - 1] if len(anchor) else start
        k.append(key[again]), v.append(place[again] >> (_START + _WIDTH)), s.append(start[again])
        n.append((place[again] & 127) + rule.length)
        k, v, s, n = _runs(*(np.concatenate(x) for x in (k, v, s, n)))
        apart = (content & 2) > 0
        open_ = ~again & ((different > 1) | apart)
        return _batch({
            "doc_key": np.concatenate([k, key[open_]]),
            "place": np.concatenate([_place(v, s, np.ones_like(s)), place[open_]]),
            "units": np.concatenate([n, np.zeros(open_.sum(), np.int64)]),
            "anchor": np.concatenate([np.zeros_like(k), anchor[open_]]),
            "spread": np.concatenate([np.zeros(len(k), bool), (different > rule.spread_above)[open_] | apart[open_]]),
        })
    return compare


def _send(rule: WindowRule):
    """Rows of stretches with their text: by anchor, or window by window where an anchor is to be spread."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, bytes]] = []
            whole = zip(unsqueezed(batch.column("ztext")), batch.column("doc_key").to_pylist(), batch.column("marks").to_pylist())
            for text, key, marks in whole:
                if rule.words:
                    data = np.frombuffer(text, np.uint8)
                    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
                for mark in marks:
                    place, windows = mark["place"], (mark["place"] & 127) + 1
                    step = 1 if mark["spread"] else windows
                    for _ in range(0, windows, step):
                        first = (place >> _WIDTH) & ((1 << _START) - 1)
                        last = first + step - 1 + rule.length
                        piece = b" ".join(text[starts[first]:ends[last - 1]].split()) if rule.words else text[first:last]
                        route = xxh3_64_intdigest(piece) - (1 << 63) if mark["spread"] else mark["anchor"]
                        rows.append((route, key, place >> _WIDTH << _WIDTH | step - 1, piece))
                        place += 1 << _WIDTH
            yield _collapsed(rule, rows)
    return send


def _collapsed(rule: WindowRule, rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    """Of single windows that are equal within the batch, only the earliest keeps its text and
    its route; the others are known to repeat."""
    rows.sort(key=lambda r: (r[0], r[3], r[1], r[2]))
    route, key, place = (np.fromiter((r[i] for r in rows), np.int64, len(rows)) for i in range(3))
    same = np.fromiter((i > 0 and r[3] == rows[i - 1][3] for i, r in enumerate(rows)), bool, len(rows))
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(rows))))
    known = rule.later(key, _start(place), first) & ((place & 127) == 0) if rows else same
    route = np.where(known, mixed(key.view(np.uint64)).view(np.int64), route)
    texts = pa.array([None if k else r[3] for k, r in zip(known.tolist(), rows)], pa.binary())
    sizes = pa.array([0 if k else len(r[3]) for k, r in zip(known.tolist(), rows)], pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(route), pa.array(key), pa.array(place), texts, sizes], ["route", "doc_key", "place", "piece", "bytes"])


def _match(rule: WindowRule):
    """Group equal windows of a task's stretches and mark those that are not the earliest."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(repeated, _whole_routes(batches))

    def repeated(table: pa.Table) -> pa.RecordBatch:
        route, key, place, sizes = (_column(table, c) for c in ("route", "doc_key", "place", "bytes"))
        known = sizes == 0
        order = np.argsort(route, kind="stable")
        order = order[~known[order]]
        # Equal windows share a route, so routes can be compared a few megabytes of text at a time.
        filled = np.cumsum(sizes[order]) // INDEX_BYTES
        new_route, opened = _firsts(route[order])
        cuts = np.flatnonzero(new_route & (filled != np.roll(filled[opened], 1)))
        parts = []
        for rows in np.split(order, cuts[cuts > 0]):
            windows = (place[rows] & 127) + 1
            row = np.repeat(np.arange(len(rows)), windows)
            unit = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            group = rule.classes(table.column("piece").take(pa.array(rows)).to_pylist(), row, unit, rule.length)
            parts.append(_not_first(rule, group, key[rows][row], place[rows][row] + (unit << _WIDTH)))
        again_key, again_place = (np.concatenate(x) for x in zip(*parts))
        k, p = np.concatenate([key[known], again_key]), np.concatenate([place[known], again_place])
        k, v, s, n = _runs(k, p >> (_START + _WIDTH), _start(p), np.full(len(k), rule.length))
        return _batch({"doc_key": k, "place": _place(v, s, np.ones_like(s)), "units": n})
    return match


def _not_first(rule: WindowRule, group: np.ndarray, key: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of the windows that are not the earliest of their class."""
    order = np.lexsort((_start(place), key, group))
    group, key, place = group[order], key[order], place[order]
    again = rule.later(key, _start(place), _firsts(group)[1])
    return key[again], place[again]


def with_repeated_runs(docs: DataFrame, rule: WindowRule) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the runs of units that earlier windows cover.

    Returns ``doc_id``, ``ztext`` (the compressed text) and ``runs``, an array of
    (start, units) that may touch or overlap; null where nothing repeats. A null
    id counts as the smallest id. Rows that repeat an id are told apart by their
    text; of such rows, equal ones share their runs.
    """
    docs = docs.select("doc_id", document_key().alias("doc_key"),
                       text_version().bitwiseAND(F.lit((1 << _VERSION) - 1)).alias("version"), "text")
    version = F.shiftright("place", _START + _WIDTH).alias("version")
    scanned = docs.select("doc_key", "version", "text").mapInArrow(_scan(rule, crowded_anchors(docs, rule)), _STRETCHES)
    marks = written(scanned.repartition("route").sortWithinPartitions("route").mapInArrow(_compare(rule), _MARKS), "repeat-marks")
    unclear = (marks.where("units = 0").groupBy("doc_key", version)
               .agg(F.collect_list(F.struct("place", "anchor", "spread")).alias("marks")))
    carried = squeezed(docs, "doc_key", "version")
    matched = (carried.join(unclear, ["doc_key", "version"]).select("doc_key", "ztext", "marks")
               .mapInArrow(_send(rule), "route long, doc_key long, place long, piece binary, bytes long")
               .repartition("route").sortWithinPartitions("route")
               .mapInArrow(_match(rule), "doc_key long, place long, units long"))
    start = F.shiftright("place", _WIDTH).bitwiseAND(F.lit((1 << _START) - 1)).alias("start")
    runs = (marks.where("units > 0").select("doc_key", "place", "units").unionByName(matched)
            .groupBy("doc_key", version).agg(F.collect_list(F.struct(start, "units")).alias("runs")))
    return (squeezed(docs, "doc_id", "doc_key", "version").join(runs, ["doc_key", "version"], "left")
            .select("doc_id", "ztext", "runs"))


def joined_runs(runs: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs as (start, end), in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["units"]) for r in runs or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
