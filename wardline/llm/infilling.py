"""Fill-in-the-middle: texts rearranged so that a model learns to fill gaps.

All texts of a slice are one byte array. Cuts are found by one scan over it; a
difference array turns them into the distance that every byte moves, and one
scatter writes all outputs. Rearranged texts are put back by the inverse
gather, from the output alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.corpus import read_table
from wardline.llm.textbatch import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a marker
# Of 100 texts this many stay as they are, and of 100 others this many put the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
PLAIN, PSM, SPM = 0, 1, 2
FORMS = ("plain", "psm", "spm")
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def _marks(data: np.ndarray) -> np.ndarray:
    """Positions of all markers."""
    if len(data) < MARK:
        return np.zeros(0, np.int64)
    inner = data[1:-1]
    letter = (inner == PREFIX[1]) | (inner == SUFFIX[1]) | (inner == MIDDLE[1])
    return np.flatnonzero((data[:-2] == PREFIX[0]) & letter & (data[2:] == PREFIX[2]))


def _moves(where: np.ndarray, by: np.ndarray, length: int) -> np.ndarray:
    """The distance every byte moves: ``by`` from each position ``where`` on (ascending; the last one counts where they repeat)."""
    last = np.append(where[1:] > where[:-1], True) if len(where) else np.zeros(0, bool)
    where, by = where[last], by[last]
    steps = np.zeros(length + 1, np.int64)
    steps[where] = np.diff(by, prepend=0)
    return np.cumsum(steps[:-1])


class Rearranged:
    """Texts (bytes with bounds) and their rearranged outputs."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, draws: np.ndarray):
        """``draws`` holds four random numbers for each text: two cuts, whether it is rearranged, and how."""
        lead = (data & 0xC0) != 0x80
        letter = _LETTER[data]
        begins = lead.copy()  # a unit is a run of letters or any other character
        begins[1:] &= ~(letter[1:] & letter[:-1])
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        begins[inner] = True
        units = np.append(np.flatnonzero(begins), len(data))
        first = np.searchsorted(units[:-1], bounds)
        self.n = np.diff(first)
        cuts = np.sort(draws[:, :2] % (self.n[:, None] + 1), axis=1)
        start, end = bounds[:-1], bounds[1:]
        one, two = (np.where(cuts[:, c] < self.n, units[np.minimum(first[:-1] + cuts[:, c], len(units) - 1)], end) for c in (0, 1))

        marks = _marks(data)
        text = np.searchsorted(bounds, marks, "right") - 1
        marked = np.zeros(len(start), bool)
        marked[text[marks + MARK <= end[text]]] = True
        plain = (start == end) | marked | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT)
        self.form = np.where(plain, PLAIN, np.where(draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT, SPM, PSM))

        characters = np.concatenate([[0], np.cumsum(lead)])
        self.prefix_chars, self.middle_chars = characters[one] - characters[start], characters[two] - characters[one]
        self.bounds = np.concatenate([[0], np.cumsum(end - start + np.where(plain, 0, 3 * MARK))])
        self.data = self._scatter(data, start, one, two, end)

    def _scatter(self, data, start, one, two, end) -> np.ndarray:
        new, psm, spm = self.bounds[:-1], self.form == PSM, self.form == SPM
        suffix = end - two
        # Where prefix, middle and suffix of every text begin in the output.
        prefix_at = new + np.select([psm, spm], [MARK, 2 * MARK + suffix], 0)
        middle_at = np.where(psm | spm, new + 3 * MARK + suffix + one - start, prefix_at + one - start)
        suffix_at = np.select([psm, spm], [new + 2 * MARK + one - start, new + MARK], prefix_at + two - start)
        where = np.stack([start, one, two], 1).ravel()
        by = np.stack([prefix_at - start, middle_at - one, suffix_at - two], 1).ravel()
        out = np.zeros(int(self.bounds[-1]), np.uint8)
        out[np.arange(len(data)) + _moves(where, by, len(data))] = data
        for marker, at in ((PREFIX, prefix_at), (MIDDLE, middle_at), (SUFFIX, suffix_at)):
            for i, byte in enumerate(marker):
                out[at[psm | spm] - MARK + i] = byte
        return out


def restored(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The original texts (bytes and bounds) from rearranged ones and their forms."""
    marks = _marks(data)
    text = np.searchsorted(bounds, marks, "right") - 1
    moved = form != PLAIN
    marks = marks[moved[text] & (marks + MARK <= bounds[text + 1])].reshape(-1, 3)  # three in each, in output order
    start, end = bounds[:-1], bounds[1:]
    new = np.concatenate([[0], np.cumsum(end - start - np.where(moved, 3 * MARK, 0))])
    # The output stretches in the order of the original: prefix, middle, suffix.
    from_, to = np.stack([start, end, end], 1), np.stack([end, end, end], 1)
    psm = form[moved] == PSM
    middle = (marks[:, 2] + MARK, end[moved])
    earlier, later = (marks[:, 0] + MARK, marks[:, 1]), (marks[:, 1] + MARK, marks[:, 2])
    for k, (a, b) in enumerate(((earlier, later), (middle, middle), (later, earlier))):
        from_[moved, k], to[moved, k] = np.where(psm, a[0], b[0]), np.where(psm, a[1], b[1])
    at = new[:-1, None] + np.concatenate([np.zeros((len(start), 1), np.int64), np.cumsum(to - from_, 1)[:, :2]], 1)
    source = np.arange(int(new[-1])) + _moves(at.ravel(), (from_ - at).ravel(), int(new[-1]))
    return data[source], new


def rearrange_documents(docs: DataFrame, seed: int = 1, texts: bool = True) -> DataFrame:
    """Every document as a fill-in-the-middle example.

    A text is cut at two of its units (runs of ASCII letters, or single other
    characters) into prefix, middle and suffix. Cuts and form follow from
    ``seed`` and ``doc_id`` alone, so another run gives the same examples.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: unchanged, for a share of the texts, for empty and null ones, and
    for those that contain a marker themselves.

    Returns doc_id, n (units), form, prefix_chars and middle_chars (null if plain),
    output_sha256, restored_sha256 (of the text rebuilt from the output) and,
    with ``texts``, ``output``. Repeated rows give repeated results; a null id
    draws like the word ``null``; other columns are ignored.
    """
    draws = F.unhex(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256), 1, 32))
    schema = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
              + ", output string" * texts)

    def digests(data: np.ndarray, bounds: np.ndarray) -> list[str]:
        whole = memoryview(data)
        return [hashlib.sha256(whole[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, limits = text_bytes(batch.column("text"))
            numbers = np.frombuffer(b"".join(batch.column("draws").to_pylist()), ">u4").reshape(-1, 4).astype(np.int64)
            for a, b in slices(limits):
                bounds = limits[a:b + 1] - limits[a]
                out = Rearranged(every[limits[a]:limits[b]], bounds, numbers[a:b])
                back, back_bounds = restored(out.data, out.bounds, out.form)
                plain = out.form == PLAIN
                columns = [batch.column("doc_id")[a:b], pa.array(out.n), pa.array(np.array(FORMS)[out.form]),
                           pa.array(out.prefix_chars, mask=plain), pa.array(out.middle_chars, mask=plain),
                           pa.array(digests(out.data, out.bounds)), pa.array(digests(back, back_bounds))]
                if texts:
                    offsets = pa.py_buffer(out.bounds.astype(np.int64))
                    large = pa.LargeStringArray.from_buffers(b - a, offsets, pa.py_buffer(out.data))
                    columns.append(large.cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", draws.alias("draws")).mapInArrow(rearrange, schema)


def rearranged_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents as fill-in-the-middle examples, by digest."""
    return rearrange_documents(read_table(spark, root, "documents"), texts=False)
