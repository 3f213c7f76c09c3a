"""Document fingerprints by consistent weighted sampling.

Every term of a document is drawn with a chance in proportion to its weight,
and consistently: two documents draw the same sample as often as their weighted
terms agree. The share of equal samples estimates the generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.corpus import document_key, read_table
from wardline.llm.textbatch import WindowHash, byte_codes, mixed, slices, text_bytes, word_bounds

SAMPLES, SHINGLE_WORDS = 128, 3

# Two hashes per term and sample pick the draws of consistent weighted sampling: a gamma variable (shape 2)
# with a uniform one, and another gamma variable.
_DRAWS = 1 << 16
_random = np.random.RandomState(11)
_RATIO, _COST, _SHIFT = _random.gamma(2, 1, _DRAWS), np.log(_random.gamma(2, 1, _DRAWS)), _random.uniform(0, 1, _DRAWS)
_FACTORS = _random.randint(1, 1 << 62, SAMPLES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64(0xFFFFFFFF)


def _fixed(values: np.ndarray) -> np.ndarray:
    """Numbers from -64 to 64 in steps of 2^-25, in the upper half of 64 bits."""
    return np.rint(values * (1 << 25)).astype(np.int64).astype(np.uint64) << np.uint64(32)


def _deduction(draw: np.ndarray, step: np.ndarray) -> np.ndarray:
    """What a term's weight, rounded down to a drawn ``step``, takes off its cost."""
    return _fixed(_RATIO[draw] * (step - _SHIFT[draw] + 1))


_COSTS = _fixed(_COST + 64)
_SINGLE = _deduction(np.arange(_DRAWS), np.zeros(_DRAWS))  # for terms that occur once: the step is 0


def signatures(data: np.ndarray, bounds: np.ndarray, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of ``SAMPLES`` 16-bit samples per text; zeros without words.

    Terms are runs of ``shingle_words`` words, weighted by how often they occur; a
    shorter text is one term.
    """
    starts, ends, first = word_bounds(data, bounds)
    words = WindowHash(WindowHash(byte_codes(data)).at(starts, ends))
    count = np.diff(first)
    terms = np.where(count > 0, np.maximum(count - shingle_words + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), terms)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(terms) - terms, terms) + first[text]
    term = words.at(begin, np.minimum(begin + shingle_words, first[text + 1]))
    # Equal terms of one text become one with their number as weight.
    order = np.argsort(mixed(term + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    term, text = term[order], text[order]
    opens = np.ones(len(term), bool)
    opens[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(opens)
    weight = np.diff(np.append(at, len(term)))
    term, text = term[at], text[at]
    out = np.zeros((len(count), SAMPLES), np.uint16)
    if not len(term):
        return out
    heads = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    repeated = np.flatnonzero(weight > 1)
    log_weight = np.log(weight[repeated])
    hashed, draw, ranked, taken = (np.empty_like(term) for _ in range(4))
    for i, factor in enumerate(_FACTORS):
        np.multiply(term, factor, out=hashed)
        np.right_shift(hashed, np.uint64(48), out=draw)
        np.take(_COSTS, draw.view(np.int64), out=ranked, mode="clip")
        np.right_shift(hashed, np.uint64(32), out=draw)
        np.bitwise_and(draw, np.uint64(_DRAWS - 1), out=draw)
        np.take(_SINGLE, draw.view(np.int64), out=taken, mode="clip")
        if len(repeated):
            own = draw[repeated].view(np.int64)
            step = np.floor(log_weight / _RATIO[own] + _SHIFT[own])
            taken[repeated] = _deduction(own, step)
            # Another step is another sample; step 0 is the one that a single occurrence draws.
            hashed[repeated] = np.where(step == 0, hashed[repeated], mixed(hashed[repeated] + step.astype(np.int64).astype(np.uint64)))
        np.subtract(ranked, taken, out=ranked)
        np.right_shift(hashed, np.uint64(8), out=hashed)
        np.bitwise_and(hashed, _LOW, out=hashed)
        np.bitwise_or(ranked, hashed, out=ranked)
        drawn = np.minimum.reduceat(ranked, heads) & _LOW
        out[text[heads], i] = (mixed(drawn) >> np.uint64(40)).astype(np.uint16)
    return out


def _signatures(texts: list[str]) -> np.ndarray:
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    parts = [signatures(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]) for i, j in slices(bounds, 1 << 19)]
    return np.concatenate(parts) if parts else np.zeros((0, SAMPLES), np.uint16)


def _hex(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes().hex() for r in rows], pa.string())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal) of every row; a null text is empty.

    Equal texts have equal fingerprints. Texts without words share one of zeros.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _signatures([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _hex(found)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row."""
    return (a == b).mean(axis=1)


def _with_followers(docs: DataFrame) -> DataFrame:
    """Documents in order of id, in parts that each end with a copy of the next part's first document.

    The copies (``guest``) let every task see the follower of its last document.
    The last part ends with the very first document.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", document_key().alias("doc_key"), "text")
    marks = docs.agg(F.min("doc_key").alias("least"),
                     F.percentile_approx("doc_key", [i / parts for i in range(1, parts)] or [0.5]).alias("cuts")).first()
    heads = np.unique(np.array([marks["least"] or 0, *(marks["cuts"] or [])], np.int64))  # first id of every part

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            key = batch.column("doc_key").to_numpy(False)
            part = np.searchsorted(heads, key, "right") - 1
            again = np.flatnonzero(heads[part] == key)
            packed = pa.array([pack((t or "").encode()) for t in batch.column("text").to_pylist()], pa.binary())
            rows = pa.array(np.concatenate([np.arange(len(key)), again]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([part, (part[again] - 1) % len(heads)])), pa.array(np.arange(len(rows)) >= len(key)),
                 *(c.take(rows) for c in (batch.column("doc_id"), batch.column("doc_key"), packed))],
                ["part", "guest", "doc_id", "doc_key", "ztext"])

    return (docs.mapInArrow(deal, f"part long, guest boolean, doc_id {docs.schema['doc_id'].dataType.simpleString()}, doc_key long, ztext binary")
            .repartition("part").sortWithinPartitions("part", "guest", "doc_key", "ztext"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edit replaces the last half of a text (rounded down, in characters) by as
    many characters from the start of the next document by id, or all it has;
    the first document follows the last. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    fingerprint to the edited text's (``near_edited``) and to the next document's
    (``near_next``). A null text is empty, a null id comes first, and rows that
    repeat an id follow each other.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        held = None  # the last row of a batch waits for its follower
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                some = pa.Table.from_batches([some] if held is None else [held, some]).combine_chunks()
                held = some.slice(len(some) - 1).to_batches()[0]
                texts = [unpack(t).decode() for t in some["ztext"].to_pylist()]
                own = [i for i, guest in enumerate(some["guest"].to_pylist()[:-1]) if not guest]
                edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in own]
                prints, changed, rows = _signatures(texts), _signatures(edited), np.array(own, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"].combine_chunks().take(pa.array(rows)), pa.array([len(texts[i]) for i in own], pa.int64()),
                     pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()), _hex(prints[rows]), _hex(changed),
                     pa.array(likeness(prints[rows], changed)), pa.array(likeness(prints[rows], prints[rows + 1]))], names)

    return _with_followers(docs).mapInArrow(
        compare, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def compare_with_edits_job(spark: SparkSession, folder: str) -> DataFrame:
    """How alike every document is to an edited version of itself and to its neighbour."""
    return compare_with_edits(read_table(spark, folder, "documents"))
