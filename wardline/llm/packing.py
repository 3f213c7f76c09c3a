"""Best-fit packing of tokenized documents into sequences of fixed length."""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardline.llm.corpus import read_table, written
from wardline.llm.textbatch import slices, text_bytes

SEQUENCE_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"
END_ID = 0
# Text encoded at once: more means fewer words encoded again, and more memory.
BYTES_AT_ONCE = 10 << 20
_RANK = 1 << 44
_MARK = "\x01"
# Lower-case Latin letters, then ASCII punctuation.
_STEM_AND_TAIL = r"^(?P<stem>[a-z\x{df}-\x{f6}\x{f8}-\x{ff}]+)(?P<tail>[!-/:-@\[-`{-~]*)$"


class WordTokenizer:
    """Token ids of many texts, each different word encoded once.

    For vocabularies that never join text across white space: a word's ids do not
    depend on its neighbours. Punctuation that ends a word of letters is looked
    up apart from it, as the vocabulary splits there too. Texts that may hold one of
    the added tokens, such as an end mark, are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._encoder = Tokenizer.from_str(definition)
        self._mark = self._encode(_MARK)
        parsed = json.loads(definition)
        model = parsed["model"]
        self._added = [token["content"] for token in parsed.get("added_tokens") or []]
        suffix = model.get("end_of_word_suffix")
        self._ends = np.zeros(max(model["vocab"].values()) + 1, bool)
        self._ends[[i for token, i in model["vocab"].items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._encoder.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _lists(self, words: pa.Array, plain: bool) -> pa.ListArray:
        """Ids of every word, all encoded in one call.

        Plain words end with a token that says so; between others stands a mark.
        """
        if not len(words):
            return pa.array([], pa.list_(pa.uint32()))
        whole = pa.ListArray.from_arrays([0, len(words)], words)
        ids = self._encode(pc.binary_join(whole, " " if plain else f" {_MARK} ")[0].as_py())
        ends = np.flatnonzero(self._ends[ids]) + 1 if plain else np.append(np.flatnonzero(ids == self._mark[0]), len(ids))
        if len(ends) != len(words):  # a word holds the mark, or falls into parts
            return pa.array([self._encode(w) for w in words.to_pylist()], pa.list_(pa.uint32()))
        if not plain:
            gaps = ends[:-1]
            ids, ends = np.delete(ids, gaps), ends - np.arange(len(ends))
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text's ids."""
        whole = pa.array(np.zeros(len(texts), bool))
        for token in self._added:
            whole = pc.or_(whole, pc.match_substring(texts, token, ignore_case=True))
        if not pc.any(whole).as_py():
            return self._ids_by_word(texts)
        ids, bounds = self._ids_by_word(pc.if_else(whole, "", texts))
        parts = np.split(ids, bounds[1:-1] - bounds[0])
        for i in np.flatnonzero(whole.to_numpy(False)).tolist():
            parts[i] = self._encode(texts[i].as_py())
        return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))

    def _ids_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.if_else(pc.string_is_ascii(texts), pc.ascii_lower(texts), texts)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        parts = pc.extract_regex(words.dictionary, _STEM_AND_TAIL)
        joined = parts.is_valid()
        stems, tails = (parts.filter(joined).field(i).dictionary_encode() for i in (0, 1))
        others = words.dictionary.filter(pc.invert(joined))
        pool = pa.concat_arrays([self._lists(stems.dictionary, True), self._lists(tails.dictionary, False),
                                 self._lists(others, False), pa.array([[]], pa.list_(pa.uint32()))])
        both = np.full((len(joined), 2), len(pool) - 1)  # what each word is made of; the last entry is nothing
        chosen = joined.to_numpy(False)
        both[chosen, 0] = stems.indices.to_numpy()
        both[chosen, 1] = tails.indices.to_numpy() + len(stems.dictionary)
        both[~chosen, 0] = np.arange(len(others)) + len(stems.dictionary) + len(tails.dictionary)
        made = pool.take(pa.array(both.ravel()))
        of_word = pa.ListArray.from_arrays(made.offsets.take(pa.array(np.arange(0, len(made) + 1, 2))), made.values)
        found = of_word.take(words.indices)
        return found.values.to_numpy(), found.offsets.to_numpy()[split.offsets.to_numpy() - split.offsets[0].as_py()]


@lru_cache(1)
def tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, size: int, with_ids: bool) -> DataFrame:
    """Documents as pieces of at most ``size`` tokens, an end token closing each document."""
    kinds = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]
    kinds = kinds if with_ids else kinds[:-1]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = tokenizer(definition).ids
        for batch in batches:
            row, pieces = [], []
            texts = pc.fill_null(batch.column("text"), "")
            for low, high in slices(text_bytes(texts)[1], BYTES_AT_ONCE):
                ids, bounds = ids_of(texts.slice(low, high - low))
                for i, (first, last) in enumerate(zip(bounds.tolist(), bounds[1:].tolist()), low):
                    own = ids[first:last].tobytes() + END_ID.to_bytes(4, "little")
                    for n, at in enumerate(range(0, len(own), 4 * size)):
                        part = own[at:at + 4 * size]
                        row.append(i)
                        pieces.append((n, at // 4, len(part) // 4, crc32(part), part if with_ids else None))
                pa.default_memory_pool().release_unused()
            columns = list(zip(*pieces)) if pieces else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), *(pa.array(c, t) for c, (_, t) in zip(columns, kinds))],
                ["doc_id", *(name for name, _ in kinds)])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids binary" * with_ids)


def plan_sequences(counts: dict[int, int], size: int) -> np.ndarray:
    """Best fit over piece lengths: what each sequence holds, without looking at single pieces.

    Takes the longest length left, then again and again the longest that still
    fits, and repeats that filling as often as the counts allow. Returns runs of
    pieces, one row each, by length and rank: length, first rank, pieces per
    sequence, first sequence, offset of the first piece. Their number depends
    on the lengths (``size`` at most), not on the pieces.
    """
    left = dict(counts)
    lengths = sorted(left)
    used = dict.fromkeys(lengths, 0)
    runs, sequence = [], 0
    while lengths:
        room, filling, offset = size, {}, 0
        at = len(lengths)
        while room and (at := min(at, bisect_right(lengths, room))):
            length = lengths[at - 1]
            filling[length] = min(room // length, left[length])
            room -= filling[length] * length
            at -= 1
        times = min(left[x] // n for x, n in filling.items())
        for length, n in filling.items():
            runs.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                lengths.remove(length)
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0 without holes.

    A common length is numbered in many parts at once; the parts' sizes then
    shift the numbers.
    """
    parts = max(64, total // 500_000)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy("length", "part").count()
             .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    return (dealt.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "part"])
            .withColumn("rank", F.col("rank") + F.col("shift")).drop("part", "shift"))


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place all documents in as few sequences of at most ``size`` tokens as best fit finds.

    ``vocabulary`` is the path of a tokenizer definition on the submitting machine;
    tasks get its content. Only documents longer than ``size`` are cut. Returns
    one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its document's
    tokens before it), ``length``, ``ids_crc32``, with ``with_ids`` the ``ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset`` there. Null and empty texts are
    one end token. Rows that repeat an id are packed as documents of their own.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    pieces = written(token_pieces(docs, definition, size, with_ids), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    plan = plan_sequences(counts, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] * _RANK + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(False) for c in ("length", "rank"))
            run = plan[np.searchsorted(keys, length * _RANK + rank, "right") - 1].T
            turn = rank - run[1]
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(run[3] + turn // run[2]), pa.array(run[4] + turn % run[2] * length)],
                [*kept, "sequence_id", "offset"])

    columns = ["doc_id", *(c for c in pieces.columns if c != "doc_id")]
    schema = ", ".join(f"{n} {t}" for n, t in pieces.select(columns).dtypes)
    return (ranked(pieces, sum(counts.values())).select(*columns, "rank")
            .mapInArrow(place, f"{schema}, sequence_id long, offset long"))


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in the packed training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
