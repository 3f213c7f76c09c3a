"""Near-duplicate groups by SimHash fingerprints joined on shared bit blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardline.llm.components import connected_components
from wardline.llm.corpus import read_table, written

SHINGLE_WORDS, MAX_BITS = 3, 2
_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles (repeats included), ASCII case ignored; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    size = min(shingle_words, len(words))
    hashes = np.array([xxh64_intdigest(joined[a:b - 1], _SEED) for a, b in zip(starts, starts[size:])], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every row; a null text is empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, spare_blocks: int = 4) -> DataFrame:
    """Pairs (a, b) of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    The 64 bits fall into ``max_bits + spare_blocks`` blocks. Differing bits touch
    at most ``max_bits`` of them, so a close pair agrees on some choice of
    ``spare_blocks`` blocks and meets in the join on those bits. More spare
    blocks mean longer, more selective keys.
    """
    edges = np.linspace(0, 64, max_bits + spare_blocks + 1).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(blocks, spare_blocks)]
    keys = F.array(*(F.struct(F.lit(i).alias("choice"),
                              F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bits"))
                     for i, m in enumerate(masks)))
    dealt = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    left, right = dealt.withColumnRenamed("fingerprint", "a"), dealt.withColumnRenamed("fingerprint", "b")
    return (left.join(right, ["choice", "bits"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns every row's ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest id in its group. Texts without words share fingerprint zero and
    link like any other. Copies count as one fingerprint, so a group of many
    copies costs no pairs. Null ids are never the smallest; a group with no other
    id has a null ``component_id``.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = connected_components(close_pairs(distinct, max_bits))
    linked = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = linked.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
