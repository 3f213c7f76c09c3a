"""Removal of byte strings that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.corpus import read_table, unsqueezed
from wardline.llm.repeats import WindowRule, joined_runs, with_repeated_runs
from wardline.llm.suffix_order import equal_windows

LENGTH = 100


def remove_repeated_substrings(docs: DataFrame, length: int = LENGTH, spread_above: int = 500) -> DataFrame:
    """Remove every byte that a ``length``-byte string covers which also starts earlier.

    Earlier means in a document with a smaller id, or sooner in the same one.
    Strings are judged on the input, not on what is left, and never span
    documents. Returns ``doc_id``, ``kept`` (the remaining bytes; a cut may fall
    inside a character), ``n_bytes`` and ``runs`` (removed byte ranges, start and end).

    Where one gram stands in more than ``spread_above`` different surroundings, the
    comparison is dealt out string by string; the result is the same.

    A null text is empty. A null id is the smallest. Of rows that repeat an id,
    none comes before the other at the same place. Every input row gives one row.
    """
    rule = WindowRule(length, gram=max(1, length * 8 // 25, length - 127), words=False, other_documents=False,
                      classes=equal_windows, spread_above=spread_above)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for text, runs in zip(unsqueezed(batch.column("ztext")), batch.column("runs").to_pylist()):
                gone = joined_runs(runs)
                edges = [0, *(e for run in gone for e in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in gone])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, span)],
                ["doc_id", "kept", "n_bytes", "runs"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, n_bytes long, runs array<struct<start: long, end: long>>"
    return with_repeated_runs(docs, rule).mapInArrow(cut, schema)


def repeated_substrings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and a digest of the rest."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", "n_bytes", "n_bytes - octet_length(kept) AS n_removed", "CAST(size(runs) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256")
