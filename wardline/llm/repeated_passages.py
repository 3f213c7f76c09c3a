"""Removal of word passages that an earlier document holds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.corpus import read_table, unsqueezed
from wardline.llm.fm_index import equal_word_windows
from wardline.llm.repeats import WindowRule, joined_runs, with_repeated_runs

WORDS = 50


def remove_repeated_passages(docs: DataFrame, words: int = WORDS, spread_above: int = 500) -> DataFrame:
    """Remove every word covered by a run of ``words`` words that also starts in a document with a smaller id.

    Words are runs without ASCII white space, compared unchanged. Passages are
    judged on the input, not on what is left. Returns ``doc_id``, ``kept`` (the
    remaining words joined by one space), ``n_words`` and ``runs`` (removed word
    ranges, start and end). Where one gram stands in more than ``spread_above``
    different surroundings, the comparison is dealt out passage by passage; the
    result is the same.

    A null text has no words. A null id is the smallest. Rows that repeat an id
    do not remove each other's passages. Every input row gives one row.
    """
    rule = WindowRule(words, gram=max(1, words * 2 // 5, words - 127), words=True, other_documents=True,
                      classes=equal_word_windows, spread_above=spread_above)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for text, runs in zip(unsqueezed(batch.column("ztext")), batch.column("runs").to_pylist()):
                parts = text.split()
                gone = joined_runs(runs)
                sizes.append(len(parts))
                edges = [0, *(e for run in gone for e in run), len(parts)]
                kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in parts[a:b]))
                spans.append([{"start": a, "end": b} for a, b in gone])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(spans, span)], ["doc_id", "kept", "n_words", "runs"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept string, n_words long, runs array<struct<start: long, end: long>>"
    return with_repeated_runs(docs, rule).mapInArrow(cut, schema)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many were removed, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", "n_words", "aggregate(runs, 0L, (n, r) -> n + r.end - r.start) AS n_removed", "sha2(kept, 256) AS kept_sha256")
