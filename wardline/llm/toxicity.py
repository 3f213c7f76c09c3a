"""Toxic documents and the sentences that make them so, learned from document labels alone."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.corpus import in_fold, labelled_sample, read_table, with_label
from wardline.llm.textbatch import WindowHash, byte_codes, folded, runs, slices, text_bytes

# Labelled texts of each kind that the model is fitted on, and the bytes of all of them.
SAMPLE_TEXTS, SAMPLE_BYTES = 4000, 24 << 20
WEIGHTS = 1 << 18
PREFIXES = (4, 5)
# Fitting: passes over the sample, step size, and the pull of every weight towards zero.
STEPS, RATE, SHRINKAGE = 80, 1.0, 0.5
# A word is learned if so many sampled texts hold it.
LEAST_TEXTS = 5
# A sentence without any telling word is toxic with this log-odds.
BASE = -8.0

_LETTER = np.zeros(256, bool)
_LETTER[list(b"abcdefghijklmnopqrstuvwxyz0123456789'")] = True
_LETTER[128:] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?\n")] = True


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every word (one row each), the sentence each word is in, and each text's first sentence.

    A word counts as a whole and by its first bytes, which catches inflected and
    disguised forms. Sentences run to the next ``.``, ``!``, ``?`` or line break.
    """
    data = folded(data)
    starts, ends, _ = runs(_LETTER[data], bounds)
    breaks = np.zeros(len(data) + 1, np.int64)
    breaks[1:] = _SENTENCE_END[data]
    breaks[bounds[1:]] = 1  # every text ends its last sentence
    sentence = np.cumsum(breaks)
    hashes = WindowHash(byte_codes(data))
    found = [hashes.at(starts, ends)]
    found += [hashes.at(starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in PREFIXES]
    return (np.stack(found, 1) % np.uint64(WEIGHTS)).astype(np.int32), sentence[starts], sentence[bounds]


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray

    def sentence_scores(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every sentence, and each text's first sentence."""
        words, sentence, first = features(data, bounds)
        total = np.bincount(sentence - first[0], weights=self.weights[words].sum(1), minlength=first[-1] - first[0] + 1)
        return BASE + total, first - first[0]


def noisy_or(logits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability that at least one of a text's sentences is toxic."""
    clean = np.concatenate([[0.0], np.cumsum(-np.logaddexp(0, logits))])
    return -np.expm1(np.minimum(clean[first[1:]] - clean[first[:-1]], 0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, steps: int = STEPS) -> ToxicityModel:
    """Fit word weights on the texts of ``docs`` that ``labels`` (``doc_id``, ``label``) marks toxic (1) or clean (0).

    Only documents are labelled: a toxic one needs one toxic sentence, a clean one
    has none. The gradient of the noisy-or therefore goes to the sentences that
    already look toxic. Reads about ``sample_texts`` texts of each label.
    """
    sample, _ = labelled_sample(docs, labels.where("label IN (0, 1)"), sample_texts, SAMPLE_BYTES)
    texts = [with_label(sample, label) for label in (1, 0)]
    toxic = np.repeat([1.0, 0.0], [len(t) for t in texts])
    weights = np.zeros(WEIGHTS)
    if not len(toxic):
        return ToxicityModel(weights)
    data, bounds = text_bytes(pa.chunked_array([c for t in texts for c in t.chunks], pa.string()))
    parts, first = [], [np.zeros(1, np.int64)]
    for i, j in slices(bounds):
        words, sentence, own = features(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
        parts.append((words, (sentence - own[0] + first[-1][-1]).astype(np.int32)))
        first.append(own[1:] - own[0] + first[-1][-1])
    words, sentence, first = np.concatenate([w for w, _ in parts]), np.concatenate([s for _, s in parts]), np.concatenate(first)
    text_of = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(first))
    used, pairs, size = [], [], 0
    for column in words.T:  # rarer words would only be learned by heart
        held = column.astype(np.int64) * len(toxic)
        held += text_of[sentence]
        held.sort()
        held = (held[np.append(True, held[1:] != held[:-1])] // len(toxic)).astype(np.int32)  # once per text
        known = np.flatnonzero(np.bincount(held, minlength=WEIGHTS) >= LEAST_TEXTS).astype(np.int32)
        del held
        at = np.searchsorted(known, column)
        kept = np.append(known, -1)[at] == column
        pairs.append(((at[kept] + size).astype(np.int32), sentence[kept]))
        used.append(known)
        size += len(known)
    del words, data, parts
    word, sentence = (np.concatenate(x) for x in zip(*pairs))
    del pairs
    weight, squares = np.zeros(size, np.float32), np.full(size, 1e-6)
    base = -4.0  # softer while learning, so that the first steps see a gradient
    for step in range(steps):
        base = max(BASE, base - 0.1)
        logits = base + np.bincount(sentence, weights=weight[word], minlength=first[-1])
        chance = np.clip(noisy_or(logits, first), 1e-9, 1 - 1e-9)
        blame = np.where(toxic == 1, -(1 - chance) / chance, 1.0)
        slope = (blame[text_of] * np.exp(-np.logaddexp(0, -logits))).astype(np.float32)
        gradient = np.bincount(word, weights=slope[sentence], minlength=size) + SHRINKAGE * weight
        squares += gradient ** 2
        weight -= (RATE * gradient / np.sqrt(squares)).astype(np.float32)
    np.add.at(weights, np.concatenate(used), weight)
    return ToxicityModel(weights.astype(np.float32))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, toxicity ``score`` (0 to 1) and ``sentences``: number (from 0) and score of those at 0.5 or more.

    A null text is empty; a text without words scores close to 0.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            scores, rows, numbers, values = [np.zeros(0)], [], [], []
            for i, j in slices(bounds):
                logits, first = model.sentence_scores(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                scores.append(noisy_or(logits, first))
                at = np.flatnonzero(logits[:first[-1]] >= 0)
                row = np.searchsorted(first, at, "right") - 1
                rows.append(row + i), numbers.append(at - first[row]), values.append(1 / (1 + np.exp(-logits[at])))
            rows, numbers, values = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, numbers, values))
            found = pa.StructArray.from_arrays([pa.array(numbers, pa.int64()), pa.array(values, pa.float64())], ["sentence", "score"])
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores)),
                                              pa.ListArray.from_arrays(offsets, found)], ["doc_id", "score", "sentences"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, sentences array<struct<sentence: long, score: double>>")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from fitting."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    learned = labels.where(~in_fold("doc_id", 3, 1)).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, fit_toxicity(docs, learned)).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
