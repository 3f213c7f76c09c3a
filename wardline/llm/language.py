"""Languages of mixed text: scripts narrow the candidates, then Viterbi labels spans of words."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.corpus import in_fold, labelled_sample, read_table, with_label
from wardline.llm.textbatch import WindowHash, byte_codes, folded, runs, slices, text_bytes

# Texts of each language that the model is fitted on, and the bytes of all languages together.
SAMPLE_TEXTS, SAMPLE_BYTES = 2000, 32 << 20
UNKNOWN = "und"
GRAM_BYTES, GRAMS = 4, 1 << 16
# Log-odds it costs to change the language between two words.
SWITCH = 6.0

# First and last lead byte (UTF-8) of each script. Other characters than letters share these bytes.
SCRIPTS = {
    "latin": (0xC2, 0xCC), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "armenian": (0xD5, 0xD5), "hebrew": (0xD6, 0xD7),
    "arabic": (0xD8, 0xDB), "other": (0xDC, 0xDF), "indic": (0xE0, 0xE0), "asian": (0xE1, 0xE1), "kana": (0xE3, 0xE3),
    "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED), "wide": (0xEF, 0xEF), "old": (0xE2, 0xE2), "far": (0xF0, 0xF4),
}
_SCRIPT = np.zeros(256, np.uint16)  # one bit per script; 0 is no letter
_SCRIPT[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = 1
for _bit, (_low, _high) in enumerate(SCRIPTS.values()):
    _SCRIPT[_low:_high + 1] = 1 << _bit


@cache
def _letters_and_marks() -> np.ndarray:
    """By code point: 1 for letters, 2 for marks, which belong to the word they stand in, and 0 for all others."""
    kinds = {"L": 1, "M": 2}
    return np.array([kinds.get(category(chr(c))[0], 0) for c in range(sys.maxunicode + 1)], np.uint8)


def _code_points(data: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """Characters of two bytes and more, by the places of their first bytes."""
    first = data[leads].astype(np.int64)
    more = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
    out = first & (0x3F >> more)
    for i in range(1, 4):
        longer = np.flatnonzero(more >= i)
        out[longer] = out[longer] << 6 | data[leads[longer] + i] & 0x3F
    return out


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words as runs of letters and their marks: starts, ends, scripts and first word per text, and the folded letters (0 between)."""
    script = _SCRIPT[data]
    inside = script > 0
    if len(data) and data.max() >= 0x80:
        leads = np.flatnonzero(data >= 0xC0)
        kind = _letters_and_marks()[_code_points(data, leads)]
        script[leads[kind != 1]] = 0
        inside[leads] = kind > 0
        follows = (data & 0xC0) == 0x80
        own = np.maximum.accumulate(np.where(follows, 0, np.arange(len(data))))
        script, inside = script[own], inside[own]
    starts, ends, first = runs(inside, bounds)
    kinds = np.bitwise_or.reduceat(script, starts) if len(starts) else script[:0]
    if not kinds.all():  # marks without a letter are no word
        change = np.zeros(len(data) + 1, np.int8)
        change[starts[kinds == 0]] += 1
        change[ends[kinds == 0]] -= 1
        inside &= np.cumsum(change[:-1], dtype=np.int8) == 0
        starts, ends, kinds = starts[kinds > 0], ends[kinds > 0], kinds[kinds > 0]
        first = np.searchsorted(starts, bounds)
    letters = folded(data)
    letters[~inside] = 0
    return starts, ends, kinds, first, letters


def _grams(letters: np.ndarray) -> np.ndarray:
    """Number of the letter gram that starts one byte before each position; the last entry is for gaps."""
    around = np.concatenate([[0], letters, np.zeros(GRAM_BYTES - 1, np.uint8)]).astype(np.uint8)
    grams = (WindowHash(byte_codes(around)).windows(GRAM_BYTES)[:len(letters)] % np.uint64(GRAMS)).astype(np.int64)
    grams[letters == 0] = GRAMS
    return grams


@dataclass(frozen=True)
class LanguageModel:
    """Log-odds of letter grams by language, and the scripts that each language uses."""

    languages: tuple[str, ...]
    odds: np.ndarray
    scripts: np.ndarray

    def label(self, data: np.ndarray, bounds: np.ndarray, switch: float) -> tuple[np.ndarray, ...]:
        """Words (start, end), first word per text, and the language number of every word."""
        starts, ends, kinds, first, letters = words(data, bounds)
        if not len(starts) or not self.languages:
            return starts[:0], ends[:0], np.zeros(len(bounds), np.int64), starts[:0]
        score = np.add.reduceat(self.odds[_grams(letters)], starts, axis=0)
        fits = (kinds[:, None] & self.scripts) > 0
        score[~fits & fits.any(1)[:, None]] -= 50
        return starts, ends, first, viterbi(score, first, switch)


def viterbi(score: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """Best language of every word if each change between neighbours costs ``switch``.

    ``score`` has a row per word; text i has the rows from ``first[i]`` to
    ``first[i + 1]``. All texts take their next word at once.
    """
    count = np.diff(first)
    by_length = np.argsort(-count, kind="stable")
    count, begin = count[by_length], first[:-1][by_length]
    active = len(count) - np.searchsorted(count[::-1], np.arange(count[0] if len(count) else 0), "right")
    came_from = np.empty(score.shape, np.int8 if score.shape[1] < 128 else np.int16)
    own = np.arange(score.shape[1], dtype=came_from.dtype)
    best = np.zeros((len(count), score.shape[1]))
    for step, texts in enumerate(active.tolist()):
        rows = begin[:texts] + step
        now = best[:texts]
        top = now.argmax(1)
        changed = now[np.arange(texts), top][:, None] - switch
        came_from[rows] = np.where(now >= changed, own, top[:, None])
        best[:texts] = np.maximum(now, changed) + score[rows]
    chosen = np.zeros(len(score), np.int64)
    state = best.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        texts = active[step]
        rows = begin[:texts] + step
        chosen[rows] = state[:texts]
        state[:texts] = came_from[rows, state[:texts]]
    return chosen


def fit_languages(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Count letter grams and scripts in about ``sample_texts`` texts of each label (``doc_id``, ``label``)."""
    sample, sizes = labelled_sample(docs, labels, sample_texts, SAMPLE_BYTES)
    languages = sorted(sizes)
    counts, scripts = np.ones((GRAMS + 1, len(languages))), np.zeros(len(languages), np.uint16)
    for i, language in enumerate(languages):
        data, bounds = text_bytes(with_label(sample, language))
        for a, b in slices(bounds):
            _, _, kinds, _, letters = words(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
            counts[:, i] += np.bincount(_grams(letters), minlength=GRAMS + 1)
            common = [1 << n for n in range(len(SCRIPTS)) if ((kinds >> n) & 1).mean() > 0.02] if len(kinds) else []
            scripts[i] |= sum(common)
    counts[GRAMS] = 1
    odds = np.log(counts / counts.sum(0))
    return LanguageModel(tuple(languages), (odds - odds.mean(1, keepdims=True)).astype(np.float32) if languages else odds, scripts)


def label_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """``doc_id``, the main ``language`` of every row, its ``score`` and ``spans``.

    Spans are runs of words of one language: ``language``, ``start`` and ``end`` in bytes.
    The main language has the most letters, and the score is its share of them.
    A text that is null or has no letters is ``und`` with score 0, and so is every
    text if the model was fitted without any labels.
    """
    kind = pa.struct([("language", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            found, scores, sizes, spans = [], [], [], []
            for a, b in slices(bounds):
                base = bounds[a:b + 1] - bounds[a]
                starts, ends, first, chosen = model.label(data[bounds[a]:bounds[b]], base, switch)
                text = np.repeat(np.arange(b - a), np.diff(first))
                letters = np.zeros((b - a, len(names)))
                np.add.at(letters, (text, chosen), ends - starts)
                total = letters.sum(1)
                letters[total == 0, -1] = 1
                found.append(names[letters.argmax(1)])
                scores.append(np.where(total > 0, letters.max(1) / np.maximum(total, 1), 0))
                opens = np.ones(len(text), bool)
                opens[1:] = (text[1:] != text[:-1]) | (chosen[1:] != chosen[:-1])
                at = np.flatnonzero(opens)
                last = np.append(at[1:], len(text)) - 1 if len(at) else at
                sizes.append(np.bincount(text[at], minlength=b - a))
                spans.append(pa.StructArray.from_arrays([pa.array(names[chosen[at]], pa.string()), pa.array(starts[at] - base[text[at]]),
                                                         pa.array(ends[last] - base[text[at]])], fields=list(kind)))
            if found:
                offsets = np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(found), pa.string()), pa.array(np.concatenate(scores)),
                     pa.ListArray.from_arrays(offsets, pa.concat_arrays(spans))], ["doc_id", "language", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, language string, score double, "
              "spans array<struct<language: string, start: long, end: long>>")


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from fitting."""
    docs = read_table(spark, folder, "documents")
    learned = docs.where(~in_fold("doc_id", 5, 0)).select("doc_id", F.col("lang").alias("label"))
    return label_languages(docs, fit_languages(docs, learned)).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("language").alias("lang_pred"), "score")
