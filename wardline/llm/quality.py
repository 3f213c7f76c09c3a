"""Text quality from how well dictionaries of good and bad text compress it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.corpus import in_fold, labelled_sample, read_table, with_label

# Labelled texts of each kind that the model is fitted on, and the bytes of all of them.
SAMPLE_TEXTS, SAMPLE_BYTES = 3000, 24 << 20
DICTIONARY_BYTES = 112 << 10
# Texts are compressed in parts, so the dictionary counts as much at the end of a long text as at its start.
PART_BYTES = 2048
LEVEL = 3


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False)


def _dictionary(texts: list[bytes]) -> bytes:
    parts = [t[i:i + PART_BYTES] for t in texts for i in range(0, len(t), PART_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
        return b"".join(parts)[-DICTIONARY_BYTES:]


def compressed_sizes(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """For each text, how much smaller the good dictionary makes it than the bad one (-1 to 1), and
    the logarithm of its compressed share, which is low for text that repeats itself."""
    with_good, with_bad = _compressor(good).compress, _compressor(bad).compress
    out = np.zeros((len(texts), 2))
    for n, text in enumerate(texts):
        parts = [text[i:i + PART_BYTES] for i in range(0, len(text), PART_BYTES)]
        if parts:
            a, b = sum(len(with_good(p)) for p in parts), sum(len(with_bad(p)) for p in parts)
            out[n] = (b - a) / (a + b), np.log((a + b) / 2 / len(text))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries, and the logistic curve from compressed sizes to probability."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        known = self.good and self.bad
        sizes = compressed_sizes(texts, self.good, self.bad) if known else np.zeros((len(texts), 2))
        return 1 / (1 + np.exp(-np.clip(sizes @ self.curve[:2] + self.curve[2], -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``label``) marks good (1) or bad (0).

    Reads about ``sample_texts`` texts of each label. Dictionaries come from one
    half and the curve from the other, weighted so that the labels' shares in
    all of ``labels`` hold. With fewer than two texts of a label every text scores
    the share of good labels (0.5 without any).
    """
    sample, shares = labelled_sample(docs, labels.where("label IN (0, 1)"), sample_texts, SAMPLE_BYTES)
    texts = {label: [t.encode() for t in with_label(sample, label).to_pylist()] for label in (1, 0)}
    prior = (shares.get(1, 0) + 1) / (sum(shares.values()) + 2)
    if min(map(len, texts.values())) < 2:
        return QualityModel(b"", b"", (0.0, 0.0, float(np.log(prior / (1 - prior)))))
    good, bad = (_dictionary(texts[label][::2]) for label in (1, 0))
    x = [compressed_sizes(texts[label][1::2], good, bad) for label in (1, 0)]
    weight = np.concatenate([np.full(len(v), shares[label] / len(v)) for v, label in zip(x, (1, 0))])
    weight /= weight.mean()
    y, x = np.repeat([1.0, 0.0], [len(v) for v in x]), np.concatenate(x)
    scale = np.append(np.where(x.std(0) > 0, x.std(0), 1), 1)
    columns, beta = np.column_stack([x, np.ones(len(x))]) / scale, np.zeros(3)
    for _ in range(30):  # Newton steps of a slightly damped logistic regression
        p = 1 / (1 + np.exp(-np.clip(columns @ beta, -30, 30)))
        hessian = (columns * (weight * p * (1 - p))[:, None]).T @ columns + 0.1 * np.eye(3)
        beta += np.linalg.solve(hessian, columns.T @ (weight * (y - p)) - 0.1 * beta)
    return QualityModel(good, bad, tuple((beta / scale).tolist()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; a null text is empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(texts))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from fitting."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    learned = labels.where(~in_fold("doc_id", 3, 1)).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit_quality(docs, learned)).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
