"""The classifiers learn from texts of any length and have a defined result without labels; likeness follows the truth."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from wardline.llm.language import fit_languages, label_languages
from wardline.llm.likeness import likeness, signatures
from wardline.llm.quality import fit_quality, score_quality
from wardline.llm.textbatch import text_bytes
from wardline.llm.toxicity import fit_toxicity, score_toxicity

DDL = "doc_id long, text string"


def words(seed, letters, count=300):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(letters) for _ in range(rnd.randint(3, 8))) for _ in range(count)]


def test_long_texts_alone_are_enough(spark):
    """Every labelled text is longer than 20,000 characters (all made up)."""
    rnd = random.Random(1)
    kinds = [words(1, "abcdefgh"), words(2, "mnopqrst")]
    rows = [(i, " ".join(rnd.choices(kinds[i % 2], k=5000)), i % 2) for i in range(40)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows], DDL), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, label int")
    short = spark.createDataFrame([(i, " ".join(rnd.choices(kinds[i % 2], k=60))) for i in range(40)], DDL)
    for fit, score in ((fit_quality, score_quality), (fit_toxicity, score_toxicity)):
        found = {r["doc_id"]: r["score"] for r in score(short, fit(docs, labels)).collect()}
        assert min(found[i] for i in range(1, 40, 2)) > max(found[i] for i in range(0, 40, 2))
    names = labels.selectExpr("doc_id", "if(label = 1, 'one', 'nil') AS label")
    found = {r["doc_id"]: r["language"] for r in label_languages(short, fit_languages(docs, names)).collect()}
    assert found == {i: ("nil", "one")[i % 2] for i in range(40)}


def test_without_labels_the_result_is_defined(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (2, None)], DDL)
    none = spark.createDataFrame([(1, None)], "doc_id long, label int")
    assert {r["score"] for r in score_quality(docs, fit_quality(docs, none)).collect()} == {0.5}
    assert len({round(r["score"], 2) for r in score_toxicity(docs, fit_toxicity(docs, none)).collect()}) == 1
    found = label_languages(docs, fit_languages(docs, none.selectExpr("doc_id", "cast(label as string) AS label"))).collect()
    assert [(r["language"], r["score"], r["spans"]) for r in found] == [("und", 0, [])] * 3


def test_likeness_estimates_the_true_similarity():
    """100 pairs, with phrases that occur once in one text and often in the other."""
    rnd = random.Random(3)
    vocabulary = words(5, "abcdefgh", 200)

    def terms(text):
        w = re.findall(r"\S+", text)
        return Counter(tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2)))

    pairs = []
    for i in range(100):
        base = " ".join(rnd.choices(vocabulary, k=rnd.randint(20, 400)))
        half = base[:len(base) // 2]
        pairs.append((base, [f"{base} {base}", f"{base} {base} {base}", half + " " + half, half + " " + " ".join(rnd.choices(vocabulary, k=50)),
                             " ".join([half] * 9)][i % 5]))
    a, b = (signatures(*text_bytes(pa.array(side, pa.string()))) for side in zip(*pairs))
    found, true = likeness(a, b), []
    for x, y in pairs:
        x, y = terms(x), terms(y)
        true.append(sum((x & y).values()) / sum((x | y).values()))
    errors = found - np.array(true)
    assert abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.2 and errors.std() < 0.05


def test_repeated_terms_are_drawn_by_weight_in_very_long_texts():
    """A tenth of 300,000 terms occurs twice: it should fill 2/11 of the samples."""
    numbers = np.arange(300_000)
    often = " ".join(f"r{n} a b" for n in numbers[:10_000])
    rest = " ".join(f"s{n} c d" for n in numbers[:90_000])
    whole, once, other = (signatures(*text_bytes(pa.array([t], pa.string()))) for t in (f"{often} {often} {rest}", often, rest))
    share = likeness(whole, other)[0]
    assert abs(share - 9 / 11) < 0.12 and likeness(whole, once)[0] < 0.2
