"""Hard negatives equal a comparison of all pairs (all vectors are made up for the tests)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import hard_negatives
from wardline.llm.hard_negatives import mine_hard_negatives, whole_vectors

SCHEMA = "id long, label int, vector array<float>"


def brute_force(rows, every):
    rows = [(i, label, np.array([math.floor(256 * x) for x in np.array(v, np.float32).tolist()], object)) for i, label, v in rows
            if None not in (i, label, v) and None not in v and all(math.isfinite(x) for x in v)]

    def score(a, b):
        n = min(len(a), len(b))
        return int(sum(a[:n] * b[:n]))

    out = set()
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted((-score(v, w), j, other) for j, other, w in rows if j != i)
        for s, j, _ in [x for x in scored if x[2] == label][:5]:
            fit = [(n, -t) for t, n, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s][:10]
            out |= {(i, j, rank, n, -s, t) for rank, (n, t) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)  # several blocks of rows
    random = np.random.RandomState(1)
    centres = random.normal(size=(4, 20))
    vectors = centres[random.randint(4, size=500)] + random.normal(size=(500, 20))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None] / size
    vectors[50:80] = vectors[40]  # copies: ties in every score
    vectors[100] = 0
    rows = [(i, int(random.randint(3)), v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows[10] = (10, 7, rows[10][2])  # a label of its own
    rows[20] = (20, None, rows[20][2])
    rows[21], rows[22] = (21, 1, None), (22, 1, [0.5, None])
    rows[23], rows[24] = (23, 1, [math.nan] * 20), (24, 1, [math.inf] + [0.0] * 19)
    rows[25], rows[26] = (25, 1, []), (26, 1, [0.5, 0.5])
    rows.append((None, 1, [1.0] * 20))
    table = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("id") % 10 == 0).collect()]
    want = brute_force(rows, 10)
    assert want and len(got) == len(want) and set(got) == want


def test_tables_without_pairs(spark):
    empty = whole_vectors(spark.createDataFrame([], SCHEMA))
    assert mine_hard_negatives(empty, F.col("id") % 2 == 0).collect() == []
    alone = whole_vectors(spark.createDataFrame([(0, 1, [1.0]), (1, 2, [1.0])], SCHEMA))
    assert mine_hard_negatives(alone, F.col("id") % 2 == 0).collect() == []
