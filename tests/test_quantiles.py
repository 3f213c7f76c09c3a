"""Exact quantiles equal a sort in memory, also for ties, single values and nulls."""

import numpy as np

from wardline.operators.quantiles import exact_quantiles, in_ranges, sampled_quantiles


def test_quantiles_equal_a_full_sort(spark):
    random = np.random.RandomState(3)
    groups = {1: random.normal(50, 20, 3000).round(1).tolist(), 2: [7.5] * 40, 3: [4.0], 4: random.exponential(1, 500).tolist() + [1e9], None: [1.0, 2.0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [(1, None), (5, None)]
    frame = spark.createDataFrame(rows, "item long, reading double").repartition(5)
    points = {"low": 0.005, "middle": 0.5, "high": 0.995}
    got = {r["item"]: [r[p] for p in points] for r in exact_quantiles(frame, "item", "reading", points).collect()}
    assert set(got) == {1, 2, 3, 4}
    for item, found in got.items():
        assert np.allclose(found, np.quantile(groups[item], list(points.values())))


def test_sampled_quantiles_of_small_groups_are_exact(spark):
    values = np.random.RandomState(5).normal(0, 1, 2000).tolist() + [1e9]
    frame = spark.createDataFrame([(1, v) for v in values] + [(2, 3.0), (2, 4.0), (3, None)], "item long, reading double")
    got = {r["item"]: [r["a"], r["b"]] for r in sampled_quantiles(frame, "item", "reading", {"a": 0.005, "b": 0.5}).collect()}
    assert set(got) == {1, 2}
    assert np.allclose(got[1], np.quantile(values, [0.005, 0.5])) and np.allclose(got[2], [3.005, 3.5])
    spread = spark.range(100_000).selectExpr("1 AS item", "cast(id as double) AS reading")
    rough = sampled_quantiles(spread, "item", "reading", {"a": 0.5}, size=10_000).first()["a"]
    assert 0 < abs(rough - 49_999.5) < 2_500  # five standard errors


def test_one_extreme_value_leaves_the_ranges_even(spark):
    frame = spark.range(20_000).selectExpr("1 AS item", "id / 7.0 AS reading").union(spark.sql("SELECT 1, 1e9D"))
    frame = frame.selectExpr("item", "cast(reading as double) AS reading")
    sizes = [r["count"] for r in in_ranges(frame.repartition(8), ["item", "reading"]).groupBy("_range").count().collect()]
    assert sum(sizes) == 20_001 and (len(sizes) == 1 or max(sizes) < 20_000 / 2)
