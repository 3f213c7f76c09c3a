"""Approximate profiles stay within their stated error of exact answers."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from tests.tables import table
from wardline.plans.profiling import approx_distinct_patients_per_item, approx_item_quantiles
from wardline.sources.catalog import read_source


def _values_by_item(chart):
    values = defaultdict(list)
    for r in chart.where(F.col("valuenum").isNotNull()).select("itemid", "valuenum").collect():
        values[r["itemid"]].append(r["valuenum"])
    return {k: sorted(v) for k, v in values.items()}


def _exact_quantile(sorted_values, q):
    pos = q * (len(sorted_values) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(sorted_values) - 1)
    return sorted_values[lo] + (sorted_values[hi] - sorted_values[lo]) * (pos - lo)


def test_approx_item_quantiles_rank_error(spark, data_root):
    chart = read_source(spark, os.path.join(data_root, "sf0.01"), "chartevents")
    values = _values_by_item(chart)
    for r in approx_item_quantiles(chart).collect():
        v = values[r["itemid"]]
        n = len(v)
        assert r["n_values"] == n
        assert r["p05"] <= r["p50"] <= r["p95"]
        for q, got in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            below = sum(1 for x in v if x < got)
            at_most = sum(1 for x in v if x <= got)
            # some rank of the returned value lies within 0.01 n of q n
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_approx_distinct_patients(spark, data_root):
    chart = read_source(spark, os.path.join(data_root, "sf0.01"), "chartevents")
    exact = {r["itemid"]: (r["n"], r["p"]) for r in chart.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("subject_id").alias("p")).collect()}
    got = approx_distinct_patients_per_item(chart).collect()
    assert {r["itemid"] for r in got} == set(exact)
    for r in got:
        n, p = exact[r["itemid"]]
        assert r["n_rows"] == n
        if p < 100:
            assert r["approx_patients"] == p
        else:
            assert abs(r["approx_patients"] - p) <= 0.05 * p


def test_distinct_patients_of_rows_without_an_item(spark):
    rows = table(spark, "chartevents", [dict(itemid=None, subject_id=s) for s in (1, 1, 2)] + [dict(itemid=5, subject_id=None)])
    got = {(r["itemid"], r["n_rows"], r["approx_patients"]) for r in approx_distinct_patients_per_item(rows).collect()}
    assert got == {(None, 3, 2), (5, 1, 0)}
