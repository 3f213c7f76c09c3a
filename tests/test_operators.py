"""Generic operators against hand-worked cases and brute-force versions."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.operators.dedup import (dedup_drop_null_values, dedup_within_tolerance, find_duplicates,
                                      keep_one_per_key, prefer_informative, rank_by_list)
from wardline.operators.joins import guard_unique, interval_join, intervals_with_match, overlap_join, with_unmatched
from wardline.operators.temporal import day_bucket, previous_in_order, sticky_flag
from wardline.operators.validate import Rule, failure_cases, validation_report


def test_keep_one_per_key_follows_order_and_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None, 3, "c"), (1, None, 1, "a"), (1, None, 2, "b"), (2, 5, 9, "z")],
                               "k int, k2 int, o int, v string")
    got = sorted(tuple(r) for r in keep_one_per_key(df, ["k", "k2"], ["o"]).collect())
    assert got == [(1, None, 1, "a"), (2, 5, 9, "z")]


def test_find_duplicates_lists_every_row_of_repeated_keys(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, 2, "b"), (3, 4, "c"), (3, 4, "d")],
                               "k int, k2 int, v string")
    got = sorted(tuple(r) for r in find_duplicates(df, ["k", "k2"]).collect())
    assert got == [(1, None, "a", 2), (1, None, "a", 2), (3, 4, "c", 2), (3, 4, "d", 2)]


def test_dedup_drop_null_values(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, None), (2, 5.0), (3, None)], "k int, v double")
    got = sorted(tuple(r) for r in dedup_drop_null_values(df, ["k"], "v").collect())
    assert got == [(2, 5.0), (3, None)]


def test_dedup_within_tolerance(spark):
    rows = [(1, 10.0, "ab", 1), (1, 9.5, "abcd", 2),        # close: keep the longer label
            (2, 10.0, "ab", 1), (2, 8.0, "abcd", 2),        # not close: both stay
            (3, 0.0, "ab", 1), (3, 0.0, "abcd", 2),         # two zeros are not close
            (4, 10.0, "a", 1), (4, 10.0, "b", 2), (4, 10.0, "c", 3),  # three rows: untouched
            (5, 10.0, "xy", 1), (5, 10.0, "zw", 2)]         # tie on length: the first by order
    df = spark.createDataFrame(rows, "k int, v double, label string, o int")
    out = dedup_within_tolerance(df, ["k"], "v", "label", ["o"], 0.1)
    counts = {r["k"]: r["n"] for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {1: 1, 2: 2, 3: 2, 4: 3, 5: 1}
    assert out.where("k = 1").first()["label"] == "abcd"
    assert out.where("k = 5").first()["label"] == "xy"


def test_rank_by_list(spark):
    df = spark.createDataFrame([("b",), ("a",), ("zz",), (None,)], "c string")
    got = [r[0] for r in df.select(rank_by_list(F.col("c"), ["a", "b"])).collect()]
    assert got == [2, 1, 3, 3]


def test_prefer_informative(spark):
    df = spark.createDataFrame([(1, "Unknown"), (1, "White"), (2, "Unknown"), (2, "Other"), (3, None),
                                (3, "Asian"), (1, "White")], "s int, c string")
    got = sorted(tuple(r) for r in prefer_informative(df, ["s"], "c", ["Unknown", "Other"]).collect())
    assert got == [(1, "White"), (2, "Other"), (2, "Unknown"), (3, "Asian")]


def _random_events(seed: int, keys: int = 4, n: int = 600):
    rnd = random.Random(seed)
    base = datetime(2036, 10, 1)
    rows = []
    for i in range(n):
        k = rnd.randrange(keys)
        # clustered days with gaps of several empty days
        day = rnd.choice([0, 1, 2, 7, 8, 20, 21, 60])
        t = base + timedelta(days=day, minutes=rnd.randrange(24 * 60))
        rows.append((k, t, i, rnd.random()))
    return rows


def test_previous_in_order_equals_lag(spark):
    df = spark.createDataFrame(_random_events(1), "k int, t timestamp_ntz, i int, v double")
    got = previous_in_order(df, ["k"], ["t", "i"], day_bucket("t"), ["t", "v"], prefix="p_")
    w = Window.partitionBy("k").orderBy("t", "i")
    want = df.select("k", "t", "i", "v", F.lag("t").over(w).alias("p_t"), F.lag("v").over(w).alias("p_v"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_sticky_flag_equals_running_max(spark):
    rows = [(k, t, i, (i % 97) == 0) for k, t, i, _ in _random_events(2)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, i int, f boolean")
    got = sticky_flag(df, ["k"], "t", F.col("f"), "s")
    # rows sharing the onset time all count as flagged (the onset is a time)
    onset = F.min(F.when(F.col("f"), F.col("t"))).over(Window.partitionBy("k"))
    want = df.withColumn("s", F.coalesce(F.col("t") >= onset, F.lit(False)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_guard_unique_fails_on_repeats(spark):
    ok = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert guard_unique(ok, ["k"], "t").count() == 2
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    try:
        guard_unique(bad, ["k"], "t").collect()
        raise AssertionError("expected a failure")
    except Exception as e:  # the job fails with the raised message
        assert "key repeats" in str(e)


def _intervals_and_points(seed: int):
    rnd = random.Random(seed)
    base = datetime(2036, 10, 1)
    intervals, points = [], []
    for i in range(60):
        h = rnd.randrange(3)
        s = base + timedelta(hours=rnd.randrange(24 * 30))
        e = s + timedelta(hours=rnd.choice([0, 1, 5, 30, 24 * 9]))
        intervals.append((i, h if i % 13 else None, s, e))
    for j in range(300):
        h = rnd.randrange(3)
        t = base + timedelta(minutes=rnd.randrange(60 * 24 * 32))
        points.append((j, h if j % 17 else None, t))
    return intervals, points


def test_interval_join_equals_brute_force(spark):
    iv, pts = _intervals_and_points(3)
    intervals = spark.createDataFrame(iv, "oid int, hadm bigint, s timestamp_ntz, e timestamp_ntz")
    points = spark.createDataFrame(pts, "pid int, hadm bigint, t timestamp_ntz")
    buf = timedelta(hours=1)
    brute = sorted((j, i) for i, h, s, e in iv for j, ph, t in pts
                   if h is not None and ph == h and s - buf <= t <= e + buf)
    pairs = interval_join(points, intervals, "hadm", "t", "s", "e", 3600)
    assert sorted((r["pid"], r["oid"]) for r in pairs.collect()) == brute
    semi = interval_join(points, intervals, "hadm", "t", "s", "e", 3600, how="left_semi")
    anti = interval_join(points, intervals, "hadm", "t", "s", "e", 3600, how="left_anti")
    matched = {j for j, _ in brute}
    assert sorted(r["pid"] for r in semi.collect()) == sorted(matched)
    assert sorted(r["pid"] for r in anti.collect()) == sorted(j for j, _, _ in pts if j not in matched)
    with_match = intervals_with_match(intervals, points, "hadm", "t", "s", "e", "oid", 3600)
    assert sorted(r["oid"] for r in with_match.collect()) == sorted({i for _, i in brute})


def test_interval_join_buffer_edges(spark):
    # interval 10:00-12:00 with a one-hour buffer: 09:00 and 13:00 match, 13:01 does not
    iv = spark.createDataFrame([(1, 7, datetime(2036, 1, 1, 10), datetime(2036, 1, 1, 12))],
                               "oid int, hadm bigint, s timestamp_ntz, e timestamp_ntz")
    pts = spark.createDataFrame([(1, 7, datetime(2036, 1, 1, 9)), (2, 7, datetime(2036, 1, 1, 13)),
                                 (3, 7, datetime(2036, 1, 1, 13, 1))], "pid int, hadm bigint, t timestamp_ntz")
    got = sorted(r["pid"] for r in interval_join(pts, iv, "hadm", "t", "s", "e", 3600).collect())
    assert got == [1, 2]


def test_validation_report_and_failure_cases(spark):
    df = spark.createDataFrame([("a", 0.5, "X"), (None, 1.5, "Y"), ("c", None, None)],
                               "id string, f double, cat string")
    rules = [Rule("not_null", "id"), Rule("in_range", "f", lo=0.2, hi=1.0), Rule("in_set", "cat", ("X",)),
             Rule("set_equals", "cat", ("X", "Z"))]
    rep = {(r["rule"], r["column_name"]): (r["failures"], r["passed"]) for r in validation_report(df, rules).collect()}
    assert rep == {("not_null", "id"): (1, False), ("in_range", "f"): (1, False), ("in_set", "cat"): (1, False),
                   ("set_equals", "cat"): (2, False)}
    cases = sorted((r["rule"], r["failure_value"]) for r in failure_cases(df, rules[:3], ["id"]).collect())
    assert cases == [("in_range", "1.5"), ("in_set", "Y"), ("not_null", None)]


def test_next_in_order_and_sequence_number_equal_window_functions(spark):
    from wardline.operators.temporal import next_in_order, sequence_number
    df = spark.createDataFrame(_random_events(4), "k int, t timestamp_ntz, i int, v double")
    w = Window.partitionBy("k").orderBy("t", "i")
    got = next_in_order(df, ["k"], ["t", "i"], day_bucket("t"), ["v"], prefix="n_")
    want = df.withColumn("n_v", F.lead("v").over(w))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    got = sequence_number(df, ["k"], ["t", "i"], day_bucket("t"))
    want = df.withColumn("seq", F.row_number().over(w).cast("long"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_reshaping(spark):
    from wardline.operators.reshape import melt, melt_matching, pivot_count, pivot_first, pivot_strict
    df = spark.createDataFrame([(1, "a", 10, 2), (1, "a", 11, 1), (1, "b", None, 3), (2, "b", 5, 1)],
                               "k int, c string, v int, o int")
    first = {r["k"]: (r["a"], r["b"], r["z"]) for r in pivot_first(df, ["k"], "c", "v", ["a", "b", "z"], ["o"])
             .collect()}
    assert first == {1: (11, None, None), 2: (None, 5, None)}
    counts = {r["k"]: (r["a"], r["b"]) for r in pivot_count(df, ["k"], "c", "v", ["a", "b"]).collect()}
    assert counts == {1: (2, 0), 2: (0, 1)}
    try:
        pivot_strict(df, ["k"], "c", "v", ["a", "b"]).collect()
        raise AssertionError("expected a failure")
    except Exception as e:
        assert "repeated pivot cell" in str(e)
    ok = pivot_strict(df.where("o <> 2"), ["k"], "c", "v", ["a", "b"])
    assert sorted(tuple(r) for r in ok.collect()) == [(1, 11, None), (2, None, 5)]
    wide = spark.createDataFrame([(1, 2.0, None, "x")], "k int, a_set double, b_set double, note string")
    assert melt(wide, ["k"], ["a_set", "b_set"]).count() == 2
    assert [tuple(r) for r in melt_matching(wide, ["k"], r"_set$").collect()] == [(1, "a_set", 2.0)]


def test_profiles(spark):
    from wardline.operators.profile import frequency_strings, histogram, null_profile, numeric_summary, value_counts
    df = spark.createDataFrame([("g", 1.0, "x"), ("g", 3.0, "y"), ("g", None, "x"), (None, 5.0, ""),
                                (None, 5.0, None)], "grp string, v double, t string")
    assert [tuple(r) for r in value_counts(df, ["t"]).collect()] == [("x", 2), ("", 1), ("y", 1)]
    s = {r["grp"]: (r["n_values"], r["value_min"], r["value_mean"], r["value_max"])
         for r in numeric_summary(df, ["grp"], "v").collect()}
    assert s == {"g": (2, 1.0, 2.0, 3.0), None: (2, 5.0, 5.0, 5.0)}
    f = {r["grp"]: r["top_values"] for r in frequency_strings(df, ["grp"], "t").collect()}
    assert f == {"g": "x: 2, y: 1"}
    n = {(r["column_name"]): (r["rows"], r["nulls"]) for r in null_profile(df, ["v", "t"]).collect()}
    assert n == {"v": (5, 1), "t": (5, 1)}
    h = sorted((r["grp"] or "", r["bin"], r["n"]) for r in histogram(df, ["grp"], "v", bins=2).collect())
    assert h == [("", 0, 2), ("g", 0, 1), ("g", 1, 1)]


def test_overlapping_intervals_and_those_without_a_partner(spark):
    """Intervals on both sides may cover many days; every pair appears once, every lonely row once."""
    rng = random.Random(9)
    start = datetime(2036, 1, 1)

    def spans(n):
        out = []
        for i in range(n):
            s = start + timedelta(hours=rng.randrange(0, 1500) / 2)
            out.append((rng.randrange(4), i, s, s + timedelta(hours=rng.choice([-1, 0, 0.5, 20, 100, 400]))))
        return out

    a, b = spans(60), spans(50)
    left = spark.createDataFrame(a, "k int, i int, s timestamp_ntz, e timestamp_ntz")
    right = spark.createDataFrame(b, "k int, j int, s2 timestamp_ntz, e2 timestamp_ntz")
    for seconds in (0, 7200):
        pairs = overlap_join(left, right, "k", ("s", "e"), ("s2", "e2"), seconds)
        buffer = timedelta(seconds=seconds)
        want = sorted((x[1], y[1]) for x in a for y in b if x[0] == y[0] and x[2] - buffer <= y[3] and y[2] <= x[3] + buffer)
        assert sorted((r["i"], r["j"]) for r in pairs.collect()) == want
        lonely = [(r["i"], r["j"]) for r in with_unmatched(pairs, left, ["i"]).where("j is null").collect()]
        assert sorted(lonely) == sorted((x[1], None) for x in a if x[1] not in {i for i, _ in want})
