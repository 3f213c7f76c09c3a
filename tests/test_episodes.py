"""Courses and episodes against brute force and hand-worked rows (all rows are made up for the tests)."""

import random
from datetime import datetime, timedelta

from tests.tables import code_map, table
from wardline.plans.episodes import medication_courses, merge_intervals, ventilation_episodes
from wardline.sources.mappings import CodeMap

DAY = datetime(2036, 3, 1)


def at(hours: float) -> datetime:
    return DAY + timedelta(hours=hours)


def brute_force_courses(spans, gap):
    """Courses of one key as (start, end, end of the course before)."""
    out = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1] + gap:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end, out[-1][1] if out else None])
    return [tuple(c) for c in out]


def test_merged_intervals_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for key in range(12):
        for _ in range(rng.choice([1, 5, 60])):
            start = rng.choice([rng.randrange(0, 40), rng.randrange(0, 2400)]) / 2
            rows.append((key, at(start), at(start + rng.choice([0, 0.5, 3, 30, 200]))))  # some cover many days and others
    rows += rows[:20]
    df = spark.createDataFrame(rows, "k int, s timestamp_ntz, e timestamp_ntz")
    for hours in (0, 6):
        found = {}
        for r in merge_intervals(df, ["k"], "s", "e", hours * 3600).collect():
            found.setdefault((r["k"], r["course_number"]), []).append(r)
        for key in range(12):
            want = brute_force_courses([(s, e) for k, s, e in rows if k == key], timedelta(hours=hours))
            got = []
            for number in range(1, len(want) + 1):
                course = found.pop((key, number))
                before = [r["previous_end"] for r in course if r["previous_end"]]
                got.append((min(r["s"] for r in course), max(r["e"] for r in course), before[0] if before else None))
            assert got == want
        assert not found


def test_medication_courses(spark):
    codes = CodeMap(code_map(spark, [
        ("meds", 1, None, 11, "norepinephrine", None, None, "TO MAP, AS IS"),
        ("meds", 2, None, 12, "norepinephrine", None, None, "TO MAP, AS IS"),
        ("meds", 3, None, 13, None, None, None, "TO MAP, AS IS"),
        ("meds", 4, None, 14, "propofol", None, None, "NO MAPPING"),
    ]))
    drips = dict(hadm_id=1, ordercategoryname="01-Drips")
    rows = [
        dict(drips, orderid=1, itemid=11, starttime=at(0), endtime=at(30)),
        dict(drips, orderid=1, itemid=11, starttime=at(0), endtime=at(30)),
        dict(drips, orderid=2, itemid=12, starttime=at(2), endtime=at(3)),       # inside the first, another item
        dict(drips, orderid=3, itemid=11, starttime=at(30), endtime=at(31)),     # touches
        dict(drips, orderid=4, itemid=11, starttime=at(33), endtime=at(32)),     # ends before it starts
        dict(drips, orderid=5, itemid=13, starttime=at(0), endtime=at(1)),       # no category
        dict(drips, orderid=6, itemid=14, starttime=at(0), endtime=at(1)),       # not mapped
        dict(hadm_id=1, orderid=7, itemid=11, starttime=at(40), endtime=at(41), ordercategoryname="05-Med Bolus"),
    ]
    infusions = table(spark, "inputevents", rows)
    got = sorted(tuple(r) for r in medication_courses(infusions, codes).collect())
    assert got == [(1, "norepinephrine", 1, at(0), at(31), 31.0, 3, None),
                   (1, "norepinephrine", 2, at(33), at(33), 0.0, 1, 2.0)]
    assert [r["course_number"] for r in medication_courses(infusions, codes, gap_seconds=7200).collect()] == [1]
    assert medication_courses(infusions.limit(0), codes).collect() == []


def test_ventilation_episodes(spark):
    rows = [(1, at(0), "Nasal cannula", "Nasal Cannula"), (1, at(1), "Tube", "IMV"), (1, at(2), None, None),
            (1, at(30), "Tube", "IMV"), (1, at(31), "Something new", None), (1, at(32), "Mask", "Face Mask"),
            (1, at(80), "Tube", "IMV"), (1, at(81), "Mask", "Face Mask"), (2, at(5), "Tube", "IMV"), (3, at(5), "Mask", "Face Mask")]
    support = spark.createDataFrame(rows, "hadm_id long, time timestamp_ntz, device_name string, device_category string")
    got = sorted(tuple(r) for r in ventilation_episodes(support).collect())
    assert got == [("1", 1, at(1), at(30), 29.0, 2, None), ("1", 2, at(80), at(80), 0.0, 1, "Face Mask"),
                   ("2", 1, at(5), at(5), 0.0, 1, None)]
    assert ventilation_episodes(support.limit(0)).collect() == []
