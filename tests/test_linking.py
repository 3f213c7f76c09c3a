"""Joined admissions, relinked events and dose periods on hand-worked rows (all made up for the tests)."""

from tests.tables import code_map, table, ts
from wardline.plans.episodes import vasopressor_equivalents
from wardline.plans.linking import joined_hospitalizations, relink_unlinked_events
from wardline.sources.mappings import CodeMap


def day(d, h=0):
    return ts(f"2036-01-{d:02d} {h:02d}:00")


def test_admissions_that_continue_one_another(spark):
    admissions = table(spark, "admissions", [
        dict(subject_id=1, hadm_id=12, admittime=day(1), dischtime=day(9)), dict(subject_id=1, hadm_id=11, admittime=day(2), dischtime=day(3)),
        dict(subject_id=1, hadm_id=10, admittime=day(9, 6), dischtime=day(8)), dict(subject_id=1, hadm_id=13, admittime=day(11, 6), dischtime=day(12)),
        dict(subject_id=2, hadm_id=20, admittime=day(1), dischtime=day(2))])
    got = {r["hospitalization_id"]: (r["hospitalization_joined_id"], r["n_joined"], r["joined_end"], r["days_to_next"])
           for r in joined_hospitalizations(admissions).collect()}
    first = ("12", 3, day(9, 6), 2.0)
    assert got == {"12": first, "11": first, "10": first, "13": ("13", 1, day(12), None), "20": ("20", 1, day(2), None)}


def test_events_find_their_hospitalization(spark):
    admissions = table(spark, "admissions", [dict(subject_id=1, hadm_id=10, admittime=day(1), dischtime=day(9)),
                                             dict(subject_id=1, hadm_id=11, admittime=day(5), dischtime=day(20))])
    stays = table(spark, "icustays", [dict(stay_id=7, hadm_id=99)])
    labs = table(spark, "labevents", [dict(labevent_id=1, subject_id=1, charttime=day(9)), dict(labevent_id=2, subject_id=1, charttime=day(2)),
                                      dict(labevent_id=3, subject_id=1, charttime=day(21)), dict(labevent_id=4, subject_id=1, hadm_id=10, charttime=day(2))])
    repeated = dict(subject_id=1, stay_id=7, charttime=day(2))
    chart = table(spark, "chartevents", [repeated, repeated, dict(subject_id=1, stay_id=8, charttime=day(2))])
    got = sorted((r["source_table"], r["labevent_id"] or 0, r["hadm_id"] or 0, r["method"] or "")
                 for r in relink_unlinked_events(labs, chart, stays, admissions).collect())
    assert got == [("chartevents", 0, 10, "time"), ("chartevents", 0, 99, "stay"), ("chartevents", 0, 99, "stay"),
                   ("labevents", 1, 11, "time"), ("labevents", 2, 10, "time"), ("labevents", 3, 0, "")]


def test_simultaneous_vasopressors_add_up(spark):
    codes = CodeMap(code_map(spark, [("meds", 1, None, 1, "norepinephrine", None, None, None), ("meds", 2, None, 2, "vasopressin", None, None, None)]))
    nor = dict(hadm_id=1, itemid=1, rateuom="mcg/kg/min")
    rows = [dict(nor, orderid=1, starttime=day(1), endtime=day(4), rate=0.1), dict(nor, orderid=1, starttime=day(1), endtime=day(4), rate=0.1),
            dict(hadm_id=1, itemid=2, rateuom="units/min", orderid=2, starttime=day(2), endtime=day(3), rate=0.04),
            dict(nor, orderid=3, starttime=day(4), endtime=day(5), rate=0.1), dict(nor, orderid=4, starttime=day(8), endtime=day(8), rate=0.1),
            dict(nor, orderid=5, starttime=day(8), endtime=day(9), rate=0.3), dict(nor, orderid=6, starttime=day(8), endtime=day(9))]
    got = [tuple(r)[1:] for r in vasopressor_equivalents(table(spark, "inputevents", rows), codes).orderBy("period_start").collect()]
    assert got == [(day(1), day(2), 0.1, 1), (day(2), day(3), 0.2, 2), (day(3), day(4), 0.1, 1), (day(4), day(5), 0.1, 1), (day(8), day(9), 0.3, 1)]
