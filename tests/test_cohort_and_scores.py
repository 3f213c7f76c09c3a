"""Organ-failure scores, cohort description, item catalogue and mapping changes on hand-worked rows (all made up for the tests)."""

from tests.tables import code_map, table, ts
from wardline.plans.catalogue import EVENT_COLUMNS, all_items, item_catalogue, item_events
from wardline.plans.cohort import cohort_characteristics, cohort_stays
from wardline.plans.mapping_changes import mapping_change_impact
from wardline.plans.organ_failure import daily_sofa_scores


def at(d, h=0):
    return ts(f"2036-01-{d:02d} {h:02d}:00")


def test_each_organ_takes_its_worst_reading_of_the_day(spark):
    stays = table(spark, "icustays", [dict(stay_id=1, hadm_id=1, intime=at(1, 12), outtime=at(3, 13)), dict(stay_id=2, hadm_id=2, intime=at(5), outtime=at(5))])
    labs = spark.createDataFrame([
        (1, at(1, 12), "platelet_count", 150.0), (1, at(2, 11), "platelet_count", 49.0), (1, at(2, 12), "platelet_count", 10.0),
        (1, at(3, 13), "creatinine", 9.0), (1, at(2, 13), "bilirubin_total", 1.2),
        (1, at(1, 14), "po2_arterial", 80.0), (1, at(2, 14), "po2_arterial", 80.0), (1, at(3, 12), "po2_arterial", 80.0)],
        "hadm_id long, charttime timestamp_ntz, lab_category string, lab_value_numeric double")
    settings = spark.createDataFrame([
        (1, at(1, 10), 1.0, None), (1, at(2, 10), 1.0, "Room Air"), (1, at(2, 20), None, "CPAP"), (1, at(3, 7), 0.5, None)],
        "hadm_id long, time timestamp_ntz, fio2_set double, device_category string")
    pressures = spark.createDataFrame([(1, at(1, 13), 70.0), (1, at(2, 13), 69.0)], "hadm_id long, charttime timestamp_ntz, vital_value double")
    coma = spark.createDataFrame([(1, at(1, 13), 15.0), (1, at(1, 15), 5.0)], "hadm_id long, charttime timestamp_ntz, gcs_total double")
    infusions = spark.createDataFrame([(1, at(1, 1), at(1, 12), 4), (1, at(3, 11), at(3, 12), 3)],
                                      "hadm_id long, starttime timestamp_ntz, endtime timestamp_ntz, _infused int")
    got = [tuple(r)[1:] for r in daily_sofa_scores(stays, labs, pressures, coma, settings, infusions).orderBy("day_number").collect()]
    # The first day has an oxygenation of 80 without support, the second one on the limit of its four hours with support.
    assert got == [(0, 1, at(1, 12), 2, 3, None, 0, 4, None, 9), (1, 1, at(2, 12), 4, 4, 1, 3, None, None, 12),
                   (2, 1, at(3, 12), None, None, None, None, None, None, 0)]


def test_each_stay_counts_in_its_cell_and_in_the_margins(spark):
    stays = [dict(stay_id=i, subject_id=s, hadm_id=s, first_careunit=u, intime=at(1), outtime=at(1, h))
             for i, s, u, h in ((1, 1, "A", 2), (2, 1, "B", 4), (3, 2, "A", 10), (4, 9, "A", 1))]
    admissions = table(spark, "admissions", [dict(hadm_id=1, subject_id=1, admittime=at(1), deathtime=at(2)), dict(hadm_id=2, subject_id=2, admittime=at(1))])
    patients = table(spark, "patients", [dict(subject_id=i, anchor_age=40 + i, anchor_year=2030, anchor_year_group="2014 - 2016") for i in (1, 2)])
    settings = spark.createDataFrame([(1, at(1, 4), "IMV"), (2, at(1, 1), "CPAP")], "hadm_id long, time timestamp_ntz, device_category string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in cohort_characteristics(cohort_stays(table(spark, "icustays", stays), admissions, patients, settings)).collect()}
    everyone, unit_a, unit_b = (3, 2, 47.0, 4.0, 2 / 3, 1 / 3), (2, 2, 47.5, 6.0, 0.5, 0.0), (1, 1, 47.0, 4.0, 1.0, 1.0)
    years = "2014 - 2016"
    assert got == {(None, None): everyone, (None, years): everyone, ("A", None): unit_a, ("A", years): unit_a,
                   ("B", None): unit_b, ("B", years): unit_b}


def test_later_dictionary_replaces_the_earlier_one(spark):
    items = all_items(table(spark, "d_items", [dict(itemid=5, label="old", linksto="datetimeevents"), dict(itemid=6, label="unused", linksto="inputevents"),
                                               dict(itemid=8, label="elsewhere", linksto="outputevents")]),
                      table(spark, "d_items_added", [dict(itemid=5, label="new", linksto="datetimeevents")]),
                      table(spark, "d_labitems", [dict(itemid=7, label="lab")]))
    tables = {name: table(spark, name, []) for name in EVENT_COLUMNS}
    tables["datetimeevents"] = table(spark, "datetimeevents", [dict(itemid=5, subject_id=1, charttime=at(1), value=at(d)) for d in (2, 3, 3)])
    tables["labevents"] = table(spark, "labevents", [dict(itemid=7, subject_id=i, charttime=at(1), valuenum=v) for i, v in ((1, 1.0), (1, 2.0), (2, 4.0), (3, 8.0), (3, None))])
    sheets = code_map(spark, [("vitals", 1, None, 7, None, None, None, None), ("labs", 1, None, 7, None, None, None, None), ("labs", 2, None, 7, None, None, None, None)])
    got = {r["itemid"]: r for r in item_catalogue(items, item_events(tables), sheets).collect()}
    assert set(got) == {5, 6, 7}
    assert (got[5]["label"], got[5]["n_rows"], got[5]["n_patients"], got[5]["earliest_value"], got[5]["latest_value"]) == ("new", 3, 1, at(2), at(3))
    assert (got[6]["n_rows"], got[6]["first_time"], got[6]["sheets"]) == (0, None, [])
    assert (got[7]["n_rows"], got[7]["n_patients"], got[7]["value_median"], got[7]["sheets"]) == (5, 3, 3.0, ["labs", "vitals"])


def test_changes_name_the_rows_they_touch(spark):
    same = ("labs", 1, None, 50001, "sodium", None, None, None)
    device = ("resp", 1, None, 200001, "device_name", None, None, None)
    old = code_map(spark, [same, device, ("race", 1, "X", None, "White", None, None, None), ("device", 1, "Mask", None, "Other", None, None, None)])
    new = code_map(spark, [same, device, ("race", 1, "X", None, "White", None, None, None), ("race", 2, "X", None, "Black", None, None, None),
                           ("labs", 2, None, 50002, "lactate", None, None, "UNSURE"), ("meds", 1, None, 200009, "heparin", None, None, None)])
    tables = {name: table(spark, name, []) for name in ("transfers", "inputevents", "procedureevents")}
    tables["admissions"] = table(spark, "admissions", [dict(hadm_id=1, race="X"), dict(hadm_id=2, race="X "), dict(hadm_id=3, race="X")])
    tables["labevents"] = table(spark, "labevents", [dict(itemid=50002, hadm_id=h) for h in (1, 1, None)])
    tables["chartevents"] = table(spark, "chartevents", [dict(itemid=200001, hadm_id=4, value=" Mask\t"), dict(itemid=200002, hadm_id=4, value="Mask")])
    got = {(r["sheet"], r["source_code"], r["itemid"]): (r["old_category"], r["new_category"], r["n_rows"], r["n_hospitalizations"])
           for r in mapping_change_impact(old, new, table(spark, "d_items", []), tables).collect()}
    assert got == {("race", "X", None): ("White", "Black", 2, 2), ("labs", None, 50002): (None, "lactate", 3, 1),
                   ("meds", None, 200009): (None, "heparin", 0, 0), ("device", "Mask", None): ("Other", None, 1, 1)}
