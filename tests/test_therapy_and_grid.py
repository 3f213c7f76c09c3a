"""The hourly grid, the dialysis therapy table and checks across tables on hand-worked rows (all made up for the tests)."""

from tests.tables import code_map, table, ts
from wardline.operators.validate import TableRule, cross_table_report
from wardline.plans.checks import TABLE_RULES, validate_standard_tables
from wardline.plans.dialysis import crrt_quarantine, crrt_readings, crrt_therapy, write_crrt_therapy
from wardline.plans.hourly import hourly_vitals_grid
from wardline.plans.schemas import output_schema
from wardline.sources.local import local_frame
from wardline.sources.mappings import CodeMap


def test_hourly_grid_has_every_hour_once(spark):
    stays = table(spark, "icustays", [
        dict(stay_id=1, hadm_id=7, intime=ts("2036-03-09 00:30"), outtime=ts("2036-03-09 03:00")),  # across the skipped hour
        dict(stay_id=2, hadm_id=7, intime=ts("2036-03-09 01:00"), outtime=ts("2036-03-09 02:00")),  # overlaps the first
        dict(stay_id=3, hadm_id=8, intime=ts("2036-03-09 01:00"), outtime=ts("2036-03-09 01:00")),  # no time at all
        dict(stay_id=4, hadm_id=9, intime=ts("2036-03-10 23:30"), outtime=ts("2036-03-11 00:40")),
    ])
    vitals = spark.createDataFrame([
        (7, ts("2036-03-09 01:15"), "heart_rate", 80.0), (7, ts("2036-03-09 01:20"), "heart_rate", 90.0),
        (7, ts("2036-03-09 01:30"), "spo2", 97.0), (7, ts("2036-03-09 03:00"), "spo2", 50.0),
        (7, ts("2036-03-09 01:15"), "something_else", 1.0), (9, ts("2036-03-11 00:30"), "map", 65.0),
    ], "hadm_id long, charttime timestamp_ntz, vital_category string, vital_value double")
    got = sorted((r["stay_id"], r["hour_number"], r["hour_start"].strftime("%H:%M"), r["n_readings"], r["heart_rate"], r["spo2"], r["map"])
                 for r in hourly_vitals_grid(stays, vitals).collect())
    assert got == [(1, 0, "00:30", 2, 85.0, None, None), (1, 1, "01:30", 1, None, 97.0, None), (1, 2, "02:30", 0, None, None, None),
                   (2, 0, "01:00", 3, 85.0, 97.0, None),
                   (4, 0, "23:30", 0, None, None, None), (4, 1, "00:30", 1, None, None, 65.0)]


def test_dialysis_therapy_sets_conflicts_aside(spark, scratch):
    codes = CodeMap(code_map(spark, [("dialysis", 1, None, 11, "crrt_mode_name", "crrt", None, None),
                                     ("dialysis", 2, None, 12, "blood_flow_rate", "crrt", None, None),
                                     ("dialysis", 3, None, 13, "blood_flow_rate", "crrt", None, None)]))
    eight, nine, ten = (ts(f"2036-01-01 {h}:00") for h in ("08", "09", "10"))
    rows = table(spark, "chartevents", [
        dict(hadm_id=1, itemid=11, charttime=eight, value="CVVHDF"),
        dict(hadm_id=1, itemid=12, charttime=eight, valuenum=150.0), dict(hadm_id=1, itemid=13, charttime=eight, valuenum=150.0),
        dict(hadm_id=1, itemid=11, charttime=nine, value="CVVHDF"),
        dict(hadm_id=1, itemid=12, charttime=nine, valuenum=150.0), dict(hadm_id=1, itemid=13, charttime=nine, valuenum=180.0),
        dict(hadm_id=1, itemid=11, charttime=ten, value="SCUF"), dict(hadm_id=1, itemid=11, charttime=ten, value="scuf"),
        dict(hadm_id=1, itemid=12, charttime=ten), dict(itemid=12, charttime=ten, valuenum=1.0),
    ])
    readings = crrt_readings(rows, codes)
    got = sorted((r["recorded_dttm"].hour, r["crrt_mode_name"], r["blood_flow_rate"], r["ultrafiltration_out"])
                 for r in crrt_therapy(readings).collect())
    assert [g[1:] for g in got] == [("CVVHDF", 150.0, None), ("CVVHDF", None, None)]
    aside = sorted((r["charttime"].hour, r["value"] or r["valuenum"]) for r in crrt_quarantine(readings).collect())
    assert aside == [(9, 150.0), (9, 180.0), (10, "SCUF"), (10, "scuf")]
    assert write_crrt_therapy(rows, codes, scratch).count() == 2
    assert spark.read.parquet(f"{scratch}/crrt_quarantine.parquet").count() == 4


def standard(spark, name, rows):
    schema = output_schema(name)
    return local_frame(spark, [{f.name: r.get(f.name) for f in schema.fields} for r in rows], schema)


def test_every_rule_across_tables_can_fail(spark):
    lost = dict(hospitalization_id="99", patient_id="99")
    tables = {name: standard(spark, name, [lost, lost, {}, dict(hospitalization_id="1", patient_id="1")])
              for name in ("adt", "vitals", "patient_assessments", "respiratory_support", "position")}
    tables["patient"] = standard(spark, "patient", [dict(patient_id="1"), dict(patient_id="1"), {}, {}])
    tables["hospitalization"] = standard(spark, "hospitalization", [dict(hospitalization_id="1", patient_id="5"),
                                                                    dict(hospitalization_id="1", patient_id="1")])
    full = dict(lost, lab_order_dttm=ts("2036-01-01 08:00"), lab_order_name="a", lab_order_category="a", lab_specimen_name="a",
                lab_specimen_category="a", lab_loinc_code="a")
    schema = spark.createDataFrame([], output_schema("labs")).drop("lab_order_dttm")
    tables["labs"] = local_frame(spark, [{f.name: r.get(f.name) for f in schema.schema.fields} for r in (full, {})],
                                 schema.schema).selectExpr("*", "timestamp'2036-01-01 08:00:00' AS lab_order_dttm")
    got = {(r["table_name"], r["rule"], r["column_name"]): (r["failures"], r["passed"]) for r in validate_standard_tables(tables).collect()}
    assert len(got) == len(TABLE_RULES) == 16
    assert got["patient", "unique", "patient_id"] == (2, False)
    assert got["hospitalization", "unique", "hospitalization_id"] == (2, False)
    assert got["hospitalization", "reference", "patient_id"] == (1, False)
    assert got["adt", "reference", "patient_id"] == got["adt", "reference", "hospitalization_id"] == (2, False)
    assert got["labs", "all_null", "lab_order_dttm"] == (2, False)
    assert got["labs", "all_null", "lab_loinc_code"] == got["labs", "reference", "hospitalization_id"] == (1, False)
    assert not any(passed for _, passed in got.values())


def test_rules_over_empty_tables_pass(spark):
    a = spark.createDataFrame([], "k string, x string")
    rules = [TableRule("a", "unique", "k"), TableRule("a", "reference", "k", "b"), TableRule("a", "all_null", "x")]
    assert [r["passed"] for r in cross_table_report({"a": a, "b": a}, rules).collect()] == [True] * 3
