"""Table builders on small made-up rows (all values invented for the tests)."""

import pytest
from pyspark.sql import functions as F

from tests.tables import code_map, table, ts
from wardline.plans.assessments import braden_scores, cam_icu_scores, gcs_scores
from wardline.plans.encounters import build_adt, build_patient
from wardline.plans.medications import build_medication_admin_continuous, medication_interval_events
from wardline.plans.position import build_position
from wardline.plans.respiratory import respiratory_support_local
from wardline.sources.mappings import CodeMap

CODES = [
    ("vitals", 1, None, 900001, "temp_c", "celsius", "Temperature Celsius", "SPECIAL CASE"),
    ("vitals", 2, None, 900002, "temp_c", "fahrenheit", "Temperature Fahrenheit", "SPECIAL CASE"),
    ("vitals", 3, None, 900003, "temp_c", "site", "Temperature Site", "SPECIAL CASE"),
    ("resp", 10, None, 910001, "device_name", None, "Device", "TO MAP, AS IS"),
    ("resp", 11, None, 910002, "fio2_set", None, "FiO2", "TO MAP, AS IS"),
    ("resp", 12, None, 910003, "mode_name", None, "Mode", "TO MAP, AS IS"),
    ("resp", 13, None, 910004, "tracheostomy", None, "procedure", "TO MAP, AS IS"),
    ("device", 20, "Endotracheal tube", None, "IMV", None, None, None),
    ("device", 21, "Tracheostomy tube", None, "IMV", None, None, None),
    ("device", 22, "Nasal cannula", None, "Nasal Cannula", None, None, None),
    ("device", 23, "Trach mask", None, "Trach Collar", None, None, None),
    ("mode", 30, "CMV/ASSIST", None, "Assist Control-Volume Control", None, None, None),
    ("assessment", 40, None, 920001, "gcs_motor", None, "GCS - Motor Response", None),
    ("assessment", 41, None, 920002, "gcs_verbal", None, "GCS - Verbal Response", None),
    ("assessment", 42, None, 920003, "gcs_eye", None, "GCS - Eye Opening", None),
    ("assessment", 43, None, 920010, "braden_activity", None, "Braden Activity", None),
    ("assessment", 44, None, 920011, "braden_friction", None, "Braden Friction/Shear", None),
    ("assessment", 45, None, 920012, "braden_mobility", None, "Braden Mobility", None),
    ("assessment", 46, None, 920013, "braden_moisture", None, "Braden Moisture", None),
    ("assessment", 47, None, 920014, "braden_nutrition", None, "Braden Nutrition", None),
    ("assessment", 48, None, 920015, "braden_sensory", None, "Braden Sensory Perception", None),
    ("assessment", 49, None, 920020, "cam_mental", None, "CAM-ICU MS Change", None),
    ("assessment", 50, None, 920021, "cam_inattention", None, "CAM-ICU Inattention", None),
    ("assessment", 51, None, 920022, "cam_thinking", None, "CAM-ICU Disorganized thinking", None),
    ("assessment", 52, None, 920023, "cam_altered_loc", None, "CAM-ICU Altered LOC", None),
    ("assessment", 53, None, 920030, "position", None, "Patient Position", None),
    ("race", 60, "WHITE", None, "White", "Non-Hispanic", None, None),
    ("race", 61, "UNKNOWN", None, "Unknown", "Unknown", None, None),
    ("careunit", 70, "Unknown", None, "other", None, None, None),
    ("careunit", 71, "Medical ICU", None, "icu", "general_icu", None, None),
    ("meds", 80, None, 930001, "norepinephrine", None, "Norepinephrine", "TO MAP, AS IS"),
    ("med_group", 81, "norepinephrine", None, "vasoactives", None, None, None),
]
D_ITEMS = [
    {"itemid": 910001, "label": "Device", "linksto": "chartevents", "category": "Resp", "param_type": "Text"},
    {"itemid": 910002, "label": "FiO2", "linksto": "chartevents", "category": "Resp", "param_type": "Numeric"},
    {"itemid": 910003, "label": "Mode", "linksto": "chartevents", "category": "Resp", "param_type": "Text"},
    {"itemid": 910004, "label": "Tracheostomy", "linksto": "procedureevents", "category": "Proc",
     "param_type": "Processes"},
    {"itemid": 930001, "label": "Norepinephrine", "linksto": "inputevents", "category": "Meds",
     "param_type": "Solution"},
]


@pytest.fixture()
def codes(spark):
    return CodeMap(code_map(spark, CODES))


def chart(spark, rows):
    return table(spark, "chartevents", [dict(subject_id=1, stay_id=5, **r) for r in rows])


def test_respiratory_device_priority_and_tracheostomy(spark, codes):
    rows = [
        dict(hadm_id=1, itemid=910001, charttime=ts("2036-01-01 08:00"), value="Nasal cannula"),
        dict(hadm_id=1, itemid=910001, charttime=ts("2036-01-01 08:00"), value="Endotracheal tube"),
        dict(hadm_id=1, itemid=910002, charttime=ts("2036-01-01 08:00"), valuenum=45.0),
        dict(hadm_id=1, itemid=910001, charttime=ts("2036-01-01 09:00"), value="Nasal cannula"),
        dict(hadm_id=1, itemid=910001, charttime=ts("2036-01-01 10:00"), value="Trach mask "),
        dict(hadm_id=1, itemid=910001, charttime=ts("2036-01-01 11:00"), value="Nasal cannula"),
        dict(hadm_id=1, itemid=910001, charttime=ts("2036-01-01 12:00"), value="None"),
        dict(hadm_id=2, itemid=910002, charttime=ts("2036-01-01 08:00"), valuenum=0.1),
    ]
    procs = table(spark, "procedureevents", [])
    out = respiratory_support_local(chart(spark, rows), procs, codes)
    got = sorted((r["hadm_id"], r["time"].hour, r["device_name"], r["device_category"], r["fio2_set"],
                  r["tracheostomy"]) for r in out.collect())
    assert got == [
        (1, 8, "Endotracheal tube", "IMV", 0.45, False),
        (1, 9, "Nasal cannula", "Nasal Cannula", None, False),
        (1, 10, "Trach mask ", "Trach Collar", None, True),
        (1, 11, "Nasal cannula", "Nasal Cannula", None, True),
    ]


def test_respiratory_rejects_none_outside_devices(spark, codes):
    rows = [dict(hadm_id=1, itemid=910003, charttime=ts("2036-01-01 08:00"), value="None")]
    out = respiratory_support_local(chart(spark, rows), table(spark, "procedureevents", []), codes)
    with pytest.raises(Exception, match="outside the device item"):
        out.collect()


def _infusions(spark, rows):
    return table(spark, "inputevents", [dict(subject_id=1, stay_id=5, itemid=930001, rateuom="mcg/kg/min",
                                             ordercategoryname="01-Drips", **r) for r in rows])


def test_infusion_events_continue_and_stop(spark, codes):
    rows = [dict(orderid=1, linkorderid=1, hadm_id=1, starttime=ts("2036-01-01 08:00"),
                 endtime=ts("2036-01-01 09:00"), storetime=ts("2036-01-01 08:05"), rate=5.0,
                 statusdescription="ChangeDose/Rate"),
            dict(orderid=2, linkorderid=1, hadm_id=1, starttime=ts("2036-01-01 09:00"),
                 endtime=ts("2036-01-01 10:00"), storetime=ts("2036-01-01 09:05"), rate=7.0,
                 statusdescription="Stopped")]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    events = sorted((r["admin_dttm"].hour, r["mar_action_name"], r["med_dose"] or 0.0)
                    for r in medication_interval_events(_infusions(spark, rows), codes).collect())
    assert events == [(13, "start", 5.0), (14, "ChangeDose/Rate", 0.0),
                      (14, "continue after ChangeDose/Rate", 7.0), (15, "Stopped", 0.0)]
    table_rows = build_medication_admin_continuous(_infusions(spark, rows), table(spark, "d_items", D_ITEMS), codes)
    got = sorted((r["admin_dttm"].hour, r["mar_action_name"], r["med_dose"], r["med_group"])
                 for r in table_rows.collect())
    # 08:00, 09:00, 10:00 Eastern winter time are 13:00, 14:00, 15:00 UTC
    assert got == [(13, "start", 5.0, "vasoactives"), (14, "continue after ChangeDose/Rate", 7.0, "vasoactives"),
                   (15, "Stopped", 0.0, "vasoactives")]


def test_zero_length_infusion_is_one_start(spark, codes):
    rows = [dict(orderid=1, linkorderid=1, hadm_id=1, starttime=ts("2036-01-01 08:00"),
                 endtime=ts("2036-01-01 08:00"), storetime=ts("2036-01-01 08:05"), rate=5.0,
                 statusdescription="ChangeDose/Rate")]
    got = [(r["mar_action_name"], r["med_dose"]) for r in
           build_medication_admin_continuous(_infusions(spark, rows), table(spark, "d_items", D_ITEMS),
                                             codes).collect()]
    assert got == [("start", 5.0)]


def test_gcs_carry_forward_and_defaults(spark, codes):
    def g(t, item, num=None, text=None, stay=5):
        return dict(hadm_id=1, stay_id=stay, itemid=item, charttime=ts(t), valuenum=num, value=text)
    rows = [g("2036-01-01 08:00", 920001, 4), g("2036-01-01 08:00", 920002, 3), g("2036-01-01 08:00", 920003, 2),
            g("2036-01-01 13:00", 920001, 5),                      # 5 h later: carries verbal 3 and eyes 2
            g("2036-01-02 08:00", 920001, 4), g("2036-01-02 08:00", 920002, 3), g("2036-01-02 08:00", 920003, 2),
            g("2036-01-02 14:00", 920001, 5),                      # exactly 6 h later: defaults
            g("2036-01-03 08:00", 920002, None, "No Response-ETT"),
            g("2036-01-03 09:00", 920001, 6, stay=99)]            # stay without an admission
    stays = table(spark, "icustays", [dict(stay_id=5, subject_id=1, hadm_id=1)])
    rows_df = table(spark, "chartevents", [dict(subject_id=1, **r) for r in rows])
    out = gcs_scores(rows_df, stays, codes).where(F.col("assessment_category") == "gcs_total")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sorted((r["recorded_dttm"].day, r["recorded_dttm"].hour, r["numerical_value"]) for r in out.collect())
    assert got == [(1, 13, 9.0), (1, 18, 10.0), (2, 13, 9.0), (2, 19, 14.0), (3, 13, 15.0)]


def test_braden_total_only_when_all_six_score(spark, codes):
    top = {920010: "Walks Frequently", 920011: "No Apparent Problem", 920012: "No Limitations",
           920013: "Rarely Moist", 920014: "Excellent", 920015: "No Impairment"}
    rows = [dict(hadm_id=1, itemid=i, charttime=ts("2036-01-01 08:00"), value=v) for i, v in top.items()]
    rows += [dict(hadm_id=1, itemid=i, charttime=ts("2036-01-01 09:00"), value=v) for i, v in top.items()
             if i != 920015]
    out = braden_scores(chart(spark, rows), codes).where(F.col("assessment_category") == "braden_total")
    assert [r["numerical_value"] for r in out.collect()] == [23.0]


def test_cam_verdicts(spark, codes):
    def c(t, item, v):
        return dict(hadm_id=1, itemid=item, charttime=ts(t), value=v)
    rows = [c("2036-01-01 08:00", 920020, "Yes"), c("2036-01-01 08:00", 920021, "Yes"),
            c("2036-01-01 08:00", 920022, "Yes"),
            c("2036-01-01 09:00", 920020, "No"),
            c("2036-01-01 10:00", 920020, "Yes")]
    out = cam_icu_scores(chart(spark, rows), codes).where(F.col("assessment_category") == "cam_total")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sorted((r["recorded_dttm"].hour, r["categorical_value"]) for r in out.collect())
    assert got == [(13, "Positive"), (14, "Negative")]


def test_patient_race_choice(spark, codes):
    patients = table(spark, "patients", [dict(subject_id=1, gender="F", anchor_age=50, anchor_year=2036,
                                              anchor_year_group="2014 - 2016"),
                                         dict(subject_id=2, gender="M", anchor_age=50, anchor_year=2036,
                                              anchor_year_group="2014 - 2016")])
    adm = [dict(hadm_id=10, subject_id=1, race="UNKNOWN", admittime=ts("2036-01-01 00:00")),
           dict(hadm_id=11, subject_id=1, race="UNKNOWN", admittime=ts("2036-02-01 00:00")),
           dict(hadm_id=12, subject_id=1, race="WHITE", admittime=ts("2036-03-01 00:00")),
           dict(hadm_id=20, subject_id=2, race="UNKNOWN", admittime=ts("2036-03-01 00:00")),
           dict(hadm_id=21, subject_id=2, race="WHITE", admittime=ts("2036-01-01 00:00")),
           dict(hadm_id=30, subject_id=3, race=None, admittime=ts("2036-01-01 00:00"))]
    out = build_patient(patients, table(spark, "admissions", adm), codes)
    got = sorted((r["patient_id"], r["race_category"], r["sex_category"]) for r in out.collect())
    assert got == [("1", "Unknown", "Female"), ("2", "White", "Male"), ("3", "Unknown", None)]


def test_patient_fails_on_repeated_patient(spark, codes):
    patients = table(spark, "patients", [dict(subject_id=1, gender="F"), dict(subject_id=1, gender="M")])
    out = build_patient(patients, table(spark, "admissions", []), codes)
    with pytest.raises(Exception, match="key repeats"):
        out.collect()


def test_adt_unit_rules(spark, codes):
    rows = [dict(transfer_id=i, subject_id=1, hadm_id=h, careunit=c, intime=ts("2036-01-01 00:00"))
            for i, (h, c) in enumerate([(1, "UNKNOWN"), (1, "Unknown"), (1, None), (None, "Medical ICU"),
                                        (1, "Medical ICU")])]
    out = build_adt(table(spark, "transfers", rows), codes)
    got = sorted(((r["location_name"] or ""), r["location_category"] or "") for r in out.collect())
    assert got == [("", ""), ("Medical ICU", "icu"), ("Unknown", "other")]


def test_position_is_exact_text(spark, codes):
    rows = [dict(hadm_id=h, itemid=920030, charttime=ts("2036-01-01 08:00"), value=v)
            for h, v in [(1, "Prone"), (1, "prone"), (1, "Prone "), (1, None), (None, "Prone"), (1, "Prone")]]
    got = sorted(r["position_category"] for r in build_position(chart(spark, rows), codes).collect())
    assert got == ["not_prone", "not_prone", "not_prone", "prone", "prone", "prone"]


def test_respiratory_keeps_items_the_dictionary_lacks(spark):
    """The sheet alone names the items; one from each event table."""
    codes = CodeMap(code_map(spark, [("resp", 1, None, 911001, "peep_set", None, "PEEP", None),
                                     ("resp", 2, None, 911002, "tracheostomy", None, "Tracheostomy", None)]))
    rows = [dict(hadm_id=1, itemid=911001, charttime=ts("2036-01-01 08:00"), valuenum=5.0)]
    procs = table(spark, "procedureevents", [dict(hadm_id=1, itemid=911002, endtime=ts("2036-01-01 09:00"), value=1.0)])
    got = respiratory_support_local(chart(spark, rows), procs, codes).orderBy("time").collect()
    assert [(r["peep_set"], r["tracheostomy"]) for r in got] == [(5.0, False), (None, True)]
