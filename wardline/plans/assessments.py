"""Patient assessments: coma scale, sedation, pressure-injury risk, delirium,
breathing trials and pain, in one long layout.

Most scores pivot their component items per (hadm_id, charttime) in one
aggregation and unpivot the result with ``inline``. The coma scale carries
the previous assessment of the stay forward when it is less than six hours
old; that look-back uses :func:`previous_in_order`, which windows per stay and
day so that a long stay is not sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import leading_score
from wardline.functions.time import local_to_utc
from wardline.operators.temporal import day_bucket, previous_in_order
from wardline.plans.schemas import ASSESSMENT_ROWS_DDL, conform, conform_output, id_text
from wardline.session import shared
from wardline.sources.catalog import Sources
from wardline.sources.mappings import CodeMap

# Coma-scale components: (assessment category of the sheet, output name,
# output category, default when absent).
GCS_COMPONENTS = (("gcs_motor", "gcs_motor", "gcs_motor", 6),
                  ("gcs_verbal", "gcs_verbal", "gcs_verbal", 5),
                  ("gcs_eye", "gcs_eyes", "gcs_eye", 4))
GCS_INTUBATED_TEXT = "No Response-ETT"
GCS_LOOKBACK_SECONDS = 6 * 3600
GCS_FULL_SCORE = 15

RASS_NAME = "Richmond-RAS Scale"
RASS_CATEGORY = "RASS"

# Braden sub-scores: category -> charted texts in score order (score = 1-based position).
BRADEN_SCALES = {
    "braden_activity": ("Bedfast", "Chairfast", "Walks Occasionally", "Walks Frequently"),
    "braden_friction": ("Problem", "Potential Problem", "No Apparent Problem"),
    "braden_mobility": ("Completely Immobile", "Very Limited", "Slight Limitations", "No Limitations"),
    "braden_moisture": ("Consistently Moist", "Moist", "Occasionally Moist", "Rarely Moist"),
    "braden_nutrition": ("Very Poor", "Probably Inadequate", "Adequate", "Excellent"),
    "braden_sensory": ("Completely Limited", "Very Limited", "Slight Impairment", "No Impairment"),
}
BRADEN_TOTAL = "braden_total"
COMPUTED_TOTAL_NAME = "COMPUTED FROM SUB-SCORES; NOT ORIGINALLY AVAILABLE IN SOURCE"

CAM_FEATURES = ("cam_mental", "cam_inattention", "cam_thinking", "cam_altered_loc", "cam_rass_loc")
CAM_LOC = "cam_loc"
CAM_TOTAL = "cam_total"

SBT_PASS_FAIL = "sbt_delivery_pass_fail"
SBT_REASON = "sbt_fail_reason"
SBT_OUTCOMES = {"Yes": "Pass", "No": "Fail"}

# Pain observation sub-scores: category -> (substring, score) rules, first match wins.
CPOT_RULES = {
    "cpot_facial": (("Relaxed", 0), ("Tense", 1), ("Grimacing", 2)),
    "cpot_body": (("Absence", 0), ("Protection", 1), ("Restless", 2)),
    "cpot_muscle": (("Relaxed", 0), ("Tense", 1), ("Very", 2)),
    "cpot_vocal": (("normal", 1), ("moaning", 2), ("sobbing", 3)),
}


def assessment_rows(chartevents: DataFrame, codes: CodeMap, categories) -> DataFrame:
    """Chart rows of the assessment items of ``categories`` with their category and label."""
    cond = F.col("category").isin(*categories)
    ids = codes.item_ids("assessment", cond)
    items = codes.latest_items("assessment", cond).select(
        F.col("itemid").alias("_item"), F.col("category").alias("_cat"), F.col("label").alias("_label"))
    rows = chartevents.where(F.col("itemid").isin(ids))
    return rows.join(items, rows["itemid"] == F.col("_item"), "inner")


def _row(name: Column, category: Column, numeric: Column, categorical: Column, text: Column,
         present: Column | None = None) -> Column:
    s = F.struct(name.cast("string").alias("assessment_name"),
                 category.cast("string").alias("assessment_category"),
                 numeric.cast("double").alias("numerical_value"),
                 categorical.cast("string").alias("categorical_value"),
                 text.cast("string").alias("text_value"))
    return s if present is None else F.when(present, s)


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _null_num() -> Column:
    return F.lit(None).cast("double")


# -- coma scale ---------------------------------------------------------------------

def coma_scores(chartevents: DataFrame, icustays: DataFrame, codes: CodeMap) -> DataFrame:
    """Coma scale per stay and local time in one row: ``gcs_total`` with defaults and the
    components, carried one assessment back."""
    rows = assessment_rows(chartevents, codes, [c[0] for c in GCS_COMPONENTS])
    verbal_value = F.when(F.col("value") == F.lit(GCS_INTUBATED_TEXT), F.lit(0.0)).otherwise(F.col("valuenum"))
    m, v, e = (F.max(F.when(F.col("_cat") == F.lit(src),
                            verbal_value if src == "gcs_verbal" else F.col("valuenum"))).alias(out)
               for src, out, _, _ in GCS_COMPONENTS)
    groups = rows.groupBy("stay_id", "charttime").agg(m, v, e)
    comps = [c[1] for c in GCS_COMPONENTS]
    with_prev = previous_in_order(groups, ["stay_id"], ["charttime"], day_bucket("charttime"),
                                  ["charttime"] + comps, prefix="p_")
    recent = (F.col("p_charttime").isNotNull()
              & (F.col("p_charttime") > F.col("charttime") - F.make_dt_interval(
                  F.lit(0), F.lit(0), F.lit(0), F.lit(GCS_LOOKBACK_SECONDS).cast("decimal(18,6)"))))
    prev = {c: F.when(recent, F.col(f"p_{c}")) for c in comps}
    cur = {c: F.col(c) for c in comps}
    defaults = {c[1]: F.lit(float(c[3])) for c in GCS_COMPONENTS}
    mv, vv, ev_ = comps
    total = (F.when((cur[vv] == 0) | (cur[vv].isNull() & (prev[vv] == 0)), F.lit(float(GCS_FULL_SCORE)))
             .when(prev[vv] == 0, F.coalesce(cur[mv], defaults[mv]) + F.coalesce(cur[vv], defaults[vv])
                   + F.coalesce(cur[ev_], defaults[ev_]))
             .otherwise(F.coalesce(cur[mv], prev[mv], defaults[mv]) + F.coalesce(cur[vv], prev[vv], defaults[vv])
                        + F.coalesce(cur[ev_], prev[ev_], defaults[ev_])))
    reported = {c: F.coalesce(cur[c], prev[c]) for c in comps}
    stays = (icustays.where(F.col("hadm_id").isNotNull())
             .select(F.col("stay_id").alias("_s_stay"), F.col("hadm_id").alias("_s_hadm")).distinct())
    j = with_prev.join(stays, with_prev["stay_id"] == F.col("_s_stay"), "inner")
    return j.select(F.col("_s_hadm").alias("hadm_id"), "charttime", total.alias("gcs_total"),
                    *[value.alias(c) for c, value in reported.items()])


def gcs_scores(chartevents: DataFrame, icustays: DataFrame, codes: CodeMap) -> DataFrame:
    """The coma scale of :func:`coma_scores` as assessment rows: the total and three components each."""
    out_rows = [_row(F.lit("gcs"), F.lit("gcs_total"), F.col("gcs_total"), _null_str(), _null_str())]
    for _, out_name, out_cat, _ in GCS_COMPONENTS:
        out_rows.append(_row(F.lit(out_name), F.lit(out_cat), F.col(out_name), _null_str(), _null_str()))
    res = coma_scores(chartevents, icustays, codes).select(
        id_text("hadm_id").alias("hospitalization_id"), local_to_utc("charttime").alias("recorded_dttm"), F.inline(F.array(*out_rows)))
    return conform(res, ASSESSMENT_ROWS_DDL)


# -- sedation ---------------------------------------------------------------------------

def rass_scores(chartevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Sedation scores from their labels' leading signed number; one row per
    (hospitalization, time, score)."""
    rows = assessment_rows(chartevents, codes, ["rass"]).where(F.col("hadm_id").isNotNull())
    scored = rows.select("hadm_id", "charttime", "value", leading_score(F.col("value")).alias("score"))
    kept = scored.groupBy("hadm_id", "charttime", "score").agg(F.first("value").alias("value"))
    res = kept.select(id_text("hadm_id").alias("hospitalization_id"),
                      local_to_utc("charttime").alias("recorded_dttm"),
                      F.lit(RASS_NAME).alias("assessment_name"), F.lit(RASS_CATEGORY).alias("assessment_category"),
                      F.col("score").alias("numerical_value"), _null_str().alias("categorical_value"),
                      F.col("value").alias("text_value"))
    return conform(res, ASSESSMENT_ROWS_DDL)


# -- pressure-injury risk ------------------------------------------------------------

def braden_score(category: str, text: Column) -> Column:
    scale = BRADEN_SCALES[category]
    pos = F.array_position(F.array(*[F.lit(t) for t in scale]), text)
    return F.when(pos > 0, pos.cast("double"))


def braden_scores(chartevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Braden sub-scores per (hadm, time) and a computed total when all six score."""
    rows = assessment_rows(chartevents, codes, list(BRADEN_SCALES))
    aggs = []
    for cat in BRADEN_SCALES:
        mine = F.col("_cat") == F.lit(cat)
        picked = F.max(F.when(mine, F.struct(F.col("value").isNotNull().alias("_has"), F.col("value"),
                                             F.col("_label"))))
        aggs.append(picked.alias(cat))
    g = rows.groupBy("hadm_id", "charttime").agg(*aggs)
    out_rows, scores = [], []
    for cat in BRADEN_SCALES:
        sc = braden_score(cat, F.col(f"{cat}.value"))
        scores.append(sc)
        out_rows.append(_row(F.col(f"{cat}._label"), F.lit(cat), sc, F.col(f"{cat}.value"), _null_str(),
                             present=F.col(cat).isNotNull()))
    total = scores[0]
    for sc in scores[1:]:
        total = total + sc
    out_rows.append(_row(F.lit(COMPUTED_TOTAL_NAME), F.lit(BRADEN_TOTAL), total, _null_str(), _null_str(),
                         present=total.isNotNull()))
    res = g.select(id_text("hadm_id").alias("hospitalization_id"),
                   local_to_utc("charttime").alias("recorded_dttm"),
                   F.inline(F.filter(F.array(*out_rows), lambda r: r.isNotNull())))
    return conform(res, ASSESSMENT_ROWS_DDL)


def braden_cell_counts(chartevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Number of charted values per Braden component at each (hadm_id, charttime)."""
    rows = assessment_rows(chartevents, codes, list(BRADEN_SCALES))
    aggs = [F.count(F.when(F.col("_cat") == F.lit(cat), F.col("value"))).cast("long").alias(cat)
            for cat in BRADEN_SCALES]
    return rows.groupBy("hadm_id", "charttime").agg(*aggs)


# -- delirium ---------------------------------------------------------------------------

def cam_icu_scores(chartevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Delirium features per (hadm, time) and a positive or negative verdict."""
    rows = assessment_rows(chartevents, codes, list(CAM_FEATURES)).where(F.col("value").isNotNull())
    aggs = [F.max(F.when(F.col("_cat") == F.lit(cat), F.struct(F.col("value"), F.col("_label")))).alias(cat)
            for cat in CAM_FEATURES]
    g = rows.groupBy("hadm_id", "charttime").agg(*aggs)
    txt = {cat: F.col(f"{cat}.value") for cat in CAM_FEATURES}

    def has(c: Column, s: str) -> Column:
        return F.coalesce(c.contains(s), F.lit(False))

    loc = F.coalesce(txt["cam_altered_loc"], txt["cam_rass_loc"])
    mental, inatt, think = txt["cam_mental"], txt["cam_inattention"], txt["cam_thinking"]
    verdict = (F.when(has(mental, "Yes") & has(inatt, "Yes") & (has(think, "Yes") | has(loc, "Yes")),
                      F.lit("Positive"))
               .when(has(mental, "No") | has(inatt, "No") | (has(think, "No") & has(loc, "No")),
                     F.lit("Negative")))
    out_rows = []
    for cat in CAM_FEATURES:
        out_cat = CAM_LOC if cat in ("cam_altered_loc", "cam_rass_loc") else cat
        out_rows.append(_row(F.col(f"{cat}._label"), F.lit(out_cat), _null_num(), txt[cat], _null_str(),
                             present=F.col(cat).isNotNull()))
    out_rows.append(_row(F.lit(CAM_TOTAL), F.lit(CAM_TOTAL), _null_num(), verdict, _null_str(),
                         present=verdict.isNotNull()))
    res = g.select(id_text("hadm_id").alias("hospitalization_id"),
                   local_to_utc("charttime").alias("recorded_dttm"),
                   F.inline(F.filter(F.array(*out_rows), lambda r: r.isNotNull())))
    return conform(res, ASSESSMENT_ROWS_DDL)


# -- breathing trials -------------------------------------------------------------------

def sbt_results(chartevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Breathing-trial outcome (Pass / Fail) and reasons, one row per chart row."""
    rows = assessment_rows(chartevents, codes, [SBT_PASS_FAIL, SBT_REASON]).where(F.col("hadm_id").isNotNull())
    outcome = F.lit(None).cast("string")
    for text, label in reversed(list(SBT_OUTCOMES.items())):
        outcome = F.when(F.col("value") == F.lit(text), F.lit(label)).otherwise(outcome)
    is_pf = F.col("_cat") == F.lit(SBT_PASS_FAIL)
    res = rows.select(id_text("hadm_id").alias("hospitalization_id"),
                      local_to_utc("charttime").alias("recorded_dttm"),
                      F.col("_label").alias("assessment_name"), F.col("_cat").alias("assessment_category"),
                      _null_num().alias("numerical_value"),
                      F.when(is_pf, outcome).alias("categorical_value"),
                      F.when(~is_pf, F.col("value")).alias("text_value"))
    return conform(res, ASSESSMENT_ROWS_DDL)


# -- pain ---------------------------------------------------------------------------------

def cpot_score(category_col: Column, text: Column) -> Column:
    expr = F.lit(None).cast("double")
    for cat, rules in reversed(list(CPOT_RULES.items())):
        per_cat = F.lit(None).cast("double")
        for sub, score in reversed(rules):
            per_cat = F.when(F.coalesce(text.contains(sub), F.lit(False)), F.lit(float(score))).otherwise(per_cat)
        expr = F.when(category_col == F.lit(cat), per_cat).otherwise(expr)
    return expr


def cpot_scores(chartevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Pain observation sub-scores, one row per (hadm, time, category, score)."""
    rows = assessment_rows(chartevents, codes, list(CPOT_RULES)).where(F.col("hadm_id").isNotNull())
    scored = rows.select("hadm_id", "charttime", "_cat", "_label", "value",
                         cpot_score(F.col("_cat"), F.col("value")).alias("score"))
    kept = scored.groupBy("hadm_id", "charttime", "_cat", "score").agg(
        F.first(F.struct("value", "_label")).alias("_p"))
    res = kept.select(id_text("hadm_id").alias("hospitalization_id"),
                      local_to_utc("charttime").alias("recorded_dttm"),
                      F.col("_p._label").alias("assessment_name"), F.col("_cat").alias("assessment_category"),
                      F.col("score").alias("numerical_value"), F.col("_p.value").alias("categorical_value"),
                      _null_str().alias("text_value"))
    return conform(res, ASSESSMENT_ROWS_DDL)


# -- the standard table ------------------------------------------------------------------

def build_patient_assessments(chartevents: DataFrame, icustays: DataFrame, codes: CodeMap) -> DataFrame:
    """Coma, sedation, skin, delirium and breathing-trial rows with their assessment group."""
    # One scan of the chart events for all five scores.
    categories = ([c[0] for c in GCS_COMPONENTS] + ["rass"] + list(BRADEN_SCALES) + list(CAM_FEATURES)
                  + [SBT_PASS_FAIL, SBT_REASON])
    ids = codes.item_ids("assessment", F.col("category").isin(*categories))
    rows = shared(chartevents.where(F.col("itemid").isin(ids))
                  .select("hadm_id", "stay_id", "itemid", "charttime", "value", "valuenum"))
    parts = [gcs_scores(rows, icustays, codes), rass_scores(rows, codes), braden_scores(rows, codes),
             cam_icu_scores(rows, codes), sbt_results(rows, codes)]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    grouped = codes.lookup(allrows, "assessment_category", "assessment_group", {"assessment_group": "category"})
    return conform_output(grouped, "patient_assessments")


# -- jobs -----------------------------------------------------------------------------------

def _s(spark: SparkSession, root: str):
    s = Sources(spark, root)
    return s, CodeMap(s.code_map)


def gcs_scores_job(spark: SparkSession, root: str) -> DataFrame:
    s, c = _s(spark, root)
    return gcs_scores(s.chartevents, s.icustays, c)


def rass_scores_job(spark: SparkSession, root: str) -> DataFrame:
    s, c = _s(spark, root)
    return rass_scores(s.chartevents, c)


def braden_scores_job(spark: SparkSession, root: str) -> DataFrame:
    s, c = _s(spark, root)
    return braden_scores(s.chartevents, c)


def braden_cell_counts_job(spark: SparkSession, root: str) -> DataFrame:
    s, c = _s(spark, root)
    return braden_cell_counts(s.chartevents, c)


def cam_icu_scores_job(spark: SparkSession, root: str) -> DataFrame:
    s, c = _s(spark, root)
    return cam_icu_scores(s.chartevents, c)


def sbt_results_job(spark: SparkSession, root: str) -> DataFrame:
    s, c = _s(spark, root)
    return sbt_results(s.chartevents, c)


def cpot_scores_job(spark: SparkSession, root: str) -> DataFrame:
    s, c = _s(spark, root)
    return cpot_scores(s.chartevents, c)


def build_patient_assessments_job(spark: SparkSession, root: str) -> DataFrame:
    s, c = _s(spark, root)
    return build_patient_assessments(s.chartevents, s.icustays, c)
