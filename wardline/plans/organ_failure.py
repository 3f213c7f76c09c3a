"""Daily organ-failure scores of ICU stays: six organs, 0 to 4 points each, without urine output."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.joins import interval_join, overlap_join
from wardline.operators.temporal import shift_seconds
from wardline.plans.assessments import coma_scores
from wardline.plans.episodes import named_infusions
from wardline.plans.hourly import period_grid, readings_in_stays
from wardline.plans.labs import lab_rows
from wardline.plans.respiratory import DEVICE, FIO2, respiratory_settings
from wardline.plans.vitals import standard_vitals_local
from wardline.session import shared
from wardline.sources.catalog import Sources
from wardline.sources.mappings import CodeMap

ORGANS = ("respiration", "coagulation", "liver", "cardiovascular", "cns", "renal")
# Limits for 1, 2, 3 and 4 points: of readings that are bad when low, and of those that are bad when high.
PLATELETS_BELOW = (150, 100, 50, 20)
COMA_SCORE_BELOW = (15, 13, 10, 6)
OXYGENATION_BELOW = (400, 300, 200, 100)
PRESSURE_BELOW = (70,)
BILIRUBIN_FROM = (1.2, 2.0, 6.0, 12.0)
CREATININE_FROM = (1.2, 2.0, 3.5, 5.0)
# Points of an infusion in mcg/kg/min by the rate that it exceeds.
INFUSION_POINTS = {
    "dobutamine": {0: 2}, "dopamine": {0: 2, 5: 3, 15: 4}, "norepinephrine": {0: 3, 0.1: 4}, "epinephrine": {0: 3, 0.1: 4},
}
DOSE_UNIT = "mcg/kg/min"
# Without one of these devices respiration scores at most 2.
SUPPORT_DEVICES = ("IMV", "NIPPV", "CPAP")
UNSUPPORTED_MOST = 2
FIO2_VALID_SECONDS = 4 * 3600
PO2 = "po2_arterial"


def _below(value: str, limits: Sequence[float]) -> Column:
    return reduce(add, [(F.col(value) < F.lit(float(limit))).cast("int") for limit in limits])


def _reaching(value: str, limits: Sequence[float]) -> Column:
    return reduce(add, [(F.col(value) >= F.lit(float(limit))).cast("int") for limit in limits])


def oxygenation(po2: DataFrame, settings: DataFrame) -> DataFrame:
    """Arterial oxygen pressure over the inspired fraction set last, at most four hours before the sample."""
    lowest = po2.groupBy("hadm_id", "charttime").agg(F.min("lab_value_numeric").alias("_po2"))
    fractions = settings.where(F.col(FIO2).isNotNull()).select(
        "hadm_id", FIO2, F.col("time").alias("_set"), shift_seconds("time", FIO2_VALID_SECONDS).alias("_until"))
    valid = interval_join(lowest, fractions, "hadm_id", "charttime", "_set", "_until", buffer_seconds=0)
    return valid.groupBy("hadm_id", "charttime").agg((F.min("_po2") / F.max_by(FIO2, "_set")).alias("ratio"))


def infusion_points(inputevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Infusions that support the circulation, with their points."""
    points = F.lit(None).cast("int")
    for medication, by_rate in INFUSION_POINTS.items():
        for rate, value in sorted(by_rate.items()):
            points = F.when((F.col("med_category") == medication) & (F.col("rate") > F.lit(float(rate))), value).otherwise(points)
    rows = named_infusions(inputevents, codes).where(F.col("rateuom") == DOSE_UNIT)
    return rows.select("hadm_id", "starttime", F.greatest("starttime", "endtime").alias("endtime"),
                       points.alias("_infused")).where(F.col("_infused").isNotNull()).distinct()


def daily_sofa_scores(icustays: DataFrame, labs: DataFrame, pressures: DataFrame, coma: DataFrame, settings: DataFrame,
                      infusions: DataFrame) -> DataFrame:
    """Organ-failure scores of every ICU stay and day, each organ by its worst reading of the day.

    Days last 24 hours from admission to the unit; the last one ends with the
    stay. An organ without a reading is null and counts 0 in the total. All inputs
    are in local time: ``labs`` of :func:`wardline.plans.labs.lab_rows`,
    ``pressures`` of the vitals, ``coma`` scores, respiratory ``settings`` and
    ``infusions`` of :func:`infusion_points`.
    """
    stays = icustays.select("stay_id", "hadm_id", "intime", "outtime")

    def scored(rows: DataFrame, organ: str, points: Column, time: str = "charttime") -> DataFrame:
        return rows.select("hadm_id", F.col(time).alias("charttime"), F.lit(organ).alias("organ"), points.alias("points"))

    def lab(category: str) -> DataFrame:
        return labs.where(F.col("lab_category") == category)

    readings = [
        scored(lab("platelet_count"), "coagulation", _below("lab_value_numeric", PLATELETS_BELOW)),
        scored(lab("bilirubin_total"), "liver", _reaching("lab_value_numeric", BILIRUBIN_FROM)),
        scored(lab("creatinine"), "renal", _reaching("lab_value_numeric", CREATININE_FROM)),
        scored(coma, "cns", _below("gcs_total", COMA_SCORE_BELOW)),
        scored(pressures, "cardiovascular", _below("vital_value", PRESSURE_BELOW)),
        scored(oxygenation(lab(PO2), settings), "respiration", _below("ratio", OXYGENATION_BELOW)),
        scored(settings.where(F.col("device_category").isin(*SUPPORT_DEVICES)), "support", F.lit(1), "time"),
    ]
    rows = reduce(DataFrame.unionByName, readings).where(F.col("points").isNotNull())
    day = ["stay_id", "day_number"]
    worst = readings_in_stays(rows, stays, "day", 24).groupBy(*day).agg(
        *[F.max(F.when(F.col("organ") == organ, F.col("points"))).alias(f"_{organ}") for organ in (*ORGANS, "support")])

    grid = period_grid(stays, "day", 24)
    spans = grid.select(*day, "hadm_id", "day_start", F.least("outtime", shift_seconds("day_start", 24 * 3600)).alias("_day_end"))
    infused = overlap_join(infusions, spans, "hadm_id", ("starttime", "endtime"), ("day_start", "_day_end")).where(
        (F.col("starttime") < F.col("_day_end")) & (F.col("endtime") > F.col("day_start"))).groupBy(*day).agg(
        F.max("_infused").alias("_infused"))

    scores = {organ: F.col(f"_{organ}") for organ in ORGANS}
    scores["cardiovascular"] = F.greatest("_cardiovascular", "_infused")
    capped = F.col("_support").isNull() & (F.col("_respiration") > UNSUPPORTED_MOST)
    scores["respiration"] = F.when(capped, UNSUPPORTED_MOST).otherwise(F.col("_respiration"))
    total = reduce(add, [F.coalesce(score, F.lit(0)) for score in scores.values()])
    return grid.join(worst, day, "left").join(infused, day, "left").select(
        *day, "hadm_id", "day_start", *[score.alias(organ) for organ, score in scores.items()], total.alias("total"))


# -- jobs -----------------------------------------------------------------------------------

def daily_sofa_scores_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    codes = CodeMap(s.code_map)
    lab_categories = ("platelet_count", "bilirubin_total", "creatinine", PO2)
    labs = shared(lab_rows(codes.events_named(s.labevents, "labs", lab_categories),
                           codes.events_named(s.chartevents, "labs", lab_categories), codes)
                  .select("hadm_id", "charttime", "lab_category", "lab_value_numeric"))
    pressures = standard_vitals_local(codes.events_named(s.chartevents, "vitals", ["map"]), codes).where(F.col("vital_category") == "map")
    settings = shared(respiratory_settings(*[codes.events_named(t, "resp", (DEVICE, FIO2)) for t in (s.chartevents, s.procedureevents)], codes)
                      .select("hadm_id", "time", FIO2, "device_category"))
    return daily_sofa_scores(s.icustays, labs, pressures, coma_scores(s.chartevents, s.icustays, codes), settings,
                             infusion_points(s.inputevents, codes))
