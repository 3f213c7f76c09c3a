"""Description of the intensive-care cohort, as the first table of a study reports it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.joins import intervals_with_match
from wardline.operators.quantiles import exact_quantiles
from wardline.plans.episodes import INVASIVE, hours_between
from wardline.plans.respiratory import DEVICE, respiratory_settings
from wardline.session import shared
from wardline.sources.catalog import Sources
from wardline.sources.mappings import CodeMap


def cohort_stays(icustays: DataFrame, admissions: DataFrame, patients: DataFrame, settings: DataFrame) -> DataFrame:
    """ICU stays of known admissions and patients with age, hours of stay, death and invasive ventilation.

    ``settings`` are respiratory settings in local time; ventilated is a stay
    with an invasive device charted during it, both ends included.
    """
    stays = icustays.select("stay_id", "subject_id", "hadm_id", "first_careunit", "intime", "outtime")
    ages = patients.select(F.col("subject_id").alias("_person"), "anchor_age", "anchor_year")
    known = admissions.join(ages, F.col("subject_id") == F.col("_person"), "left").select(
        "hadm_id", (F.col("anchor_age") + F.year("admittime") - F.col("anchor_year")).cast("double").alias("age"),
        F.col("deathtime").isNotNull().cast("double").alias("died"))
    invasive = settings.where(F.col("device_category") == INVASIVE).select("hadm_id", "time")
    ventilated = intervals_with_match(stays, invasive, "hadm_id", "time", "intime", "outtime", "stay_id", buffer_seconds=0)
    return (stays.join(known, "hadm_id").join(patients.select("subject_id", "anchor_year_group"), "subject_id")
            .join(ventilated.withColumn("_ventilated", F.lit(1.0)), "stay_id", "left")
            .select("subject_id", F.col("first_careunit").alias("care_unit"), F.col("anchor_year_group").alias("year_group"), "age",
                    hours_between("intime", "outtime").alias("hours"), "died", F.coalesce("_ventilated", F.lit(0.0)).alias("ventilated")))


def cohort_characteristics(stays: DataFrame) -> DataFrame:
    """Size, median age and stay, mortality and ventilation of :func:`cohort_stays` per care unit and period.

    A null care unit or period stands for all of them: each stay counts in its
    own cell, in both margins and in the overall row.
    """
    none = F.lit(None).cast("string")
    levels = [F.struct(unit.alias("care_unit"), group.alias("year_group"))
              for unit in (F.col("care_unit"), none) for group in (F.col("year_group"), none)]
    rows = shared(stays.select(F.explode(F.array(*levels)).alias("level"), "subject_id", "age", "hours", "died", "ventilated"))
    # One row per level and patient first, so that the overall level is not counted in one task.
    people = rows.groupBy("level", "subject_id").agg(
        F.count(F.lit(1)).alias("_stays"), F.sum("died").alias("_died"), F.sum("ventilated").alias("_ventilated"))
    table = people.groupBy("level").agg(
        F.sum("_stays").alias("n_stays"), F.count(F.lit(1)).alias("n_patients"),
        (F.sum("_died") / F.sum("_stays")).alias("died_share"), (F.sum("_ventilated") / F.sum("_stays")).alias("ventilated_share"))
    for column in ("age", "hours"):
        table = table.join(exact_quantiles(rows, "level", column, {f"median_{column}": 0.5}), "level", "left")
    return table.select("level.*", "n_stays", "n_patients", "median_age", "median_hours", "died_share", "ventilated_share")


def cohort_characteristics_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    codes = CodeMap(s.code_map)
    settings = respiratory_settings(*[codes.events_named(t, "resp", [DEVICE]) for t in (s.chartevents, s.procedureevents)], codes)
    return cohort_characteristics(cohort_stays(s.icustays, s.admissions, s.patients, settings))
