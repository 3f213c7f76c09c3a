"""Complete hourly grid of vital signs, the usual input of analyses and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.joins import interval_join
from wardline.plans.vitals import vitals_local
from wardline.sources.catalog import Sources
from wardline.sources.mappings import CodeMap

GRID_CATEGORIES = ("heart_rate", "sbp", "dbp", "map", "spo2", "respiratory_rate", "temp_c", "height_cm", "weight_kg")
HOUR = 3_600_000_000  # microseconds


def period_grid(stays: DataFrame, period: str, hours: int, start: str = "intime", end: str = "outtime") -> DataFrame:
    """One row per stay and period of ``hours`` that begins before the stay ends; none if it ends at its start or before.

    Adds ``<period>_number``, from 0, and ``<period>_start``.
    """
    length = hours * HOUR
    periods = F.expr(f"(timestampdiff(MICROSECOND, {start}, {end}) + {length - 1}) div {length}")
    stays = stays.where(F.col(end) > F.col(start))
    grid = stays.withColumn(f"{period}_number", F.explode(F.sequence(F.lit(0).cast("long"), periods - 1)))
    return grid.withColumn(f"{period}_start", F.col(start) + F.col(f"{period}_number") * F.expr(f"INTERVAL '{hours}' HOUR"))


def readings_in_stays(readings: DataFrame, stays: DataFrame, period: str, hours: int) -> DataFrame:
    """Readings (``hadm_id``, ``charttime``) within each stay of their hospitalization, with ``<period>_number``."""
    within = interval_join(readings, stays, "hadm_id", "charttime", "intime", "outtime", buffer_seconds=0)
    number = F.expr(f"timestampdiff(MICROSECOND, intime, charttime) div {hours * HOUR}")
    return within.where(F.col("charttime") < F.col("outtime")).withColumn(f"{period}_number", number)


def hourly_vitals_grid(icustays: DataFrame, vitals: DataFrame) -> DataFrame:
    """Every hour of every ICU stay with the mean of each vital sign read in it.

    ``vitals`` is the vitals table in local time (:func:`wardline.plans.vitals.vitals_local`).
    Hours without readings stay, with nulls; nothing is carried forward. Where
    stays of a hospitalization overlap, a reading counts in each.
    """
    stays = icustays.select("stay_id", "hadm_id", "intime", "outtime")
    readings = vitals.where(F.col("vital_category").isin(*GRID_CATEGORIES)).select("hadm_id", "charttime", "vital_category", "vital_value")
    means = readings_in_stays(readings, stays, "hour", 1).groupBy("stay_id", "hour_number").agg(
        F.count(F.lit(1)).alias("_readings"),
        *[F.avg(F.when(F.col("vital_category") == c, F.col("vital_value"))).alias(c) for c in GRID_CATEGORIES])
    return period_grid(stays, "hour", 1).join(means, ["stay_id", "hour_number"], "left").select(
        "stay_id", "hour_number", "hadm_id", "hour_start", F.coalesce("_readings", F.lit(0)).alias("n_readings"), *GRID_CATEGORIES)


def hourly_vitals_grid_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return hourly_vitals_grid(s.icustays, vitals_local(s.chartevents, CodeMap(s.code_map)))
