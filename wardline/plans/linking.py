"""Which hospitalization belongs to what: admissions that continue one another, and events that lost theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.joins import interval_join
from wardline.operators.temporal import day_bucket, next_in_order
from wardline.plans.episodes import hours_between, merge_intervals
from wardline.plans.schemas import id_text
from wardline.sources.catalog import Sources

GAP_SECONDS = 6 * 3600


def joined_hospitalizations(admissions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Admissions of a patient that overlap, touch or lie at most ``gap_seconds`` apart as one joined hospitalization.

    One row per admission. The joined id is that of the group's first admission;
    an admission that ends before it starts ends at its start.
    """
    stays = admissions.select("subject_id", "hadm_id", "admittime", F.greatest("admittime", "dischtime").alias("_end"))
    stays = merge_intervals(stays, ["subject_id"], "admittime", "_end", gap_seconds)
    groups = stays.groupBy("subject_id", "course_number").agg(
        F.min_by("hadm_id", F.struct("admittime", "hadm_id")).alias("_first"), F.count(F.lit(1)).alias("n_joined"),
        F.min("admittime").alias("joined_start"), F.max("_end").alias("joined_end"))
    groups = next_in_order(groups, ["subject_id"], ["joined_start"], day_bucket("joined_start"), ["joined_start"])
    return stays.join(groups, ["subject_id", "course_number"]).select(
        id_text("subject_id").alias("patient_id"), id_text("hadm_id").alias("hospitalization_id"),
        id_text("_first").alias("hospitalization_joined_id"), "n_joined", "joined_start", "joined_end",
        (hours_between("joined_end", "next_joined_start") / 24).alias("days_to_next"))


def relink_unlinked_events(labevents: DataFrame, chartevents: DataFrame, icustays: DataFrame, admissions: DataFrame) -> DataFrame:
    """The hospitalization of lab and bedside rows that lack one.

    Bedside rows take that of their ICU stay; all others that of the patient's
    admission around their time (the latest, if several fit). ``method`` says
    which. Rows without a match stay, with nulls; repeated rows are kept.
    """
    columns = ["subject_id", "itemid", "charttime", "value", "valuenum"]
    no_id = F.lit(None).cast("long")
    labs = labevents.where(F.col("hadm_id").isNull()).select(
        F.lit("labevents").alias("source_table"), "labevent_id", *columns, no_id.alias("_by_stay"))
    stays = icustays.select("stay_id", F.col("hadm_id").alias("_by_stay"))
    chart = chartevents.where(F.col("hadm_id").isNull()).select("stay_id", *columns).join(stays, "stay_id", "left").select(
        F.lit("chartevents").alias("source_table"), no_id.alias("labevent_id"), *columns, "_by_stay")
    rows = labs.unionByName(chart)
    # A match depends on patient and time alone, so each pair is looked up once however many rows share it.
    points = rows.where(F.col("_by_stay").isNull()).select("subject_id", "charttime").distinct()
    around = interval_join(points, admissions.select("subject_id", F.col("hadm_id").alias("_hadm"), "admittime", "dischtime"),
                           "subject_id", "charttime", "admittime", "dischtime", buffer_seconds=0)
    by_time = around.groupBy("subject_id", "charttime").agg(
        F.max_by("_hadm", F.struct("admittime", -F.col("_hadm"))).alias("_by_time"))
    method = F.when(F.col("_by_stay").isNotNull(), "stay").when(F.col("_by_time").isNotNull(), "time")
    return rows.join(by_time, ["subject_id", "charttime"], "left").select(
        "source_table", "labevent_id", *columns, F.coalesce("_by_stay", "_by_time").alias("hadm_id"), method.alias("method"))


def joined_hospitalizations_job(spark: SparkSession, root: str) -> DataFrame:
    return joined_hospitalizations(Sources(spark, root).admissions)


def relink_unlinked_events_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return relink_unlinked_events(s.labevents, s.chartevents, s.icustays, s.admissions)
