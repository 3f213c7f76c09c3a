"""Courses and episodes: runs of touching or equal rows along a hospitalization's time line.

A run may last weeks and a hospitalization may hold a large share of all
rows, so nothing here sorts a hospitalization in one task. Rows that open a
run are found by looking back across day edges; a running count of them
numbers the runs, and each run is then an ordinary aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.joins import overlap_join, with_unmatched
from wardline.operators.temporal import day_bucket, next_in_order, previous_in_order, running, shift_seconds
from wardline.plans.medications import MED_EXCLUDED_DECISIONS, medication_rows
from wardline.plans.respiratory import respiratory_support_local
from wardline.plans.schemas import id_text
from wardline.session import shared
from wardline.sources.catalog import Sources
from wardline.sources.events import ItemDictionary
from wardline.sources.mappings import CodeMap, not_in_or_null

INVASIVE = "IMV"
# What one unit of a vasopressor's rate counts as norepinephrine in mcg/kg/min.
NOREPINEPHRINE_FACTORS = {
    ("norepinephrine", "mcg/kg/min"): 1.0, ("epinephrine", "mcg/kg/min"): 1.0, ("phenylephrine", "mcg/kg/min"): 0.1,
    ("dopamine", "mcg/kg/min"): 0.01, ("vasopressin", "units/min"): 2.5,
}
VENTILATION_LABEL = "Invasive Ventilation"


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours of wall-clock time from ``start`` to ``end``."""
    start, end = (F.col(t) if isinstance(t, str) else t for t in (start, end))
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3.6e9)


def merge_intervals(intervals: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int = 0) -> DataFrame:
    """Number the groups of intervals that overlap, touch or lie at most ``gap_seconds`` apart.

    Adds ``course_number`` (from 1 in time order per ``keys``) and
    ``previous_end``: on the interval that opens a course the end of the course
    before it, elsewhere null. Intervals inside or across others join them even
    when many days and other intervals lie between.
    """
    order, day = [start, end], day_bucket(start)
    reached = running(intervals, keys, order, day, F.col(end), "_reached", how="max", before=True)
    opens = F.col("_reached").isNull() | (F.col(start) > shift_seconds("_reached", gap_seconds))
    reached = reached.withColumn("previous_end", F.when(opens, F.col("_reached"))).withColumn("_opens", opens.cast("long"))
    # Among equal intervals the one that opens the course has to be counted first.
    return running(reached, keys, [*order, F.col("_opens").desc()], day, F.col("_opens"), "course_number").drop("_reached", "_opens")


def named_infusions(inputevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Infusions of mapped medications with their ``med_category``; items without one are left out."""
    names = codes.latest_items("meds", not_in_or_null(F.col("decision"), MED_EXCLUDED_DECISIONS)).select(
        F.col("itemid").alias("_item"), F.col("category").alias("med_category")).where(F.col("med_category").isNotNull())
    return medication_rows(inputevents, codes).join(names, F.col("itemid") == F.col("_item")).drop("_item")


def medication_courses(inputevents: DataFrame, codes: CodeMap, gap_seconds: int = 0) -> DataFrame:
    """Continuous courses of each infused medication per hospitalization.

    Infusions of one medication belong to one course if they overlap, touch or lie
    at most ``gap_seconds`` apart, directly or through others. Items without a
    medication category are left out; an infusion that ends before it starts
    ends at its start; repeated rows change nothing.
    """
    rows = named_infusions(inputevents, codes)
    # Infusions that share their times move as one row; only their orders are counted apart.
    spans = (rows.select("hadm_id", "med_category", "starttime", F.greatest("starttime", "endtime").alias("endtime"), "orderid")
             .distinct())
    keys = ["hadm_id", "med_category"]
    courses = merge_intervals(spans, keys, "starttime", "endtime", gap_seconds).groupBy(*keys, "course_number").agg(
        F.min("starttime").alias("start_time"), F.max("endtime").alias("end_time"),
        F.count_distinct("orderid").alias("n_orders"), F.max("previous_end").alias("_previous_end"))
    return courses.select(*keys, "course_number", "start_time", "end_time", hours_between("start_time", "end_time").alias("hours"),
                          "n_orders", hours_between("_previous_end", "start_time").alias("pause_hours"))


def vasopressor_equivalents(inputevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Total vasopressor dose over time per hospitalization, as norepinephrine equivalents.

    Every start and end of an infusion cuts time; one row per period in which at
    least one infusion runs. Doses are added and taken away along the time line
    in exact decimals, so nothing is left over when the last infusion stops.
    """
    factor = F.lit(None).cast("double")
    for (medication, unit), value in NOREPINEPHRINE_FACTORS.items():
        factor = F.when((F.col("med_category") == medication) & (F.col("rateuom") == unit), F.lit(value)).otherwise(factor)
    rows = named_infusions(inputevents, codes).select(
        "hadm_id", "orderid", "med_category", "starttime", "endtime", (F.col("rate") * factor).cast("decimal(38,18)").alias("_dose")).distinct()
    rows = rows.where((F.col("_dose") > 0) & (F.col("endtime") > F.col("starttime")))
    one = F.lit(1).cast("long")
    changes = rows.select("hadm_id", F.inline(F.array(
        F.struct(F.col("starttime").alias("period_start"), F.col("_dose").alias("_dose"), one.alias("_n")),
        F.struct(F.col("endtime").alias("period_start"), (-F.col("_dose")).alias("_dose"), (-one).alias("_n")))))
    changes = changes.groupBy("hadm_id", "period_start").agg(F.sum("_dose").cast("decimal(38,18)").alias("_dose"), F.sum("_n").alias("_n"))
    keys, order, day = ["hadm_id"], ["period_start"], day_bucket("period_start")
    changes = running(changes, keys, order, day, F.col("_dose"), "_total")
    changes = running(changes, keys, order, day, F.col("_n"), "n_infusions")
    periods = next_in_order(changes, keys, order, day, ["period_start"]).where(F.col("n_infusions") > 0)
    return periods.select("hadm_id", "period_start", F.col("next_period_start").alias("period_end"),
                          F.col("_total").cast("double").alias("dose"), "n_infusions")


def ventilation_episodes(support: DataFrame) -> DataFrame:
    """Episodes of invasive ventilation from the respiratory-support table in local time
    (:func:`wardline.plans.respiratory.respiratory_support_local`).

    An episode is a run of consecutive rows on an invasive device. Rows without a
    device neither interrupt nor extend it; any other device, also an unmapped
    one, ends it and is reported as what followed (null if unmapped or none).
    """
    return _ventilation_episodes(support).withColumnRenamed("hadm_id", "hospitalization_id").withColumn(
        "hospitalization_id", id_text("hospitalization_id"))


def _ventilation_episodes(support: DataFrame) -> DataFrame:
    rows = support.where(F.col("device_name").isNotNull()).select("hadm_id", "time", "device_category")
    rows = rows.withColumn("_invasive", F.col("device_category").eqNullSafe(F.lit(INVASIVE)))
    day = day_bucket("time")
    rows = previous_in_order(rows, ["hadm_id"], ["time"], day, ["_invasive"])
    opens = F.col("_invasive") & ~F.coalesce("prev__invasive", F.lit(False))
    # What stands between two openings is one episode and the support that follows it.
    rows = running(rows, ["hadm_id"], ["time"], day, opens.cast("long"), "episode_number").where(F.col("episode_number") > 0)
    during, after = F.when(F.col("_invasive"), F.col("time")), F.when(~F.col("_invasive"), F.col("time"))
    return rows.groupBy("hadm_id", "episode_number").agg(
        F.min(during).alias("start_time"), F.max(during).alias("end_time"), F.count(during).alias("n_rows"),
        F.min_by("device_category", after).alias("next_device_category")).select(
        "hadm_id", "episode_number", "start_time", "end_time",
        hours_between("start_time", "end_time").alias("hours"), "n_rows", "next_device_category")


def reconcile_ventilation(procedureevents: DataFrame, support: DataFrame, d_items: DataFrame,
                          buffer_seconds: int = 3600) -> DataFrame:
    """Ventilation procedures against the episodes charted at the bedside, as intervals of one hospitalization.

    ``side`` is ``both`` for a pair that overlaps or lies within the buffer,
    ``left_only`` for a procedure and ``right_only`` for an episode that has no
    partner. ``overlap_hours`` is what both have in common, without the buffer.
    """
    items = ItemDictionary(d_items).ids_where(F.col("label") == F.lit(VENTILATION_LABEL))
    procedures = procedureevents.where(F.col("itemid").isin(items)).select("hadm_id", "orderid", "starttime", "endtime")
    episodes = shared(_ventilation_episodes(support).select(
        "hadm_id", "episode_number", F.col("start_time").alias("episode_start"), F.col("end_time").alias("episode_end")))
    pairs = shared(overlap_join(procedures, episodes, "hadm_id", ("starttime", "endtime"), ("episode_start", "episode_end"),
                                buffer_seconds))
    common = F.greatest(F.lit(0.0), hours_between(F.greatest("starttime", "episode_start"), F.least("endtime", "episode_end")))
    pairs = pairs.withColumn("side", F.lit("both")).withColumn("overlap_hours", common)
    every = with_unmatched(pairs, procedures.withColumn("side", F.lit("left_only")), ["orderid"])
    every = with_unmatched(every, episodes.withColumn("side", F.lit("right_only")), ["hadm_id", "episode_number"])
    return every.select("hadm_id", "side", "orderid", "starttime", "endtime", "episode_number", "episode_start", "episode_end",
                        "overlap_hours")


# -- jobs -----------------------------------------------------------------------------------

def medication_courses_job(spark: SparkSession, root: str, gap_seconds: int = 0) -> DataFrame:
    s = Sources(spark, root)
    return medication_courses(s.inputevents, CodeMap(s.code_map), gap_seconds)


def vasopressor_equivalents_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return vasopressor_equivalents(s.inputevents, CodeMap(s.code_map))


def ventilation_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return ventilation_episodes(respiratory_support_local(s.chartevents, s.procedureevents, CodeMap(s.code_map)))


def reconcile_ventilation_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    support = respiratory_support_local(s.chartevents, s.procedureevents, CodeMap(s.code_map))
    return reconcile_ventilation(s.procedureevents, support, s.d_items)
