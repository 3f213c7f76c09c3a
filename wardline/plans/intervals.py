"""Procedure intervals against related chart events.

A chart event matches a procedure interval of the same admission when it
falls between the start minus a buffer and the end plus the buffer. The
pairing runs as a day-bucketed equi-join (see :mod:`wardline.operators.joins`),
so a long admission with many intervals and events is spread over many
tasks and no per-admission cross product is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.joins import interval_join, intervals_with_match, merge_with_provenance
from wardline.session import shared
from wardline.sources.catalog import Sources
from wardline.sources.events import ItemDictionary
from wardline.sources.mappings import CodeMap

DEFAULT_BUFFER_SECONDS = 3600
DEFAULT_PROCEDURE_LABEL = "Invasive Ventilation"
DEFAULT_CHART_VARIABLE = "mode_name"


def default_items(d_items: DataFrame, codes: CodeMap) -> tuple[list[int], list[int]]:
    """Invasive-ventilation procedure items and ventilator-mode chart items."""
    proc = ItemDictionary(d_items).ids_where(F.col("label") == F.lit(DEFAULT_PROCEDURE_LABEL))
    chart = codes.item_ids("resp", F.col("category") == F.lit(DEFAULT_CHART_VARIABLE))
    return proc, chart


def _procedures(procedureevents: DataFrame, proc_items: list[int]) -> DataFrame:
    return procedureevents.where(F.col("itemid").isin(proc_items))


def _chart(chartevents: DataFrame, chart_items: list[int]) -> DataFrame:
    return chartevents.where(F.col("itemid").isin(chart_items))


def match_procedures_to_chart_events(procedureevents: DataFrame, chartevents: DataFrame, proc_items: list[int],
                                     chart_items: list[int], buffer_seconds: int = DEFAULT_BUFFER_SECONDS) -> DataFrame:
    """One row per (procedure row, chart row) pair that matches."""
    procs = _procedures(procedureevents, proc_items).select(
        "hadm_id", "orderid", F.col("itemid").alias("proc_itemid"), "starttime", "endtime")
    chart = _chart(chartevents, chart_items).select(
        "hadm_id", F.col("itemid").alias("chart_itemid"), "charttime", "value", "valuenum")
    pairs = interval_join(chart, procs, "hadm_id", "charttime", "starttime", "endtime", buffer_seconds)
    return pairs.select("hadm_id", "orderid", "proc_itemid", "starttime", "endtime", "chart_itemid",
                        "charttime", "value", "valuenum")


def procedures_without_observation(procedureevents: DataFrame, chartevents: DataFrame, proc_items: list[int],
                                   chart_items: list[int], buffer_seconds: int = DEFAULT_BUFFER_SECONDS) -> DataFrame:
    """Procedure rows with no related chart event inside their buffered span."""
    procs = _procedures(procedureevents, proc_items).select("orderid", "hadm_id", "itemid", "starttime", "endtime")
    matched = intervals_with_match(procs, _chart(chartevents, chart_items), "hadm_id", "charttime",
                                   "starttime", "endtime", "orderid", buffer_seconds)
    return procs.join(matched, "orderid", "left_anti")


def observations_without_procedure(procedureevents: DataFrame, chartevents: DataFrame, proc_items: list[int],
                                   chart_items: list[int], buffer_seconds: int = DEFAULT_BUFFER_SECONDS) -> DataFrame:
    """Chart rows of the related items inside no procedure interval (repeats kept)."""
    procs = _procedures(procedureevents, proc_items).select(
        F.col("hadm_id"), F.col("starttime").alias("_start"), F.col("endtime").alias("_end"))
    chart = _chart(chartevents, chart_items)
    return interval_join(chart, procs, "hadm_id", "charttime", "_start", "_end", buffer_seconds,
                         how="left_anti").select(*chartevents.columns)


def interval_coverage(procedureevents: DataFrame, chartevents: DataFrame, proc_items: list[int],
                      chart_items: list[int], buffer_seconds: int = DEFAULT_BUFFER_SECONDS) -> DataFrame:
    """Shares of intervals with a chart event and of chart events with an
    interval, and the number of chart events inside two or more intervals.

    Chart rows with the same admission and time match the same intervals, so
    match counts are computed once per (admission, time) and weighted by the
    number of rows there.
    """
    procs = shared(_procedures(procedureevents, proc_items).select("orderid", "hadm_id", "starttime", "endtime"))
    points = shared(_chart(chartevents, chart_items).groupBy("hadm_id", "charttime")
                    .agg(F.count(F.lit(1)).alias("_rows")))
    matched_pts = interval_join(points.where(F.col("hadm_id").isNotNull()), procs.select(
        "hadm_id", F.col("starttime").alias("_start"), F.col("endtime").alias("_end")),
        "hadm_id", "charttime", "_start", "_end", buffer_seconds)
    per_point = matched_pts.groupBy("hadm_id", "charttime").agg(
        F.first("_rows").alias("_rows"), F.count(F.lit(1)).alias("_k"))
    point_stats = per_point.agg(F.sum("_rows").alias("points_matched"),
                                F.sum(F.when(F.col("_k") >= 2, F.col("_rows"))).alias("points_multi"))
    total_points = points.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("points"))
    matched_ids = intervals_with_match(procs, points, "hadm_id", "charttime", "starttime", "endtime", "orderid",
                                       buffer_seconds)
    flagged = procs.join(matched_ids.withColumn("_m", F.lit(1)), "orderid", "left")
    interval_stats = flagged.agg(F.count(F.lit(1)).alias("intervals"),
                                 F.count("_m").alias("intervals_matched"))
    # Three one-row aggregates combined by a union and a global aggregate.
    fields = ["intervals", "intervals_matched", "points", "points_matched", "points_multi"]

    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(f) if f in df.columns else F.lit(None)).cast("long").alias(f) for f in fields])

    row = (widen(interval_stats).unionByName(widen(total_points)).unionByName(widen(point_stats))
           .agg(*[F.max(f).alias(f) for f in fields]))

    def share(n: str, d: str):
        return F.try_divide(F.col(n).cast("double"), F.col(d).cast("double"))

    return row.select(F.col("intervals").cast("long"), F.col("intervals_matched").cast("long"),
                      share("intervals_matched", "intervals").alias("interval_share"),
                      F.col("points").cast("long"),
                      F.coalesce(F.col("points_matched"), F.lit(0)).cast("long").alias("points_matched"),
                      F.try_divide(F.coalesce(F.col("points_matched"), F.lit(0)).cast("double"),
                                   F.col("points").cast("double")).alias("point_share"),
                      F.coalesce(F.col("points_multi"), F.lit(0)).cast("long").alias("points_multi"))


def procedure_chart_provenance(procedureevents: DataFrame, chartevents: DataFrame, proc_items: list[int],
                               chart_items: list[int]) -> DataFrame:
    """Per admission the counts of related procedures and chart rows and which exist."""
    p = (_procedures(procedureevents, proc_items).where(F.col("hadm_id").isNotNull())
         .groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n_procedures")))
    c = (_chart(chartevents, chart_items).where(F.col("hadm_id").isNotNull())
         .groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n_chart_rows")))
    m = merge_with_provenance(p, c, ["hadm_id"])
    return m.select("hadm_id", F.coalesce(F.col("n_procedures"), F.lit(0)).cast("long").alias("n_procedures"),
                    F.coalesce(F.col("n_chart_rows"), F.lit(0)).cast("long").alias("n_chart_rows"), "side")


# -- jobs -------------------------------------------------------------------------------------

def _inputs(spark: SparkSession, root: str):
    s = Sources(spark, root)
    proc, chart = default_items(s.d_items, CodeMap(s.code_map))
    return s.procedureevents, s.chartevents, proc, chart


def match_procedures_to_chart_events_job(spark: SparkSession, root: str) -> DataFrame:
    return match_procedures_to_chart_events(*_inputs(spark, root))


def procedures_without_observation_job(spark: SparkSession, root: str) -> DataFrame:
    return procedures_without_observation(*_inputs(spark, root))


def observations_without_procedure_job(spark: SparkSession, root: str) -> DataFrame:
    return observations_without_procedure(*_inputs(spark, root))


def interval_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return interval_coverage(*_inputs(spark, root))


def procedure_chart_provenance_job(spark: SparkSession, root: str) -> DataFrame:
    return procedure_chart_provenance(*_inputs(spark, root))
