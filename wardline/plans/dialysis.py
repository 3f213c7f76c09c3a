"""Dialysis procedures with what was charted during them, and the therapy table of continuous dialysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.time import local_to_utc
from wardline.operators.joins import interval_join
from wardline.operators.reshape import pivot_strict
from wardline.plans.profiling import crrt_events
from wardline.plans.schemas import conform_output, id_text
from wardline.session import own_shared, scratch_path, shared
from wardline.sources.catalog import Sources
from wardline.sources.events import ItemDictionary
from wardline.sources.mappings import CodeMap
from wardline.sources.staging import write_table

HEMODIALYSIS, CONTINUOUS = "Hemodialysis", "Dialysis - CRRT"
FLUID_REMOVED, DIALYSATE_RATE = "Ultrafiltrate Output", "Dialysate Rate"
BUFFER_SECONDS = 3600
# Variables of continuous dialysis: the mode is text, the others are numbers.
CRRT_MODE = "crrt_mode_name"
CRRT_NUMBERS = ("blood_flow_rate", "pre_filter_replacement_fluid_rate", "post_filter_replacement_fluid_rate",
                "dialysate_flow_rate", "ultrafiltration_out")


def _labelled(events: DataFrame, d_items: DataFrame, *labels: str) -> DataFrame:
    """Events of the items with these labels, and their label."""
    names = ItemDictionary(d_items)
    found = events.where(F.col("itemid").isin(names.ids_where(F.col("label").isin(*labels))))
    items = d_items.where(F.col("label").isin(*labels)).select(F.col("itemid").alias("_item"), F.col("label").alias("_label")).distinct()
    return found.join(items, found["itemid"] == F.col("_item")).drop("_item")


def hemodialysis_rates(procedureevents: DataFrame, chartevents: DataFrame, d_items: DataFrame,
                       buffer_seconds: int = BUFFER_SECONDS) -> DataFrame:
    """Fluid output charted during each hemodialysis (or within the buffer), as a rate per hour of the procedure."""
    hours = F.when(F.col("valueuom") == "min", F.round(F.col("value") / 60, 2)).otherwise(F.col("value"))
    procedures = _labelled(procedureevents, d_items, HEMODIALYSIS).select(
        "orderid", "hadm_id", "starttime", "endtime", hours.alias("duration_hours"))
    readings = _labelled(chartevents, d_items, FLUID_REMOVED).where(F.col("hadm_id").isNotNull()).select("hadm_id", "charttime", "valuenum")
    pairs = interval_join(readings, procedures, "hadm_id", "charttime", "starttime", "endtime", buffer_seconds)
    rate = F.round(F.try_divide(F.col("valuenum"), F.col("duration_hours")), 2)
    return pairs.select("orderid", "hadm_id", "starttime", "endtime", "duration_hours", "charttime", "valuenum", rate.alias("rate_per_hour"))


def dialysis_session_summary(procedureevents: DataFrame, chartevents: DataFrame, d_items: DataFrame,
                             buffer_seconds: int = BUFFER_SECONDS) -> DataFrame:
    """One row per dialysis procedure: readings, fluid removed and different dialysate rates; 0 or null without readings."""
    procedures = _labelled(procedureevents, d_items, HEMODIALYSIS, CONTINUOUS).select(
        "orderid", "hadm_id", F.col("_label").alias("procedure_label"), "starttime", "endtime")
    readings = (_labelled(chartevents.where(F.col("valuenum").isNotNull() & F.col("hadm_id").isNotNull()).distinct(), d_items,
                          FLUID_REMOVED, DIALYSATE_RATE).select("hadm_id", "charttime", "valuenum", "_label"))
    during = (interval_join(readings, procedures.select("orderid", "hadm_id", "starttime", "endtime"), "hadm_id", "charttime",
                            "starttime", "endtime", buffer_seconds)
              .groupBy("orderid").agg(
                  F.count(F.lit(1)).alias("_n"),
                  F.sum(F.when(F.col("_label") == FLUID_REMOVED, F.col("valuenum"))).alias("ultrafiltrate_total"),
                  F.count_distinct(F.when(F.col("_label") == DIALYSATE_RATE, F.col("valuenum"))).alias("_rates")))
    return procedures.join(during, "orderid", "left").select(
        "orderid", "hadm_id", "procedure_label", "starttime", "endtime", F.coalesce("_n", F.lit(0)).alias("n_readings"),
        "ultrafiltrate_total", F.coalesce("_rates", F.lit(0)).alias("n_dialysate_rates"))


def crrt_readings(chartevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Chart rows of continuous dialysis that hold a value, each marked ``irreconcilable`` if its
    hospitalization, time and variable carry different values.

    Rows are dealt by hospitalization and time once; the comparison and the
    table built from it both use that layout.
    """
    rows = crrt_events(chartevents, codes).where(F.col("hadm_id").isNotNull())
    is_mode = F.col("crrt_variable") == CRRT_MODE
    rows = rows.where(F.when(is_mode, F.col("value").isNotNull()).otherwise(
        F.col("crrt_variable").isin(*CRRT_NUMBERS) & F.col("valuenum").isNotNull()))
    text, number = F.when(is_mode, F.col("value")), F.when(~is_mode, F.col("valuenum"))
    cell = Window.partitionBy("hadm_id", "charttime", "crrt_variable")
    differ = (F.min(text).over(cell) < F.max(text).over(cell)) | (F.min(number).over(cell) < F.max(number).over(cell))
    return rows.repartition("hadm_id", "charttime").withColumn("irreconcilable", F.coalesce(differ, F.lit(False)))


def crrt_therapy(readings: DataFrame) -> DataFrame:
    """Standard wide table of continuous dialysis from :func:`crrt_readings`: one row per hospitalization
    and time; cells with different values are null, and a time with nothing else has no row."""
    cells = (readings.where(~F.col("irreconcilable")).withColumn("_cell", F.struct("value", "valuenum"))
             .dropDuplicates(["hadm_id", "charttime", "crrt_variable"]))
    wide = pivot_strict(cells, ["hadm_id", "charttime"], "crrt_variable", "_cell", [CRRT_MODE, *CRRT_NUMBERS])
    return conform_output(wide.select(id_text("hadm_id").alias("hospitalization_id"), local_to_utc("charttime").alias("recorded_dttm"),
                                      F.col(f"{CRRT_MODE}.value").alias(CRRT_MODE),
                                      *[F.col(f"{v}.valuenum").alias(v) for v in CRRT_NUMBERS]), "crrt_therapy")


def crrt_quarantine(readings: DataFrame) -> DataFrame:
    """The chart rows behind the cells that the therapy table leaves null, to be settled by hand."""
    return readings.where("irreconcilable").drop("irreconcilable")


def write_crrt_therapy(chartevents: DataFrame, codes: CodeMap, folder: str) -> DataFrame:
    """Write ``crrt_therapy.parquet`` and ``crrt_quarantine.parquet`` under ``folder`` from one pass
    over the chart rows; returns the therapy table as written."""
    with own_shared():
        readings = shared(crrt_readings(chartevents, codes))
        write_table(crrt_therapy(readings), f"{folder}/crrt_therapy.parquet")
        write_table(crrt_quarantine(readings), f"{folder}/crrt_quarantine.parquet")
    return chartevents.sparkSession.read.parquet(f"{folder}/crrt_therapy.parquet")


def build_crrt_therapy_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the therapy table and its quarantine in a fresh folder under the shared checkpoint root."""
    s = Sources(spark, root)
    return write_crrt_therapy(s.chartevents, CodeMap(s.code_map), scratch_path(spark, "crrt-therapy"))


def hemodialysis_rates_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return hemodialysis_rates(s.procedureevents, s.chartevents, s.d_items)


def dialysis_session_summary_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return dialysis_session_summary(s.procedureevents, s.chartevents, s.d_items)
