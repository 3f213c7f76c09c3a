"""Position table: every charted patient position, classed as prone or not.

A narrow scan (one item list pushed into the chart-event scan), a recode and
the UTC conversion; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.time import local_to_utc
from wardline.plans.schemas import conform_output, id_text
from wardline.sources.catalog import Sources
from wardline.sources.mappings import CodeMap

PRONE_TEXT = "Prone"


def build_position(chartevents: DataFrame, codes: CodeMap) -> DataFrame:
    """One row per chart row of the position items; repeats and null admissions kept."""
    items = codes.item_ids("assessment", F.col("category") == "position")
    rows = chartevents.where(F.col("itemid").isin(items))
    out = rows.select(
        id_text("hadm_id").alias("hospitalization_id"),
        local_to_utc("charttime").alias("recorded_dttm"),
        F.col("value").alias("position_name"),
        F.when(F.col("value").eqNullSafe(F.lit(PRONE_TEXT)), F.lit("prone"))
         .otherwise(F.lit("not_prone")).alias("position_category"),
    )
    return conform_output(out, "position")


def build_position_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return build_position(s.chartevents, CodeMap(s.code_map))
