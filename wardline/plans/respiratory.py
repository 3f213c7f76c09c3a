"""Wide respiratory-support table and the analyses built on it.

Device, mode and ventilator settings are charted as separate items; the
table has one row per hospitalization and local time. The long events are
pivoted in a single aggregation per (hadm_id, time) that also resolves
conflicts: among several devices the best-ranked category wins, and a
variable fed by several items takes the item listed first in the sheet.
Tracheostomy is sticky from its first occurrence; it is computed as a
per-admission onset joined back, so no admission is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import normalize_fraction
from wardline.functions.text import strip_space
from wardline.functions.time import local_to_utc
from wardline.operators.dedup import rank_by_list
from wardline.operators.profile import histogram
from wardline.operators.temporal import sticky_flag
from wardline.plans.schemas import conform_output, id_text
from wardline.session import shared
from wardline.sources.catalog import Sources
from wardline.sources.events import routed_event_rows
from wardline.sources.mappings import CodeMap

TEXT_VARIABLES = ("device_name", "vent_brand_name", "mode_name")
NUMERIC_VARIABLES = (
    "fio2_set", "lpm_set", "tidal_volume_set", "resp_rate_set", "pressure_control_set",
    "pressure_support_set", "flow_rate_set", "peak_inspiratory_pressure_set", "inspiratory_time_set",
    "peep_set", "tidal_volume_obs", "resp_rate_obs", "plateau_pressure_obs",
    "peak_inspiratory_pressure_obs", "peep_obs", "minute_vent_obs", "mean_airway_pressure_obs",
)
TRACHEOSTOMY = "tracheostomy"
# Device categories from the most to the least invasive; unmapped devices rank last.
DEVICE_RANKING = ("IMV", "NIPPV", "CPAP", "High Flow NC", "Face Mask", "Trach Collar",
                  "Nasal Cannula", "Room Air", "Other")
# Device names that mean the patient has a tracheostomy.
TRACHEOSTOMY_DEVICES = ("Tracheostomy tube", "Trach mask")
NONE_TEXT = "None"
FIO2 = "fio2_set"
DEVICE = "device_name"
MODE = "mode_name"


def respiratory_items(codes: CodeMap) -> tuple[list[int], DataFrame]:
    wanted = list(TEXT_VARIABLES) + list(NUMERIC_VARIABLES) + [TRACHEOSTOMY]
    cond = F.col("category").isin(*wanted)
    items = codes.latest_items("resp", cond).select(
        F.col("itemid").alias("_item"), F.col("category").alias("variable"),
        F.col("sheet_row").alias("_sheet_row"))
    return codes.item_ids("resp", cond), items


def respiratory_events(chartevents: DataFrame, procedureevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Kept respiratory values in long form: hadm_id, time, variable,
    _sheet_row, text, num, _rank (device priority).

    The sheet alone decides which items count: both event tables are filtered
    by its ids, so an item that the item dictionary lacks is not lost.
    """
    ids, items = respiratory_items(codes)
    ev = (routed_event_rows("chartevents", chartevents, ids)
          .unionByName(routed_event_rows("procedureevents", procedureevents, ids)).where(F.col("hadm_id").isNotNull()))
    ev = ev.join(items, ev["itemid"] == F.col("_item"), "inner")
    is_text = F.col("variable").isin(*TEXT_VARIABLES)
    # 'None' is a placeholder of the device item only; elsewhere it is unexpected.
    bad_none = F.when((F.col("value") == F.lit(NONE_TEXT)) & (F.col("variable") != F.lit(DEVICE)),
                      F.raise_error(F.concat(F.lit("text 'None' outside the device item: "),
                                             F.col("itemid").cast("string"))))
    ev = ev.where(bad_none.isNull())
    num = F.when(F.col("variable") == F.lit(FIO2), normalize_fraction(F.col("valuenum"))) \
        .otherwise(F.col("valuenum"))
    ev = ev.select("hadm_id", "time", "variable", "_sheet_row",
                   F.when(is_text, F.col("value")).alias("text"),
                   F.when(~is_text, num).alias("num"))
    ev = ev.where(~((F.col("variable") == F.lit(DEVICE)) & F.col("text").eqNullSafe(F.lit(NONE_TEXT))))
    ev = ev.where(F.when(F.col("variable").isin(*TEXT_VARIABLES), F.col("text").isNotNull())
                  .otherwise(F.col("num").isNotNull()))
    ev = codes.lookup(ev, strip_space(F.col("text")), "device", {"_dev_cat": "category"})
    rank = F.when(F.col("variable") == F.lit(DEVICE), rank_by_list(F.col("_dev_cat"), DEVICE_RANKING)) \
        .otherwise(F.lit(0))
    return ev.withColumn("_rank", rank).drop("_dev_cat")


def pivot_respiratory(events: DataFrame) -> DataFrame:
    """One row per (hadm_id, time): each variable's winning value.

    Devices rank by category; a variable fed by several items takes the item
    listed first in the sheet; remaining ties take the smallest value, so the
    result does not depend on row order.
    """
    var = F.col("variable")
    aggs = []
    for v in TEXT_VARIABLES:
        mine = var == F.lit(v)
        aggs.append(F.min_by(F.when(mine, F.col("text")),
                             F.when(mine, F.struct(F.col("_rank"), F.col("_sheet_row"), F.col("text")))).alias(v))
    for v in NUMERIC_VARIABLES:
        mine = var == F.lit(v)
        aggs.append(F.min_by(F.when(mine, F.col("num")),
                             F.when(mine, F.struct(F.col("_sheet_row"), F.col("num")))).alias(v))
    aggs.append(F.max((var == F.lit(TRACHEOSTOMY)).cast("int")).alias("_trach_value"))
    return events.groupBy("hadm_id", "time").agg(*aggs)


def respiratory_settings(chartevents: DataFrame, procedureevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Devices, modes and settings with their categories, one row per hadm_id and local ``time``."""
    wide = pivot_respiratory(respiratory_events(chartevents, procedureevents, codes))
    wide = codes.lookup(wide, strip_space(F.col(DEVICE)), "device", {"device_category": "category"})
    return codes.lookup(wide, MODE, "mode", {"mode_category": "category"})


def respiratory_support_local(chartevents: DataFrame, procedureevents: DataFrame, codes: CodeMap) -> DataFrame:
    """The wide table keyed by hadm_id and local ``time`` (before UTC conversion)."""
    wide = respiratory_settings(chartevents, procedureevents, codes)
    marks = (strip_space(F.col(DEVICE)).isin(*TRACHEOSTOMY_DEVICES) | (F.col("_trach_value") == 1))
    wide = sticky_flag(wide.withColumn("_marks", F.coalesce(marks, F.lit(False))),
                       ["hadm_id"], "time", F.col("_marks"), TRACHEOSTOMY)
    return wide.drop("_marks", "_trach_value")


def finish_respiratory(local: DataFrame) -> DataFrame:
    out = local.select(id_text("hadm_id").alias("hospitalization_id"),
                       local_to_utc("time").alias("recorded_dttm"), "*")
    return conform_output(out, "respiratory_support")


def build_respiratory_support(chartevents: DataFrame, procedureevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Standard wide respiratory-support table."""
    return finish_respiratory(respiratory_support_local(chartevents, procedureevents, codes))


def tracheostomy_onset(local: DataFrame) -> DataFrame:
    """First tracheostomy time per hospitalization (UTC) and its row count."""
    t = local.where(F.col(TRACHEOSTOMY))
    first = F.min_by(local_to_utc("time"), F.col("time"))
    return t.groupBy("hadm_id").agg(first.alias("onset_dttm"), F.count(F.lit(1)).alias("rows_after")) \
        .select(id_text("hadm_id").alias("hospitalization_id"), "onset_dttm",
                F.col("rows_after").cast("long"))


def empty_respiratory_rows(table: DataFrame) -> DataFrame:
    """Rows with none of the numeric settings or observations, and their share."""
    empty = F.lit(True)
    for c in NUMERIC_VARIABLES:
        empty = empty & F.col(c).isNull()
    return table.agg(F.count_if(empty).cast("long").alias("empty_rows"),
                     F.count(F.lit(1)).cast("long").alias("total_rows")) \
        .select("empty_rows", "total_rows",
                F.try_divide(F.col("empty_rows").cast("double"), F.col("total_rows").cast("double"))
                .alias("empty_share"))


def respiratory_histogram(table: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of every numeric column per (device_category, mode_category).

    The values are unpivoted to (variable, device, mode, v); the per-group
    ranges are one row per (variable, device, mode), bounded by the variable
    count and the two category vocabularies.
    """
    long = shared(table.unpivot(["device_category", "mode_category"], list(NUMERIC_VARIABLES), "variable", "v")
                  .where(F.col("v").isNotNull()))
    return histogram(long, ["variable", "device_category", "mode_category"], "v", bins)


def device_conflicts(chartevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Charting times whose best-ranked device rows name two or more devices."""
    ids = codes.item_ids("resp", F.col("category") == F.lit(DEVICE))
    rows = chartevents.where(F.col("itemid").isin(ids) & F.col("hadm_id").isNotNull()
                             & F.col("value").isNotNull() & (F.col("value") != F.lit(NONE_TEXT)))
    rows = rows.select("hadm_id", "charttime", strip_space(F.col("value")).alias("name"))
    rows = codes.lookup(rows, "name", "device", {"category": "category"})
    rows = rows.withColumn("_rank", rank_by_list(F.col("category"), DEVICE_RANKING))
    named = rows.groupBy("hadm_id", "charttime", "_rank").agg(
        F.min("category").alias("best_category"), F.sort_array(F.collect_set("name")).alias("device_names"))
    grouped = named.groupBy("hadm_id", "charttime").agg(
        F.min_by(F.struct("best_category", "device_names"), "_rank").alias("_best")).select("hadm_id", "charttime", "_best.*")
    return grouped.where(F.size("device_names") >= 2)


# -- jobs ----------------------------------------------------------------------------

def _local(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return respiratory_support_local(s.chartevents, s.procedureevents, CodeMap(s.code_map))


def build_respiratory_support_job(spark: SparkSession, root: str) -> DataFrame:
    return finish_respiratory(_local(spark, root))


def tracheostomy_onset_job(spark: SparkSession, root: str) -> DataFrame:
    return tracheostomy_onset(_local(spark, root))


def empty_respiratory_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return empty_respiratory_rows(build_respiratory_support_job(spark, root))


def respiratory_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return respiratory_histogram(build_respiratory_support_job(spark, root))


def device_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return device_conflicts(s.chartevents, CodeMap(s.code_map))
