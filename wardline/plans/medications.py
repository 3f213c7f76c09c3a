"""Continuous medications: infusion intervals turned into dose-change events.

Each infusion segment yields a start event (its rate) and an end event (its
status). Events are sequenced per admission and drug in interval order; an
event at the same time as its predecessor becomes a continuation of it. The
predecessor is found with :func:`previous_in_order`, windowed per (admission,
drug, day) and repaired at day edges, so a long admission is not sorted in a
single task. Conflicting events at one time are then resolved by the
duplicate rules below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.time import local_to_utc
from wardline.operators.dedup import dedup_drop_null_values, dedup_within_tolerance, keep_one_per_key
from wardline.operators.temporal import day_bucket, next_in_order, previous_in_order, sequence_number
from wardline.plans.schemas import conform_output, id_text
from wardline.sources.catalog import Sources
from wardline.sources.events import ItemDictionary
from wardline.sources.mappings import (ALREADY_MAPPED, MAPPED_ELSEWHERE, NO_MAPPING, TO_MAP_ELSEWHERE,
                                       UNSURE, CodeMap, not_in_or_null)

# Decisions whose items are not continuous medications of the table.
MED_EXCLUDED_DECISIONS = (NO_MAPPING, UNSURE, MAPPED_ELSEWHERE, ALREADY_MAPPED, TO_MAP_ELSEWHERE)
BOLUS_CATEGORY = "05-Med Bolus"
PUSH_DESCRIPTION = "Drug Push"
START_ACTION = "start"
CONTINUE_PREFIX = "continue after "
# End statuses whose missing dose means the infusion stopped (dose 0).
STOP_ACTIONS = ("Stopped", "FinishedRunning", "Paused")
DOSE_TOLERANCE = 0.1


def medication_item_ids(codes: CodeMap) -> list[int]:
    return codes.item_ids("meds", not_in_or_null(F.col("decision"), MED_EXCLUDED_DECISIONS))


def medication_rows(inputevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Infusion segments of mapped drugs, boluses and pushes removed."""
    ids = medication_item_ids(codes)
    rows = inputevents.where(F.col("itemid").isin(ids)
                             & ~F.col("ordercategoryname").eqNullSafe(F.lit(BOLUS_CATEGORY))
                             & ~F.col("ordercategorydescription").eqNullSafe(F.lit(PUSH_DESCRIPTION)))
    return rows.select("hadm_id", "itemid", "linkorderid", "orderid", "starttime", "endtime", "storetime",
                       "rate", "rateuom", "statusdescription")


def medication_intervals(inputevents: DataFrame, codes: CodeMap) -> DataFrame:
    """:func:`medication_rows`; segments sharing admission, drug, start and rate
    count once (the first by end and store time)."""
    return keep_one_per_key(medication_rows(inputevents, codes), ["hadm_id", "itemid", "starttime", "rate"],
                            order=["endtime", "storetime", "orderid"])


def interval_events(intervals: DataFrame) -> DataFrame:
    """Start and end events in interval order with continuation labels.

    Columns: hadm_id, itemid, linkorderid, rateuom, time, dose, action (the
    original action) and mar_action_name.
    """
    ev = intervals.select(
        "hadm_id", "itemid", "linkorderid", "rateuom", "starttime", "endtime", "storetime", "orderid",
        F.inline(F.array(
            F.struct(F.col("starttime").alias("time"), F.lit(START_ACTION).alias("action"),
                     F.col("rate").cast("double").alias("dose"), F.lit(0).alias("seq")),
            F.struct(F.col("endtime").alias("time"), F.col("statusdescription").alias("action"),
                     F.lit(None).cast("double").alias("dose"), F.lit(1).alias("seq")))))
    order = ["starttime", "endtime", "storetime", "orderid", "seq"]
    seq = previous_in_order(ev, ["hadm_id", "itemid"], order, day_bucket("starttime"),
                            ["time", "action"], prefix="prev_")
    label = F.when(F.col("time") == F.col("prev_time"),
                   F.concat(F.lit(CONTINUE_PREFIX), F.coalesce(F.col("prev_action"), F.lit(""))))
    return seq.withColumn("mar_action_name", F.coalesce(label, F.col("action"))) \
        .drop("prev_time", "prev_action")


def infusion_event_sequence(inputevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Start and end of every infusion, numbered per admission and drug, with the minutes since the
    event before (negative where infusions overlap) and the neighbouring actions.

    Infusions are ordered and numbered; the events between two infusions follow from
    that, so each infusion needs only its neighbours.
    """
    late = F.coalesce("storetime", F.lit("9999-12-31").cast("timestamp_ntz"))  # no store time comes last
    rows = medication_rows(inputevents, codes).withColumn("_stored", late)
    rows = keep_one_per_key(rows, ["hadm_id", "itemid", "starttime", "rate"], order=["endtime", "_stored", "orderid"])
    keys, order, day = ["hadm_id", "itemid"], ["starttime", "endtime", "_stored", "orderid"], day_bucket("starttime")
    rows = previous_in_order(rows, keys, order, day, ["endtime", "statusdescription", "orderid"], prefix="_before_")
    rows = next_in_order(rows, keys, order, day, ["orderid"], prefix="_after_")
    rows = sequence_number(rows, keys, order, day, "_number")

    def event(number, time, action, dose, since, before, after):
        minutes = F.timestamp_diff("MICROSECOND", since, time) / 60e6
        return F.struct(number.alias("event_number"), "orderid", time.alias("event_time"), action.alias("action"),
                        dose.cast("double").alias("dose_rate"), minutes.alias("gap_minutes"), before.alias("previous_action"),
                        after.alias("next_action"))

    start, end, status, begun = F.col("starttime"), F.col("endtime"), F.col("statusdescription"), F.lit(START_ACTION)
    first = event(F.col("_number") * 2 - 1, start, begun, F.col("rate"), F.col("_before_endtime"),
                  F.col("_before_statusdescription"), status)
    second = event(F.col("_number") * 2, end, status, F.lit(None), start, begun, F.when(F.col("_after_orderid").isNotNull(), begun))
    return rows.select("hadm_id", "itemid", F.inline(F.array(first, second)))


def medication_interval_events(inputevents: DataFrame, codes: CodeMap) -> DataFrame:
    ev = interval_events(medication_intervals(inputevents, codes))
    return ev.select(id_text("hadm_id").alias("hospitalization_id"),
                     id_text("linkorderid").alias("med_order_id"),
                     "itemid", local_to_utc("time").alias("admin_dttm"),
                     F.col("dose").alias("med_dose"), "mar_action_name")


def build_medication_admin_continuous(inputevents: DataFrame, d_items: DataFrame, codes: CodeMap) -> DataFrame:
    """Standard continuous-medication table.

    After sequencing: within repeated (admission, drug, time) and then
    (admission, time, category) keys, null-dose rows go; two remaining rows
    whose doses are within 10% keep the longer action label; a stop status
    without a dose gets dose 0.
    """
    ev = interval_events(medication_intervals(inputevents, codes))
    cats = codes.latest_items("meds", not_in_or_null(F.col("decision"), MED_EXCLUDED_DECISIONS)).select(
        F.col("itemid").alias("_c_item"), F.col("category").alias("med_category"))
    ev = ev.join(cats, ev["itemid"] == F.col("_c_item"), "left")
    ev = codes.lookup(ev, "med_category", "med_group", {"med_group": "category"})
    dictionary = ItemDictionary(d_items)
    names = dictionary.hinted(dictionary.local().select(F.col("itemid").alias("_d_item"),
                                                        F.col("label").alias("med_name")))
    ev = ev.join(names, ev["itemid"] == F.col("_d_item"), "left")
    ev = dedup_drop_null_values(ev, ["hadm_id", "itemid", "time"], "dose")
    ev = dedup_drop_null_values(ev, ["hadm_id", "time", "med_category"], "dose")
    ev = dedup_within_tolerance(ev, ["hadm_id", "time", "med_category"], "dose", "mar_action_name",
                                order=["starttime", "endtime", "storetime", "orderid", "seq"],
                                tolerance=DOSE_TOLERANCE)
    dose = F.when(F.col("dose").isNull() & F.col("action").isin(*STOP_ACTIONS), F.lit(0.0)) \
        .otherwise(F.col("dose"))
    out = ev.select(id_text("hadm_id").alias("hospitalization_id"),
                    id_text("linkorderid").alias("med_order_id"),
                    local_to_utc("time").alias("admin_dttm"),
                    "med_name", "med_category", "med_group",
                    dose.alias("med_dose"), F.col("rateuom").alias("med_dose_unit"),
                    "mar_action_name")
    return conform_output(out, "medication_admin_continuous")


def fuzzy_map_names(names: DataFrame, label_col: str, candidates: list[str], threshold: float = 80.0) -> DataFrame:
    """Best edit-distance match of each name against a bounded candidate list.

    Score = 100 x (1 - distance / longer length), compared for the lower-cased
    name and each of its tokens; the best-scoring candidate (smallest on a
    tie) is the match when the score reaches ``threshold``. The candidate list
    is a literal array evaluated per row: no join and no pair table.
    """
    cands = F.array(*[F.lit(c) for c in sorted(set(candidates))])
    low = F.lower(F.col(label_col))
    tokens = F.filter(F.split(low, r"[^\p{L}\p{N}]+"), lambda t: t != F.lit(""))
    strings = F.concat(F.array(low), tokens)

    def score(s, c):
        return F.lit(100.0) * (F.lit(1.0) - F.levenshtein(s, c) / F.greatest(F.length(s), F.length(c)))

    pairs = F.flatten(F.transform(strings, lambda s: F.transform(
        cands, lambda c: F.struct(score(s, c).alias("score"), c.alias("cand")))))
    best = F.array_max(F.transform(pairs, lambda p: p["score"]))
    best_cand = F.array_min(F.transform(F.filter(pairs, lambda p: p["score"] == best), lambda p: p["cand"]))
    return names.withColumn("best_score", best) \
        .withColumn("matched_category", F.when(F.col("best_score") >= F.lit(threshold), best_cand))


def fuzzy_map_medication_names(d_items: DataFrame, codes: CodeMap) -> DataFrame:
    """Suggest a medication group key for each infusion item name."""
    vocab = sorted({code.lower() for code in codes.source_codes("med_group")})
    names = d_items.where(F.col("linksto") == F.lit("inputevents")).select("itemid", "label")
    return fuzzy_map_names(names, "label", vocab).select("itemid", "label", "matched_category", "best_score")


# -- jobs -----------------------------------------------------------------------------------

def infusion_event_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return infusion_event_sequence(s.inputevents, CodeMap(s.code_map))


def medication_interval_events_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return medication_interval_events(s.inputevents, CodeMap(s.code_map))


def build_medication_admin_continuous_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return build_medication_admin_continuous(s.inputevents, s.d_items, CodeMap(s.code_map))


def fuzzy_map_medication_names_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return fuzzy_map_medication_names(s.d_items, CodeMap(s.code_map))
