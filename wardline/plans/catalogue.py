"""One catalogue of all items of the hospital's dictionaries and what the event tables hold of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.quantiles import exact_quantiles
from wardline.sources.catalog import Sources

# Per event table the columns of its time, its value and its amount.
EVENT_COLUMNS = {
    "labevents": ("charttime", "valuenum", None),
    "chartevents": ("charttime", "valuenum", None),
    "procedureevents": ("starttime", "value", None),
    "inputevents": ("starttime", "rate", "amount"),
    "ingredientevents": ("starttime", "rate", "amount"),
    "datetimeevents": ("charttime", None, None),
}
LAB_TABLE = "labevents"
DATE_TABLE = "datetimeevents"


def all_items(d_items: DataFrame, d_items_added: DataFrame, d_labitems: DataFrame) -> DataFrame:
    """Items of all dictionaries by the table that holds them; a later delivery replaces an earlier one."""
    bedside = [d.where(F.col("linksto").isin([t for t in EVENT_COLUMNS if t != LAB_TABLE])).select(
        F.col("linksto").alias("source_table"), "itemid", F.struct("label", "category").alias("_names"), F.lit(age).alias("_age"))
        for age, d in enumerate((d_items_added, d_items))]
    latest = bedside[0].unionByName(bedside[1]).groupBy("source_table", "itemid").agg(F.min_by("_names", "_age").alias("_names"))
    labs = d_labitems.select(F.lit(LAB_TABLE).alias("source_table"), "itemid", "label", "category")
    return latest.select("source_table", "itemid", "_names.*").unionByName(labs)


def item_events(tables: dict[str, DataFrame]) -> DataFrame:
    """All events in one layout: item, patient, time, and value, amount or charted date where the table has them."""
    parts = []
    for name, (time, value, amount) in EVENT_COLUMNS.items():
        numbers = [(F.col(c) if c else F.lit(None)).cast("double") for c in (value, amount)]
        date = (F.col("value") if name == DATE_TABLE else F.lit(None)).cast("timestamp_ntz")
        parts.append(tables[name].select(F.struct(F.lit(name).alias("source_table"), "itemid").alias("item"), "subject_id",
                                         F.col(time).alias("time"), numbers[0].alias("value"), numbers[1].alias("amount"),
                                         date.alias("date")))
    return reduce(DataFrame.unionByName, parts)


def item_catalogue(items: DataFrame, events: DataFrame, code_map: DataFrame) -> DataFrame:
    """Use, patients, period, value ranges and mapping sheets of every item; unused items have zero rows.

    Events are first summed up per item and patient, and medians come from
    counts of values, so the commonest item fills no single task.
    """
    ranges = [("time", F.min, "first_time"), ("time", F.max, "last_time"), ("value", F.min, "value_min"), ("value", F.max, "value_max"),
              ("amount", F.min, "amount_min"), ("amount", F.max, "amount_max"), ("date", F.min, "earliest_value"), ("date", F.max, "latest_value")]
    people = events.groupBy("item", "subject_id").agg(F.count(F.lit(1)).alias("_n"), *[how(c).alias(out) for c, how, out in ranges])
    use = people.groupBy("item").agg(F.sum("_n").alias("n_rows"), F.count("subject_id").alias("n_patients"),
                                     *[how(out).alias(out) for _, how, out in ranges])
    numbers = events.select(F.inline(F.array(*[F.struct(F.struct("item", F.lit(c).alias("of")).alias("measure"), F.col(c).alias("number"))
                                               for c in ("value", "amount")])))
    medians = exact_quantiles(numbers, "measure", "number", {"_median": 0.5}).groupBy(F.col("measure.item").alias("item")).agg(
        *[F.max(F.when(F.col("measure.of") == c, F.col("_median"))).alias(f"{c}_median") for c in ("value", "amount")])
    sheets = code_map.where(F.col("itemid").isNotNull()).groupBy("itemid").agg(F.sort_array(F.collect_set("sheet")).alias("sheets"))
    found = use.join(medians, "item", "left").select("item.*", *[c for c in use.columns if c != "item"], "value_median", "amount_median")
    none = F.array().cast("array<string>")
    return items.join(found, ["source_table", "itemid"], "left").join(sheets, "itemid", "left").select(
        "source_table", "itemid", "label", "category",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_patients")], "first_time", "last_time",
        *[f"{c}_{what}" for c in ("value", "amount") for what in ("min", "median", "max")],
        "earliest_value", "latest_value", F.coalesce("sheets", none).alias("sheets"))


def item_catalogue_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    items = all_items(s.d_items, s.d_items_added, s.d_labitems)
    return item_catalogue(items, item_events({name: s.table(name) for name in EVENT_COLUMNS}), s.code_map)
