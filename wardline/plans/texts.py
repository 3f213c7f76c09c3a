"""How often each text occurs per item, as rows that stay usable for free-text items with very many texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.quantiles import in_ranges
from wardline.operators.temporal import sequence_number
from wardline.plans.profiling import INPUT_TEXT_COLUMNS, TEXT_PARAM_TYPES
from wardline.sources.catalog import Sources
from wardline.sources.events import ItemDictionary

# Up to this many texts per group Spark selects them before it shuffles.
FEW = 1000


def ranked_texts(counts: DataFrame, group: list[str], k: int | None = None) -> DataFrame:
    """Rank the texts of each ``group`` by count (``n_rows``, descending, then by text) as ``text_rank``.

    ``counts`` holds one row per group and text. With ``k`` only the first ``k``
    of a group stay, selected within each partition before anything moves.
    Without it, texts are numbered in even ranges, so a group of any size is
    spread over many tasks.
    """
    order = [F.col("n_rows").desc(), F.col("text").asc()]
    if k is not None and k <= FEW:
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        return counts.withColumn("text_rank", place.cast("long")).where(F.col("text_rank") <= k)
    dealt = in_ranges(counts, [*group, *order])
    ranked = sequence_number(dealt, group, order, F.col("_range"), "text_rank").drop("_range")
    return ranked if k is None else ranked.where(F.col("text_rank") <= k)


def item_text_frequencies(d_items: DataFrame, chartevents: DataFrame, inputevents: DataFrame, k: int | None = None) -> DataFrame:
    """Each text of the charted text items and of the infusions' unit and category columns: rows,
    share of the item's rows with a text in that column, and rank. ``k`` keeps the commonest only."""
    dictionary = ItemDictionary(d_items)
    charted = dictionary.ids_where(F.col("param_type").isin(*TEXT_PARAM_TYPES))
    chart = chartevents.where(F.col("itemid").isin(charted)).select(
        F.lit("chartevents").alias("source_table"), F.lit("value").alias("column_name"), "itemid", F.col("value").alias("text"))
    infused = inputevents.where(F.col("itemid").isin(dictionary.ids_where(F.lit(True))))
    inputs = infused.select("itemid", *INPUT_TEXT_COLUMNS).unpivot(["itemid"], list(INPUT_TEXT_COLUMNS), "column_name", "text").select(
        F.lit("inputevents").alias("source_table"), "column_name", "itemid", "text")
    group = ["source_table", "column_name", "itemid"]
    counts = chart.unionByName(inputs).where(F.col("text") != "").groupBy(*group, "text").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = counts.groupBy(*group).agg(F.sum("n_rows").alias("_all"))
    labels = dictionary.hinted(dictionary.local().select("itemid", "label"))
    return ranked_texts(counts, group, k).join(totals, group).join(labels, "itemid", "left").select(
        *group, "text", "label", "n_rows", (F.col("n_rows") / F.col("_all")).alias("share"), "text_rank")


def item_text_frequencies_job(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    s = Sources(spark, root)
    return item_text_frequencies(s.d_items, s.chartevents, s.inputevents, k)
