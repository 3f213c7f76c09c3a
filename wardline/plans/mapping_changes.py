"""What a revised set of mapping sheets changes, and how much of the data each change touches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import strip_space
from wardline.plans.profiling import EVENT_TABLES, ITEM_SHEETS, TEXT_SHEET_SOURCES
from wardline.plans.respiratory import DEVICE, MODE
from wardline.session import shared
from wardline.sources.events import ItemDictionary
from wardline.sources.mappings import CodeMap, latest_per_key

# Sheets of charted texts and the variable whose items hold them.
CHART_TEXT_SHEETS = {"device": DEVICE, "mode": MODE}
MAPPED = ("category", "subcategory", "decision")
KEY = ("sheet", "source_code", "itemid")


def _current_rows(code_map: DataFrame) -> DataFrame:
    """The row that counts for each sheet and key: text keys and item keys in one layout, the other one null."""
    text = F.when(F.col("sheet").isin(*TEXT_SHEET_SOURCES, *CHART_TEXT_SHEETS), F.col("source_code"))
    item = F.when(F.col("sheet").isin(*ITEM_SHEETS), F.col("itemid"))
    rows = code_map.select("sheet", "sheet_row", text.alias("source_code"), item.alias("itemid"), *MAPPED)
    return latest_per_key(rows.where(F.coalesce("source_code", F.col("itemid").cast("string")).isNotNull()), list(KEY))


def changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose category, subcategory or decision differs between two versions of the sheets."""
    both = _current_rows(old).withColumn("_new", F.lit(False)).unionByName(_current_rows(new).withColumn("_new", F.lit(True)))
    # Each version has at most one row per key, so the largest value is that row's value.
    sides = both.groupBy(*KEY).agg(*[F.max(F.when(F.col("_new") == is_new, F.col(c))).alias(f"{age}_{c}")
                                     for c in MAPPED for age, is_new in (("old", False), ("new", True))])
    same = reduce(Column.__and__, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in MAPPED])
    return sides.where(~same)


def _use(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and hospitalizations per key, summed up per hospitalization first."""
    stays = rows.groupBy(*keys, "hadm_id").agg(F.count(F.lit(1)).alias("_n"))
    return stays.groupBy(*keys).agg(F.sum("_n").alias("n_rows"), F.count("hadm_id").alias("n_hospitalizations"))


def mapping_change_impact(old: DataFrame, new: DataFrame, d_items: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Changed keys between the code maps ``old`` and ``new`` with the source rows and hospitalizations behind them.

    Five-digit items count in the lab results, others in the event table that
    the item dictionary names; texts count where they stand exactly, devices
    after trimming. Keys without any source row have zeros.
    """
    changes = shared(changed_keys(old, new))
    ids = [r.itemid for r in changes.where(F.col("itemid").isNotNull()).select("itemid").distinct().collect()]
    by_table = {"labevents": [i for i in ids if len(str(abs(i))) == 5]}
    routes = ItemDictionary(d_items).routes(i for i in ids if len(str(abs(i))) != 5)
    by_table |= {name: routes.get(name, []) for name in EVENT_TABLES}
    events = [tables[name].where(F.col("itemid").isin(items)).select("itemid", "hadm_id") for name, items in by_table.items()]
    items = changes.where(F.col("itemid").isNotNull()).join(_use(reduce(DataFrame.unionByName, events), ["itemid"]), "itemid", "left")

    current = CodeMap(new).latest_items("resp")
    texts = [tables[table].select(F.lit(sheet).alias("sheet"), F.col(column).alias("source_code"), "hadm_id")
             for sheet, (table, column) in TEXT_SHEET_SOURCES.items()]
    for sheet, variable in CHART_TEXT_SHEETS.items():
        holding = [r.itemid for r in current.where(F.col("category") == variable).select("itemid").collect()]
        value = strip_space(F.col("value")) if variable == DEVICE else F.col("value")
        texts.append(tables["chartevents"].where(F.col("itemid").isin(holding)).select(
            F.lit(sheet).alias("sheet"), value.alias("source_code"), "hadm_id"))
    keys = ["sheet", "source_code"]
    coded = changes.where(F.col("source_code").isNotNull()).join(_use(reduce(DataFrame.unionByName, texts), keys), keys, "left")
    return items.unionByName(coded).select(*KEY, *[f"{age}_{c}" for c in MAPPED for age in ("old", "new")],
                                           *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_hospitalizations")])
