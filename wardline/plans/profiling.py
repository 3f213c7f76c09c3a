"""Item profiling, search and data-quality listings over the event tables.

Profiles are computed per item with partial aggregates; frequency strings
are built from pre-aggregated (item, text, count) rows, so the final per-item
aggregate sees each distinct text once. Item dictionaries are bounded and are
joined (broadcast) to the per-item aggregates, never to the raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.clinical import exact_mean
from wardline.functions.text import frequency_string, strip_space
from wardline.operators.dedup import find_duplicates
from wardline.operators.quantiles import exact_quantiles
from wardline.sources.catalog import Sources
from wardline.sources.events import ItemDictionary, fetch_routed_events
from wardline.sources.mappings import CodeMap

PROFILE_COLUMNS = ["itemid", "label", "abbreviation", "linksto", "category", "unitname", "param_type",
                   "n_rows", "value_min", "value_mean", "value_max", "top_values"]
TEXT_PARAM_TYPES = ("Text", "Checkbox")
NUMERIC_PARAM_TYPE = "Numeric"
INPUT_TEXT_COLUMNS = ("amountuom", "rateuom", "ordercategoryname", "secondaryordercategoryname",
                      "ordercategorydescription")


def _text_frequencies(rows: DataFrame, key: str, text_col: str, out_col: str) -> DataFrame:
    """Per key the frequency string of its non-null, non-empty texts."""
    counts = (rows.where(F.col(text_col).isNotNull() & (F.col(text_col) != F.lit("")))
              .groupBy(key, text_col).agg(F.count(F.lit(1)).alias("_n")))
    return counts.groupBy(key).agg(frequency_string(text_col, "_n").alias(out_col))


def _numeric_profile(rows: DataFrame, value_col: str) -> DataFrame:
    return rows.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(value_col).cast("double").alias("value_min"),
        exact_mean(F.col(value_col), 2).alias("value_mean"),
        F.max(value_col).cast("double").alias("value_max"))


def _items(dictionary: ItemDictionary, linksto: str, item_filter: Column | None) -> DataFrame:
    items = dictionary.local().where(F.col("linksto") == F.lit(linksto))
    return items.where(item_filter) if item_filter is not None else items


def _item_ids(dictionary: ItemDictionary, items: DataFrame) -> list[int]:
    """Item ids of a dictionary subset, for filters that reach the scans; of a large dictionary only ids are collected."""
    return sorted({int(r.itemid) for r in items.select("itemid").distinct().collect() if r.itemid is not None})


def profile_chart_items(d_items: DataFrame, chartevents: DataFrame, item_filter: Column | None = None) -> DataFrame:
    """Per bedside chart item: row count and numeric range and mean, or the
    frequencies of its texts, depending on its parameter type."""
    dictionary = ItemDictionary(d_items)
    items = _items(dictionary, "chartevents", item_filter)
    ids = _item_ids(dictionary, items)
    text_ids = _item_ids(dictionary, items.where(F.col("param_type").isin(*TEXT_PARAM_TYPES)))
    rows = chartevents.where(F.col("itemid").isin(ids))
    stats = _numeric_profile(rows, "valuenum")
    freqs = _text_frequencies(rows.where(F.col("itemid").isin(text_ids)), "itemid", "value", "_freq")
    j = dictionary.hinted(items).join(stats, "itemid", "left").join(freqs, "itemid", "left")
    numeric = F.col("param_type") == F.lit(NUMERIC_PARAM_TYPE)
    top = (F.when(numeric, F.lit(None).cast("string"))
           .when(F.col("param_type").isin(*TEXT_PARAM_TYPES), F.col("_freq"))
           .otherwise(F.col("param_type")))
    return j.select("itemid", "label", "abbreviation", "linksto", "category", "unitname", "param_type",
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                    F.when(numeric, F.col("value_min")).alias("value_min"),
                    F.when(numeric, F.col("value_mean")).alias("value_mean"),
                    F.when(numeric, F.col("value_max")).alias("value_max"),
                    top.alias("top_values"))


def profile_procedure_items(d_items: DataFrame, procedureevents: DataFrame,
                            item_filter: Column | None = None) -> DataFrame:
    """Per procedure item: row count and the range and mean of its values."""
    dictionary = ItemDictionary(d_items)
    items = _items(dictionary, "procedureevents", item_filter)
    ids = _item_ids(dictionary, items)
    stats = _numeric_profile(procedureevents.where(F.col("itemid").isin(ids)), "value")
    j = dictionary.hinted(items).join(stats, "itemid", "left")
    return j.select("itemid", "label", "abbreviation", "linksto", "category", "unitname", "param_type",
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                    "value_min", "value_mean", "value_max", F.lit(None).cast("string").alias("top_values"))


def profile_input_items(d_items: DataFrame, inputevents: DataFrame) -> DataFrame:
    """Per infusion item: counts, rate and amount ranges with exact medians,
    and frequencies of units and order categories."""
    dictionary = ItemDictionary(d_items)
    items = _items(dictionary, "inputevents", None).select("itemid", "label")
    ids = _item_ids(dictionary, items)
    rows = inputevents.where(F.col("itemid").isin(ids))
    stats = rows.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("rate").alias("rate_min"), F.max("rate").alias("rate_max"),
        F.min("amount").alias("amount_min"), F.max("amount").alias("amount_max"))
    for column in ("rate", "amount"):
        stats = stats.join(exact_quantiles(rows, "itemid", column, {f"{column}_median": 0.5}), "itemid", "left")
    long = (rows.select("itemid", *INPUT_TEXT_COLUMNS)
            .unpivot(["itemid"], list(INPUT_TEXT_COLUMNS), "_column", "_text"))
    counts = (long.where(F.col("_text").isNotNull() & (F.col("_text") != F.lit("")))
              .groupBy("itemid", "_column", "_text").agg(F.count(F.lit(1)).alias("_n")))
    freqs = (counts.groupBy("itemid")
             .agg(*[F.expr(f"listagg(CASE WHEN _column = '{c}' THEN concat(_text, ': ', cast(_n as string)) END, "
                           f"', ') WITHIN GROUP (ORDER BY _n DESC, _text)").alias(f"{c}_counts")
                    for c in INPUT_TEXT_COLUMNS]))
    j = dictionary.hinted(items).join(stats, "itemid", "left").join(freqs, "itemid", "left")
    return j.select("itemid", "label", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                    "rate_min", "rate_median", "rate_max", "amount_min", "amount_median", "amount_max",
                    *[F.col(f"{c}_counts") for c in INPUT_TEXT_COLUMNS])


def keyword_match(col: Column, kw: str, case_sensitive: bool) -> Column:
    """``col`` contains ``kw`` as a literal substring (no wildcards)."""
    if case_sensitive:
        return col.contains(F.lit(kw))
    return F.lower(col).contains(F.lit(kw.lower()))


def search_items(d_items: DataFrame, chartevents: DataFrame, procedureevents: DataFrame,
                 inputevents: DataFrame, kw: str, col: str = "label", case_sensitive: bool = False) -> DataFrame:
    """Profiles of the dictionary items matching a keyword, most used first."""
    match = keyword_match(F.col(col), kw, case_sensitive)
    chart = profile_chart_items(d_items, chartevents, match)
    proc = profile_procedure_items(d_items, procedureevents, match)
    dictionary = ItemDictionary(d_items)
    items = _items(dictionary, "inputevents", match)
    ids = _item_ids(dictionary, items)
    stats = _numeric_profile(inputevents.where(F.col("itemid").isin(ids)), "rate")
    inputs = dictionary.hinted(items).join(stats, "itemid", "left").select(
        "itemid", "label", "abbreviation", "linksto", "category", "unitname", "param_type",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        "value_min", "value_mean", "value_max", F.lit(None).cast("string").alias("top_values"))
    out = chart.unionByName(proc).unionByName(inputs)
    return out.select(F.lit(kw).alias("kw"), *PROFILE_COLUMNS).orderBy(F.col("n_rows").desc(), "itemid")


def top_items_by_count(chartevents: DataFrame, d_items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most charted items (ties by smaller id) with rank and label."""
    counts = chartevents.groupBy("itemid").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("itemid").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_rows").desc(), F.col("itemid").asc())).cast("int"))
    dictionary = ItemDictionary(d_items)
    labels = dictionary.hinted(dictionary.local().select(F.col("itemid").alias("_d_item"), "label"))
    j = ranked.join(labels, ranked["itemid"] == F.col("_d_item"), "left")
    return j.select("rank", "itemid", "label", F.col("n_rows").cast("long")).orderBy("rank")


ITEM_SHEETS = ("vitals", "labs", "meds", "resp", "assessment", "dialysis")
TEXT_SHEET_SOURCES = {"race": ("admissions", "race"), "discharge": ("admissions", "discharge_location"),
                      "careunit": ("transfers", "careunit")}
EVENT_TABLES = ("chartevents", "procedureevents", "inputevents")


def mapping_sheet_counts(code_map: DataFrame, d_items: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Source rows behind each mapping-sheet row.

    Item rows count the rows of their item in lab results (five-digit ids) or
    in the table the dictionary routes them to; text rows count exact matches
    of their source text.
    """
    item_rows = code_map.where(F.col("sheet").isin(*ITEM_SHEETS) & F.col("itemid").isNotNull())
    text_rows = code_map.where(F.col("sheet").isin(*TEXT_SHEET_SOURCES) & F.col("source_code").isNotNull())
    ids = sorted({int(r.itemid) for r in item_rows.select("itemid").distinct().collect()})
    lab_ids = [i for i in ids if len(str(abs(i))) == 5]
    other_ids = [i for i in ids if len(str(abs(i))) != 5]
    parts = [tables["labevents"].where(F.col("itemid").isin(lab_ids)).groupBy("itemid")
             .agg(F.count(F.lit(1)).alias("n")).withColumn("_table", F.lit("labevents"))]
    dictionary = ItemDictionary(d_items)
    routes = dictionary.routes(other_ids)
    for name in EVENT_TABLES:
        if routes.get(name):
            parts.append(tables[name].where(F.col("itemid").isin(routes[name])).groupBy("itemid")
                         .agg(F.count(F.lit(1)).alias("n")).withColumn("_table", F.lit(name)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    route = dictionary.hinted(dictionary.local().select(F.col("itemid").alias("_r_item"),
                                                        F.col("linksto").alias("_linksto")))
    items = item_rows.join(route, item_rows["itemid"] == F.col("_r_item"), "left")
    items = items.withColumn("_table", F.when(F.length(F.abs(F.col("itemid")).cast("string")) == 5,
                                              F.lit("labevents")).otherwise(F.col("_linksto")))
    c = counts.select(F.col("itemid").alias("_c_item"), F.col("_table").alias("_c_table"), "n")
    items = items.join(c, (items["itemid"] == c["_c_item"]) & (items["_table"] == c["_c_table"]), "left")
    item_out = items.select("sheet", "sheet_row", "itemid", "source_code", "category",
                            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows"))
    text_counts = None
    for sheet, (table, column) in TEXT_SHEET_SOURCES.items():
        part = (tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_text"))
                .agg(F.count(F.lit(1)).alias("n")).withColumn("_sheet", F.lit(sheet)))
        text_counts = part if text_counts is None else text_counts.unionByName(part)
    texts = text_rows.join(text_counts, (text_rows["sheet"] == F.col("_sheet"))
                           & (text_rows["source_code"] == F.col("_text")), "left")
    text_out = texts.select("sheet", "sheet_row", "itemid", "source_code", "category",
                            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows"))
    return item_out.unionByName(text_out)


def unmapped_source_values(code_map: DataFrame, admissions: DataFrame, transfers: DataFrame,
                           chartevents: DataFrame) -> DataFrame:
    """Source texts with no row in their mapping sheet, with their frequency."""
    codes = CodeMap(code_map)
    device_ids = codes.item_ids("resp", F.col("category") == F.lit("device_name"))
    mode_ids = codes.item_ids("resp", F.col("category") == F.lit("mode_name"))
    device_text = strip_space(F.col("value"))
    sources = [
        admissions.select(F.lit("race").alias("sheet"), F.col("race").alias("source_value")),
        admissions.select(F.lit("discharge").alias("sheet"), F.col("discharge_location").alias("source_value")),
        transfers.select(F.lit("careunit").alias("sheet"), F.col("careunit").alias("source_value")),
        chartevents.where(F.col("itemid").isin(device_ids))
        .select(F.lit("device").alias("sheet"), device_text.alias("source_value"))
        .where(F.col("source_value") != F.lit("None")),
        chartevents.where(F.col("itemid").isin(mode_ids))
        .select(F.lit("mode").alias("sheet"), F.col("value").alias("source_value")),
    ]
    allv = sources[0]
    for s in sources[1:]:
        allv = allv.unionByName(s)
    counts = (allv.where(F.col("source_value").isNotNull()).groupBy("sheet", "source_value")
              .agg(F.count(F.lit(1)).cast("long").alias("n_rows")))
    known = codes.hinted(code_map.where(F.col("source_code").isNotNull())
                         .select(F.col("sheet").alias("_k_sheet"), F.col("source_code").alias("_k_code"))
                         .distinct())
    return counts.join(known, (counts["sheet"] == F.col("_k_sheet")) & (counts["source_value"] == F.col("_k_code")),
                       "left_anti")


def approx_item_quantiles(chartevents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based 5th, 50th and 95th percentiles per chart item (fixed memory per item)."""
    rows = chartevents.where(F.col("valuenum").isNotNull())
    q = rows.groupBy("itemid").agg(F.count(F.lit(1)).cast("long").alias("n_values"),
                                   F.percentile_approx("valuenum", [0.05, 0.5, 0.95], accuracy).alias("_q"))
    return q.select("itemid", "n_values", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95"))


def approx_distinct_patients_per_item(chartevents: DataFrame, log_registers: int = 14) -> DataFrame:
    """Row count and approximate distinct patients per chart item.

    One sketch per item and one pass, whatever the item's size: small counts come
    out exact, large ones with an error of about ``1 / 2^(log_registers / 2)``.
    """
    return chartevents.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", log_registers)).alias("approx_patients"))


def duplicate_chart_events(chartevents: DataFrame) -> DataFrame:
    """Every chart row whose (stay, item, charting time) occurs more than once."""
    return find_duplicates(chartevents, ["stay_id", "itemid", "charttime"], "group_rows")


def crrt_events(chartevents: DataFrame, codes: CodeMap) -> DataFrame:
    """Chart rows of the continuous renal replacement items with their variable names."""
    cond = (F.col("subcategory") == F.lit("crrt")) & F.col("category").isNotNull()
    ids = codes.item_ids("dialysis", cond)
    items = codes.latest_items("dialysis", cond).select(
        F.col("itemid").alias("_item"), F.col("category").alias("crrt_variable"))
    rows = chartevents.where(F.col("itemid").isin(ids))
    j = rows.join(codes.hinted(items), rows["itemid"] == F.col("_item"), "inner")
    return j.select("hadm_id", "stay_id", "charttime", "itemid", "crrt_variable", "value", "valuenum")


# -- jobs -------------------------------------------------------------------------------------

def profile_chart_items_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return profile_chart_items(s.d_items, s.chartevents)


def profile_procedure_items_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return profile_procedure_items(s.d_items, s.procedureevents)


def profile_input_items_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return profile_input_items(s.d_items, s.inputevents)


def search_items_job(spark: SparkSession, root: str, kw: str = "pressure") -> DataFrame:
    s = Sources(spark, root)
    return search_items(s.d_items, s.chartevents, s.procedureevents, s.inputevents, kw)


def top_items_by_count_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    s = Sources(spark, root)
    return top_items_by_count(s.chartevents, s.d_items, k)


def mapping_sheet_counts_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    tables = {n: s.table(n) for n in ("labevents", "chartevents", "procedureevents", "inputevents",
                                      "admissions", "transfers")}
    return mapping_sheet_counts(s.code_map, s.d_items, tables)


def unmapped_source_values_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return unmapped_source_values(s.code_map, s.admissions, s.transfers, s.chartevents)


def approx_item_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_item_quantiles(Sources(spark, root).chartevents)


def approx_distinct_patients_per_item_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_patients_per_item(Sources(spark, root).chartevents)


def duplicate_chart_events_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_chart_events(Sources(spark, root).chartevents)


def crrt_events_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return crrt_events(s.chartevents, CodeMap(s.code_map))


def fetch_routed_events_job(spark: SparkSession, root: str) -> DataFrame:
    """All events of the items of the respiratory sheet, from their routed tables."""
    s = Sources(spark, root)
    ids = CodeMap(s.code_map).item_ids("resp")
    tables = {n: s.table(n) for n in ("chartevents", "procedureevents", "inputevents")}
    return fetch_routed_events(ItemDictionary(s.d_items), tables, ids)
