"""Fetching events of chosen items from the event tables.

Item lists come from mapping sheets and the item dictionary, both of bounded
size, so they are passed as literal ``isin`` lists that the Parquet reader
uses to skip row groups. The dictionary is broadcast for labels only after its
size has been checked.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.local import local_frame

DICTIONARY_MAX_ROWS = 1_000_000

# Which column holds the event time and the number in each bedside table.
ROUTED_TABLES = ("chartevents", "procedureevents", "inputevents")


class ItemDictionary:
    """The bedside item dictionary (``d_items``) with a proven size bound.

    When within the ceiling it is collected once; routes and id lists are
    derived on the driver and the dictionary joins as a local relation.
    """

    def __init__(self, d_items: DataFrame, max_rows: int = DICTIONARY_MAX_ROWS):
        self.df = d_items
        self.max_rows = max_rows
        self._rows = None
        self._checked = False
        self._local: DataFrame | None = None

    @property
    def small(self) -> bool:
        if not self._checked:
            rows = self.df.limit(self.max_rows + 1).collect()
            self._rows = rows if len(rows) <= self.max_rows else None
            self._checked = True
        return self._rows is not None

    def local(self) -> DataFrame:
        """The dictionary as a local relation (small) or the table itself."""
        if not self.small:
            return self.df
        if self._local is None:
            self._local = local_frame(self.df.sparkSession, self._rows, self.df.schema)
        return self._local

    def hinted(self, df: DataFrame | None = None) -> DataFrame:
        """``df`` (default: the dictionary) marked for broadcast when the bound holds."""
        df = self.local() if df is None else df
        return F.broadcast(df) if self.small else df

    def routes(self, item_ids: Iterable[int]) -> dict[str, list[int]]:
        """Group item ids by the table the dictionary says holds them.

        Ids absent from the dictionary are dropped.
        """
        ids = {int(i) for i in item_ids}
        if not ids:
            return {}
        rows = self._rows if self.small else self.df.where(F.col("itemid").isin(sorted(ids))).select("itemid", "linksto").distinct().collect()
        out: dict[str, set[int]] = {}
        for r in rows:
            if r["itemid"] is not None and int(r["itemid"]) in ids and r["linksto"] is not None:
                out.setdefault(r["linksto"], set()).add(int(r["itemid"]))
        return {k: sorted(v) for k, v in out.items()}

    def ids_where(self, cond) -> list[int]:
        return sorted({int(r["itemid"]) for r in self.local().where(cond).select("itemid").distinct().collect()
                       if r["itemid"] is not None})


def routed_event_rows(table_name: str, df: DataFrame, item_ids: list[int]) -> DataFrame:
    """Events of ``item_ids`` from one bedside table in a common long layout."""
    df = df.where(F.col("itemid").isin(item_ids))
    if table_name == "chartevents":
        time, value, num, uom = F.col("charttime"), F.col("value"), F.col("valuenum"), F.col("valueuom")
    elif table_name == "procedureevents":
        time, value, num, uom = F.col("endtime"), F.lit(None).cast("string"), F.col("value"), F.col("valueuom")
    elif table_name == "inputevents":
        time, value, num, uom = F.col("starttime"), F.lit(None).cast("string"), F.col("rate"), F.col("rateuom")
    else:
        raise ValueError(f"no event layout for table {table_name}")
    return df.select(
        F.lit(table_name).alias("source_table"),
        F.col("hadm_id").cast("long").alias("hadm_id"),
        F.col("stay_id").cast("long").alias("stay_id"),
        F.col("itemid").cast("long").alias("itemid"),
        time.cast("timestamp_ntz").alias("time"),
        value.cast("string").alias("value"),
        num.cast("double").alias("valuenum"),
        uom.cast("string").alias("valueuom"),
    )


def fetch_routed_events(dictionary: ItemDictionary, tables: dict[str, DataFrame],
                        item_ids: Iterable[int]) -> DataFrame:
    """All events of ``item_ids`` from whichever table the dictionary routes each to.

    Columns: source_table, hadm_id, stay_id, itemid, label, time, value,
    valuenum, valueuom. Repeated rows are kept.
    """
    routes = dictionary.routes(item_ids)
    parts = [routed_event_rows(name, tables[name], ids)
             for name, ids in sorted(routes.items()) if name in tables and name in ROUTED_TABLES]
    if not parts:
        spark = dictionary.df.sparkSession
        return spark.createDataFrame(
            [], "source_table string, hadm_id bigint, stay_id bigint, itemid bigint, label string, "
                "time timestamp_ntz, value string, valuenum double, valueuom string")
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    labels = dictionary.hinted(dictionary.local().select(F.col("itemid").alias("_d_itemid"), "label"))
    joined = events.join(labels, events["itemid"] == labels["_d_itemid"], "left")
    return joined.select("source_table", "hadm_id", "stay_id", "itemid", "label", "time",
                         "value", "valuenum", "valueuom")


def fetch_lab_events(labevents: DataFrame, item_ids: Iterable[int]) -> DataFrame:
    """Lab results of ``item_ids`` that belong to a hospitalization, all columns."""
    ids = sorted({int(i) for i in item_ids})
    return labevents.where(F.col("itemid").isin(ids) & F.col("hadm_id").isNotNull())
