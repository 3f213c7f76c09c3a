"""Access to the curated mapping sheets held in one ``code_map`` table.

The sheets are hand-curated spreadsheets: keys repeat (the later ``sheet_row``
wins), rows may lack a key, footer rows carry only a label. They are small and
of fixed size, so :class:`CodeMap` proves that bound once -- it collects at
most ``max_rows + 1`` rows -- and then

* derives item lists on the driver, so that ``isin`` filters are pushed into
  the Parquet scans of the event tables, and
* builds per-key lookup tables as local relations, which the planner
  broadcasts into joins with the event tables without scanning or shuffling
  the sheet again.

When the table is larger than the ceiling, every method falls back to plain
DataFrame operations (aggregations and ordinary shuffle joins).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardline.sources.local import local_frame

# Decision labels of the sheets.
NO_MAPPING = "NO MAPPING"
UNSURE = "UNSURE"
MAPPED_ELSEWHERE = "MAPPED ELSEWHERE"
SPECIAL_CASE = "SPECIAL CASE"
ALREADY_MAPPED = "ALREADY MAPPED"
NOT_AVAILABLE = "NOT AVAILABLE"
TO_MAP_ELSEWHERE = "TO MAP, ELSEWHERE"
TO_MAP_AS_IS = "TO MAP, AS IS"
TO_MAP_CONVERT_UOM = "TO MAP, CONVERT UOM"

DEFAULT_MAX_ROWS = 200_000


def not_in_or_null(col: Column, values: Iterable[str]) -> Column:
    """``col`` is null or not one of ``values`` (a missing label excludes nothing)."""
    return col.isNull() | ~col.isin(list(values))


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str = "sheet_row") -> DataFrame:
    """One row per key: the row with the largest ``order_col`` (later rows win).

    A two-level aggregate (``max_by`` over a struct), so it runs with partial
    aggregation and needs no window.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*others), F.col(order_col)).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*keys, "_latest.*")


class CodeMap:
    """The mapping sheets of one ``code_map`` DataFrame."""

    def __init__(self, df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS):
        self.df = df
        self.max_rows = max_rows
        self._rows: list[Row] | None = None
        self._checked = False
        self._local: DataFrame | None = None

    # -- the size bound -----------------------------------------------------------
    def _collect(self) -> None:
        if not self._checked:
            rows = self.df.limit(self.max_rows + 1).collect()
            self._rows = rows if len(rows) <= self.max_rows else None
            self._checked = True

    @property
    def small(self) -> bool:
        """Whether the table is within the row ceiling (checked once)."""
        self._collect()
        return self._rows is not None

    def _local_df(self) -> DataFrame:
        if self._local is None:
            self._local = local_frame(self.df.sparkSession, self._rows, self.df.schema)
        return self._local

    def _source(self) -> DataFrame:
        """The sheet rows as a local relation when small, else the table itself."""
        return self._local_df() if self.small else self.df

    def _rows_where(self, cond: Column) -> list[Row]:
        """Rows of the (small) table matching ``cond``; filters over a local
        relation are evaluated while planning, without a job."""
        return self._local_df().where(cond).collect()

    def _latest_local(self, rows: list[Row], key: str) -> DataFrame:
        best: dict = {}
        for r in rows:
            k = r[key]
            if k not in best or r["sheet_row"] > best[k]["sheet_row"]:
                best[k] = r
        return local_frame(self.df.sparkSession, list(best.values()), self.df.schema)

    def hinted(self, df: DataFrame) -> DataFrame:
        """``df``, made from the sheets, marked for broadcast when their size bound holds."""
        return F.broadcast(df) if self.small else df

    # -- sheets -------------------------------------------------------------------
    def sheet(self, name: str) -> DataFrame:
        return self._source().where(F.col("sheet") == F.lit(name))

    def item_rows(self, name: str, where: Column | None = None) -> DataFrame:
        rows = self.sheet(name).where(F.col("itemid").isNotNull())
        return rows.where(where) if where is not None else rows

    def _cond(self, name: str, key: str, where: Column | None) -> Column:
        cond = (F.col("sheet") == F.lit(name)) & F.col(key).isNotNull()
        return cond & where if where is not None else cond

    def item_ids(self, name: str, where: Column | None = None) -> list[int]:
        """Distinct item ids of a sheet (optionally filtered), for filters that reach the scans.

        From a table beyond the row ceiling only the ids are collected.
        """
        if not self.small:
            return sorted(int(r["itemid"]) for r in self.item_rows(name, where).select("itemid").distinct().collect())
        return sorted({int(r["itemid"]) for r in self._rows_where(self._cond(name, "itemid", where))})

    def events_named(self, events: DataFrame, name: str, categories: Iterable[str]) -> DataFrame:
        """Events of the items that a sheet lists under one of ``categories``, by a filter that reaches the scan.

        Narrows the input of a builder of which only some categories are needed.
        """
        return events.where(F.col("itemid").isin(self.item_ids(name, F.col("category").isin(list(categories)))))

    def latest_items(self, name: str, where: Column | None = None) -> DataFrame:
        """Per item id of a sheet the latest row (after ``where``), ready to broadcast."""
        if self.small:
            return self._latest_local(self._rows_where(self._cond(name, "itemid", where)), "itemid")
        return latest_per_key(self.item_rows(name, where), "itemid")

    def source_codes(self, name: str) -> list[str]:
        """Distinct text keys of a sheet."""
        if not self.small:
            codes = self.sheet(name).where(F.col("source_code").isNotNull()).select("source_code")
            return sorted(r["source_code"] for r in codes.distinct().collect())
        return sorted({r["source_code"] for r in self._rows_where(self._cond(name, "source_code", None))})

    # -- text lookups -------------------------------------------------------------
    def lookup_table(self, name: str, key: str = "source_code", where: Column | None = None) -> DataFrame:
        if self.small:
            return self._latest_local(self._rows_where(self._cond(name, key, where)), key)
        rows = self.sheet(name).where(F.col(key).isNotNull())
        if where is not None:
            rows = rows.where(where)
        return latest_per_key(rows, key)

    def lookup(self, df: DataFrame, on: Column | str, sheet: str, values: dict[str, str],
               key: str = "source_code") -> DataFrame:
        """Left-join the latest sheet row whose ``key`` equals ``on`` exactly.

        ``values`` maps output column name -> sheet column. Unknown or null keys
        give nulls. Text is compared exactly (case and spaces matter).
        """
        on_col = F.col(on) if isinstance(on, str) else on
        tag = f"_lk_{sheet}_{'_'.join(values)}"
        table = self.lookup_table(sheet, key).select(
            F.col(key).alias(f"{tag}_key"),
            *[F.col(src).alias(out) for out, src in values.items()],
        )
        joined = df.join(self.hinted(table), on_col == F.col(f"{tag}_key"), "left")
        return joined.drop(f"{tag}_key")
