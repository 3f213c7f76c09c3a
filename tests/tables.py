"""Build small source tables for tests from a few dictionaries per table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.catalog import source_schema
from wardline.sources.local import local_frame


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A source table with its declared schema; absent fields are null."""
    schema = source_schema(name)
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    return local_frame(spark, full, schema)


def code_map(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Mapping rows as (sheet, sheet_row, source_code, itemid, category, subcategory, label, decision)."""
    names = ["sheet", "sheet_row", "source_code", "itemid", "category", "subcategory", "label", "decision"]
    return table(spark, "code_map", [dict(zip(names, r)) for r in rows])
