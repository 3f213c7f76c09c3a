"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "strip white space" (space, tab, line breaks, form feeds).
WHITESPACE = " \t\n\r\x0b\x0c"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (``trim`` alone keeps tabs)."""
    return F.btrim(c, F.lit(WHITESPACE))


def frequency_string(value: str, count: str) -> Column:
    """Aggregate ``'value: n, ...'`` by descending count, ties by value ascending.

    Apply over one row per distinct value (pre-aggregated counts), so the
    aggregate sees each value once.
    """
    return F.expr(f"listagg(concat({value}, ': ', cast({count} as string)), ', ') "
                  f"WITHIN GROUP (ORDER BY {count} DESC, {value})")
