"""Compare a Spark query with an independent DuckDB statement of its result.

Both results are normalised to comparable Python values (timestamps as epoch
microseconds, floats rounded) and compared as multisets of rows.
"""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

SQL_DIR = Path(__file__).resolve().parent.parent / "wardline" / "plans" / "sql"
SOURCE_TABLES = ("patients", "admissions", "icustays", "transfers", "d_items", "d_labitems", "code_map",
                 "chartevents", "labevents", "inputevents", "procedureevents", "d_items_added", "datetimeevents",
                 "ingredientevents")


def available_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def duckdb_rows(folder: str, sql: str, columns: list[str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    types = [str(t) for t in rel.types]
    out = []
    for r in rows:
        out.append(tuple(_norm_duck(r[i], types[i]) for i in idx))
    return out


def _micros(v) -> int:
    import datetime as dt
    epoch = dt.datetime(1970, 1, 1)
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    d = v - epoch
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def _norm_float(v: float):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return float(f"{float(v):.9g}")


def _norm_duck(v, typ: str):
    if v is None:
        return None
    if typ.startswith("TIMESTAMP"):
        return _micros(v)
    if isinstance(v, float):
        return _norm_float(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    sel = []
    for c in cols:
        t = df.schema[c].dataType
        if isinstance(t, TimestampType):
            sel.append(F.unix_micros(F.col(c)).alias(c))
        else:
            sel.append(F.col(c))
    out = []
    for r in df.select(*sel).collect():
        vals = []
        for v in r:
            if v is None:
                vals.append(None)
            elif isinstance(v, float):
                vals.append(_norm_float(v))
            elif hasattr(v, "year") and hasattr(v, "hour"):
                vals.append(_micros(v))
            elif isinstance(v, list):
                vals.append(tuple(v))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return out


def _key(row: tuple):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def multiset_diff(a: list[tuple], b: list[tuple]) -> tuple[list, list]:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = sorted((ca - cb).elements(), key=_key)
    only_b = sorted((cb - ca).elements(), key=_key)
    return only_a, only_b
