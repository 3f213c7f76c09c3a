"""Long/wide reshaping over a fixed list of values.

Pivots take the list of values explicitly, so the output schema does not
depend on the data and a value that never occurs is still a (null) column.
Each pivot is one aggregation with one conditional aggregate per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _name(value) -> str:
    return str(value)


def pivot_first(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence,
                order: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per ``index``; per listed value of ``column`` the first ``value``
    by ``order`` (any one when no order is given); absent cells are null."""
    aggs = []
    for v in values:
        mine = F.col(column) == F.lit(v)
        if order:
            ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
            aggs.append(F.min_by(F.when(mine, F.col(value)), F.when(mine, ordering)).alias(_name(v)))
        else:
            aggs.append(F.first(F.when(mine, F.col(value)), ignorenulls=True).alias(_name(v)))
    return df.groupBy(*index).agg(*aggs)


def pivot_count(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence) -> DataFrame:
    """Per ``index`` and listed value, the number of non-null ``value`` cells (0 when none)."""
    aggs = [F.count(F.when(F.col(column) == F.lit(v), F.col(value))).alias(_name(v)) for v in values]
    return df.groupBy(*index).agg(*aggs)


def pivot_strict(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence) -> DataFrame:
    """Like :func:`pivot_first` but a cell holding more than one row fails the job.

    The check is part of the aggregation output filter, so it cannot be
    pruned away when the caller selects only some columns.
    """
    aggs = []
    checks = []
    for v in values:
        mine = F.col(column) == F.lit(v)
        aggs.append(F.first(F.when(mine, F.col(value)), ignorenulls=True).alias(_name(v)))
        aggs.append(F.count_if(mine).alias(f"_n_{_name(v)}"))
        checks.append(F.col(f"_n_{_name(v)}") > 1)
    out = df.groupBy(*index).agg(*aggs)
    repeated = checks[0]
    for c in checks[1:]:
        repeated = repeated | c
    guard = F.when(repeated, F.raise_error(F.concat(F.lit("repeated pivot cell at "),
                                                    F.to_json(F.struct(*[F.col(i) for i in index])))))
    return out.where(guard.isNull()).select(*index, *[_name(v) for v in values])


def melt(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "variable",
         value: str = "value", drop_nulls: bool = False) -> DataFrame:
    """Wide to long: one row per id and listed column. Null cells stay unless
    ``drop_nulls``."""
    long = df.unpivot(list(ids), list(columns), name, value)
    return long.where(F.col(value).isNotNull()) if drop_nulls else long


def melt_matching(df: DataFrame, ids: Sequence[str], pattern: str, exclude: Sequence[str] = (),
                  name: str = "variable", value: str = "value") -> DataFrame:
    """Unpivot the columns whose names match ``pattern`` (a regular expression),
    except ``exclude``; null cells go."""
    import re
    rx = re.compile(pattern)
    cols = [c for c in df.columns if rx.search(c) and c not in set(exclude) and c not in set(ids)]
    return melt(df, ids, cols, name, value, drop_nulls=True)
