"""Duplicate detection and conflict resolution.

Pandas-style "keep the first" depends on row order, which a distributed table
does not have; every operator here therefore takes an explicit order. Where a
single survivor per key is wanted, the operators use an aggregate
(``min_by`` over a struct) rather than a window: aggregates combine map-side,
so a key holding a large share of the rows does not end up buffered in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def find_duplicates(df: DataFrame, keys: Sequence[str], count_col: str = "group_rows") -> DataFrame:
    """Every row whose key occurs more than once, with the size of its group.

    Nulls compare equal. Only the keys are counted; the few that repeat are then
    joined to the rows, so Spark can drop most rows before it shuffles them.
    """
    key = F.struct(*[F.col(k) for k in keys])
    repeated = df.groupBy(key.alias("_repeated")).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
    return df.join(repeated, key == F.col("_repeated")).select(*df.columns, count_col)


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per key (nulls equal): the first by ``order``, or any when none is given."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    payload = F.struct(*[F.col(c) for c in others])
    if order:
        ordering = F.struct(*_cols(order))
        picked = F.min_by(payload, ordering)
    else:
        picked = F.first(payload)
    return df.groupBy(*keys).agg(picked.alias("_kept")).select(*keys, "_kept.*").select(*df.columns)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per key by an explicit order (alias of :func:`keep_one_per_key`)."""
    return keep_one_per_key(df, keys, order)


def dedup_drop_null_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """In a group of repeated keys drop every row whose ``value`` is null.

    Rows alone on their key are kept even when null; a group holding only
    nulls disappears entirely.
    """
    w = Window.partitionBy(*keys)
    return (df.withColumn("_n", F.count(F.lit(1)).over(w))
            .where((F.col("_n") == 1) | F.col(value).isNotNull())
            .drop("_n"))


def dedup_within_tolerance(df: DataFrame, keys: Sequence[str], value: str, label: str,
                           order: Sequence[str | Column], tolerance: float = 0.1) -> DataFrame:
    """For a key with exactly two rows whose values are within ``tolerance``
    (``|a - b| / max(a, b) <= tolerance``), keep the row with the longer label
    (the first by ``order`` on a tie). Two zeros are not close; other groups
    are left as they are.
    """
    w = Window.partitionBy(*keys)
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    close = F.coalesce(
        F.try_divide(F.abs(hi - lo), F.greatest(F.abs(hi), F.abs(lo))) <= F.lit(tolerance),
        F.lit(False))
    ranked = Window.partitionBy(*keys).orderBy(F.length(F.col(label)).desc_nulls_last(), *_cols(order))
    return (df.withColumn("_n", F.count(F.lit(1)).over(w))
            .withColumn("_nv", F.count(F.col(value)).over(w))
            .withColumn("_close", close)
            .withColumn("_rank", F.row_number().over(ranked))
            .where(~((F.col("_n") == 2) & (F.col("_nv") == 2) & F.col("_close")) | (F.col("_rank") == 1))
            .drop("_n", "_nv", "_close", "_rank"))


def rank_by_list(col: Column, ranking: Sequence[str]) -> Column:
    """1-based position of ``col`` in ``ranking``; values not listed rank last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in ranking]), col)
    return F.when(col.isNull() | (pos == 0), F.lit(len(ranking) + 1)).otherwise(pos).cast("int")


def prefer_informative(df: DataFrame, entity: Sequence[str], value: str, placeholders: Sequence[str]) -> DataFrame:
    """Distinct (entity, value) pairs, dropping placeholder values unless they are
    all the entity has. Nulls are ignored."""
    pairs = df.where(F.col(value).isNotNull()).select(*entity, value).distinct()
    is_placeholder = F.col(value).isin(list(placeholders))
    informative = (pairs.groupBy(*entity)
                   .agg(F.max((~is_placeholder).cast("int")).alias("_has_informative")))
    return (pairs.join(informative, list(entity), "inner")
            .where(~is_placeholder | (F.col("_has_informative") == 0))
            .select(*entity, value))
