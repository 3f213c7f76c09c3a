"""Order-dependent operators over entity time lines, written to stay balanced
when one entity (a long-stay admission) holds a large share of the rows.

A plain ``Window.partitionBy(entity)`` puts all rows of an entity into one
task. The operators here partition by entity *and* a time bucket, and repair
the bucket edges from a per-bucket summary (one row per entity and bucket),
so task size is bounded by the bucket width rather than by the entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import shared

EPOCH = "1970-01-01"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def day_bucket(ts: Column | str, days: int = 1) -> Column:
    """Integer bucket of ``days`` calendar days of a timestamp (monotone in time)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.datediff(F.to_date(t), F.lit(EPOCH)) / F.lit(days)).cast("long")


def shift_seconds(ts: Column | str, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds (works for NTZ and UTC timestamps)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return t + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds).cast("decimal(18,6)"))


def _entity(keys: Sequence[str]) -> Column:
    """The key columns as one struct: struct equality treats null fields as
    equal, so one expression serves as window partition key and plain
    equi-join key (the join can then reuse the window's partitioning)."""
    return F.struct(*[F.col(k) for k in keys])


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      bucket: Column, columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach the values of the immediately preceding row per ``keys``.

    ``order`` must be a total order within a key, and ``bucket`` a value that
    never decreases along it (for example :func:`day_bucket` of the leading
    time column). Rows are windowed per (key, bucket); the first row of each
    bucket takes the last row of the nearest earlier non-empty bucket of its
    key, found from a one-row-per-bucket summary. The result equals
    ``lag(...) over (partition by keys order by order)``.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in columns])
    order_cols = _cols(order)
    d = shared(df.withColumn("_ent", _entity(keys)).withColumn("_bkt", bucket))
    within = Window.partitionBy("_ent", "_bkt").orderBy(*order_cols)
    d = d.withColumn("_prev_in", F.lag(packed).over(within))
    tails = d.groupBy("_ent", "_bkt").agg(F.max_by(packed, F.struct(*order_cols)).alias("_tail"))
    across = Window.partitionBy("_ent").orderBy("_bkt")
    tails = tails.select(F.col("_ent").alias("_t_ent"), F.col("_bkt").alias("_t_bkt"),
                         F.lag("_tail").over(across).alias("_prev_tail"))
    joined = d.join(tails, (d["_ent"] == tails["_t_ent"]) & (d["_bkt"] == tails["_t_bkt"]), "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_tail"))
    return joined.select(*[F.col(c) for c in df.columns], *[prev[c].alias(f"{prefix}{c}") for c in columns])


def next_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  bucket: Column, columns: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Attach the values of the immediately following row per ``keys``
    (``lead``), windowed per (key, bucket) like :func:`previous_in_order`; the
    last row of a bucket takes the first row of the next non-empty bucket."""
    packed = F.struct(*[F.col(c).alias(c) for c in columns])
    order_cols = _cols(order)
    d = shared(df.withColumn("_ent", _entity(keys)).withColumn("_bkt", bucket))
    within = Window.partitionBy("_ent", "_bkt").orderBy(*order_cols)
    d = d.withColumn("_next_in", F.lead(packed).over(within))
    heads = d.groupBy("_ent", "_bkt").agg(F.min_by(packed, F.struct(*order_cols)).alias("_head"))
    across = Window.partitionBy("_ent").orderBy("_bkt")
    heads = heads.select(F.col("_ent").alias("_h_ent"), F.col("_bkt").alias("_h_bkt"),
                         F.lead("_head").over(across).alias("_next_head"))
    joined = d.join(heads, (d["_ent"] == heads["_h_ent"]) & (d["_bkt"] == heads["_h_bkt"]), "left")
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_head"))
    return joined.select(*[F.col(c) for c in df.columns], *[nxt[c].alias(f"{prefix}{c}") for c in columns])


def sequence_number(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column,
                    out_col: str = "seq") -> DataFrame:
    """1-based position of each row in ``order`` per ``keys`` (``row_number``).

    Numbered per (key, bucket), then shifted by the row count of the key's
    earlier buckets, taken from a one-row-per-bucket summary.
    """
    order_cols = _cols(order)
    d = shared(df.withColumn("_ent", _entity(keys)).withColumn("_bkt", bucket))
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy("_ent", "_bkt").orderBy(*order_cols)))
    counts = d.groupBy("_ent", "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_ent").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_ent").alias("_c_ent"), F.col("_bkt").alias("_c_bkt"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = d.join(offsets, (d["_ent"] == offsets["_c_ent"]) & (d["_bkt"] == offsets["_c_bkt"]), "left")
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_off") + F.col("_rn")).cast("long").alias(out_col))


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column, value: Column,
            out_col: str, how: str = "sum", before: bool = False) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` over each row and the earlier ones of its ``keys``
    (with ``before``: over the earlier ones only; null, or 0 for a sum, if there are none).

    Accumulated per (key, bucket), then combined with what the key's earlier
    buckets amount to, taken from a one-row-per-bucket summary.
    """
    add = {"sum": F.sum, "max": F.max}[how]
    d = shared(df.withColumn("_ent", _entity(keys)).withColumn("_bkt", bucket).withColumn("_val", value))
    within = Window.partitionBy("_ent", "_bkt").orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow)
    d = d.withColumn("_here", add("_val").over(within))
    earlier = Window.partitionBy("_ent").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = d.groupBy("_ent", "_bkt").agg(add("_val").alias("_all")).select(
        F.col("_ent").alias("_e_ent"), F.col("_bkt").alias("_e_bkt"), add("_all").over(earlier).alias("_carried"))
    joined = d.join(carried, (d["_ent"] == carried["_e_ent"]) & (d["_bkt"] == carried["_e_bkt"]), "left")
    if how == "max":
        total = F.greatest("_here", "_carried")
    else:
        total = F.coalesce("_here", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return joined.select(*[F.col(c) for c in df.columns], total.alias(out_col))


def sticky_flag(df: DataFrame, keys: Sequence[str], order_col: str, flag: Column, out_col: str) -> DataFrame:
    """``out_col`` is true from the first row (by ``order_col``) where ``flag`` holds,
    onward, per key; false before it and for keys where it never holds.

    Computed as a per-key onset (a partial aggregate) joined back, so no
    entity is sorted in a single task.
    """
    d = shared(df.withColumn("_ent", _entity(keys)))
    onset = (d.where(flag).groupBy("_ent").agg(F.min(order_col).alias("_onset"))
             .select(F.col("_ent").alias("_o_ent"), "_onset"))
    joined = d.join(onset, d["_ent"] == onset["_o_ent"], "left")
    return joined.select(*[d[c] for c in df.columns],
                         F.coalesce(F.col(order_col) >= F.col("_onset"), F.lit(False)).alias(out_col))
