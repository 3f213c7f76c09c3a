"""Joins: one-to-one merges with guards, provenance-tagged merges and
time-interval (range) joins.

The interval join pairs points with intervals of the same entity when
``start - buffer <= t <= end + buffer``. A plain equi-join on the entity with a
range residual is quadratic per entity and puts a long-stay entity into one
task; here each interval is replicated into the day buckets it covers and the
equi-join runs on (entity, bucket). Each point lives in exactly one bucket, so
each matching pair is produced exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.temporal import day_bucket, shift_seconds


def guard_unique(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Aggregate ``df`` to one row per key, failing the job if a key repeats.

    The check sits in a filter predicate, so it cannot be pruned away.
    """
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                *[F.first(c).alias(c) for c in others])
    check = F.when(F.col("_n") > 1,
                   F.raise_error(F.concat(F.lit(f"{what}: key repeats: "),
                                          F.to_json(F.struct(*[F.col(k) for k in keys])))))
    return agg.where(check.isNull()).select(*keys, *others)


def merge_with_provenance(left: DataFrame, right: DataFrame, keys: Sequence[str],
                          side_col: str = "side") -> DataFrame:
    """Full outer join on ``keys`` with a ``left_only`` / ``right_only`` / ``both`` tag."""
    lm = left.withColumn("_in_left", F.lit(True))
    rm = right.withColumn("_in_right", F.lit(True))
    joined = lm.join(rm, list(keys), "full")
    side = (F.when(F.col("_in_left") & F.col("_in_right"), "both")
            .when(F.col("_in_left"), "left_only").otherwise("right_only"))
    return joined.withColumn(side_col, side).drop("_in_left", "_in_right")


def interval_buckets(intervals: DataFrame, start: str, end: str, buffer_seconds: int,
                     bucket_days: int = 1) -> DataFrame:
    """Replicate each interval into every day bucket its buffered span touches."""
    lo = day_bucket(shift_seconds(start, -buffer_seconds), bucket_days)
    hi = day_bucket(shift_seconds(end, buffer_seconds), bucket_days)
    return intervals.withColumn("_bkt", F.explode(F.sequence(lo, F.greatest(lo, hi))))


def interval_match_condition(point_time: Column, start: Column, end: Column, buffer_seconds: int) -> Column:
    return ((shift_seconds(start, -buffer_seconds) <= point_time)
            & (point_time <= shift_seconds(end, buffer_seconds)))


def interval_join(points: DataFrame, intervals: DataFrame, key: str, point_time: str,
                  start: str, end: str, buffer_seconds: int = 3600, how: str = "inner",
                  bucket_days: int = 1) -> DataFrame:
    """Join points to intervals of the same non-null ``key`` within the buffer.

    ``how`` is ``inner`` (one row per matching pair), ``left_semi`` or
    ``left_anti`` (points with / without a matching interval). Column names of
    the two sides must not collide except for ``key``.
    """
    ib = interval_buckets(intervals.where(F.col(key).isNotNull()), start, end, buffer_seconds, bucket_days)
    ib = ib.withColumnRenamed(key, "_ikey")
    pb = points.withColumn("_pbkt", day_bucket(point_time, bucket_days))
    cond = ((pb[key] == ib["_ikey"]) & (pb["_pbkt"] == ib["_bkt"])
            & interval_match_condition(pb[point_time], ib[start], ib[end], buffer_seconds))
    if how in ("left_semi", "left_anti"):
        return pb.join(ib, cond, how).drop("_pbkt")
    joined = pb.join(ib, cond, "inner")
    return joined.drop("_pbkt", "_bkt", "_ikey")


def intervals_with_match(intervals: DataFrame, points: DataFrame, key: str, point_time: str,
                         start: str, end: str, id_col: str, buffer_seconds: int = 3600,
                         bucket_days: int = 1) -> DataFrame:
    """Distinct ``id_col`` of the intervals that contain at least one point."""
    ib = interval_buckets(intervals.where(F.col(key).isNotNull()), start, end, buffer_seconds, bucket_days)
    pts = (points.where(F.col(key).isNotNull())
           .select(F.col(key).alias("_pkey"), F.col(point_time).alias("_pt"))
           .withColumn("_pbkt", day_bucket("_pt", bucket_days)))
    cond = ((ib[key] == pts["_pkey"]) & (ib["_bkt"] == pts["_pbkt"])
            & interval_match_condition(pts["_pt"], ib[start], ib[end], buffer_seconds))
    return ib.join(pts, cond, "left_semi").select(id_col).distinct()


def overlap_join(left: DataFrame, right: DataFrame, key: str, left_span: tuple[str, str], right_span: tuple[str, str],
                 buffer_seconds: int = 0) -> DataFrame:
    """Pairs of intervals of the same ``key`` that overlap or lie at most ``buffer_seconds`` apart, each once.

    Both sides are copied into the days they cover and joined on (key, day);
    of the days a pair shares, only the first counts. Other column names of
    the two sides must not collide.
    """
    (ls, le), (rs, re) = left_span, right_span
    lb = interval_buckets(left.where(F.col(key).isNotNull()), ls, le, buffer_seconds)
    rb = interval_buckets(right, rs, re, 0).withColumnRenamed("_bkt", "_rbkt").withColumnRenamed(key, "_rkey")
    first_shared = F.greatest(day_bucket(shift_seconds(ls, -buffer_seconds)), day_bucket(rs))
    near = (shift_seconds(ls, -buffer_seconds) <= F.col(re)) & (F.col(rs) <= shift_seconds(le, buffer_seconds))
    pairs = lb.join(rb, (F.col(key) == F.col("_rkey")) & (F.col("_bkt") == F.col("_rbkt")) & (F.col("_bkt") == first_shared) & near)
    return pairs.drop("_bkt", "_rbkt", "_rkey")


def with_unmatched(pairs: DataFrame, rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """``pairs`` of an interval join and each row of ``rows`` that is in no pair, once, with nulls for the other side.

    Makes an inner interval join an outer one: however many days a row was
    copied to, it is missing as a whole or not at all. ``ids`` name a row.
    """
    found = pairs.select(*[F.col(c).alias(f"_found_{c}") for c in ids]).distinct()
    alone = rows.join(found, [F.col(c).eqNullSafe(F.col(f"_found_{c}")) for c in ids], "left_anti")
    return pairs.unionByName(alone, allowMissingColumns=True)
