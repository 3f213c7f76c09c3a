"""Order statistics of large groups: exact ones spread over many tasks, approximate ones from samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import checkpoint_root

# Values sampled per group; the rank of a 0.5% quantile is then off by about 0.02% of the rows.
SAMPLE_SIZE = 200_000


def in_ranges(df: DataFrame, order: Sequence[str | Column], out_col: str = "_range") -> DataFrame:
    """Deal rows into consecutive ranges of ``order`` and number the ranges.

    Spark cuts the ranges by row counts, so they stay even whatever the values
    are: one extreme value does not push all others into one range. The number
    never decreases along ``order``. The rows are checkpointed, since another
    run of the same plan may cut the ranges elsewhere.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*order).withColumn(out_col, F.spark_partition_id()).checkpoint()


def exact_quantiles(rows: DataFrame, key: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row per ``key`` with exact quantiles of ``value``, named as in ``quantiles``.

    Interpolates between neighbours at ``q * (n - 1)``. Null keys and values do not count. Rows are
    first counted per value; running totals are then taken within even ranges
    of the values and shifted by the totals of the ranges below. No task holds
    all values of a group, however large the group is.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_rows"))
    dealt = in_ranges(counts, ["_key", "_value"])
    group = Window.partitionBy("_key")
    below = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy("_key", "_range").agg(F.sum("_rows").alias("_rows"))
              .select("_key", "_range", F.coalesce(F.sum("_rows").over(below), F.lit(0)).alias("_shift"),
                      F.sum("_rows").over(group).alias("_all")))
    so_far = F.sum("_rows").over(Window.partitionBy("_key", "_range").orderBy("_value"))
    placed = (dealt.withColumn("_end", so_far).join(shifts, ["_key", "_range"])
              .withColumn("_end", F.col("_end") + F.col("_shift")))

    def at(rank):
        return F.max(F.when((rank >= F.col("_end") - F.col("_rows")) & (rank < F.col("_end")), F.col("_value")))

    found = []
    for name, q in quantiles.items():
        position = F.lit(q) * (F.col("_all") - 1)
        low, high = at(F.floor(position)), at(F.ceil(position))
        found.append((low + (high - low) * F.max(position - F.floor(position))).alias(name))
    return placed.groupBy(F.col("_key").alias(key)).agg(*found)


def sampled_quantiles(rows: DataFrame, key: str, value: str, quantiles: dict[str, float], size: int = SAMPLE_SIZE) -> DataFrame:
    """:func:`exact_quantiles` from about ``size`` values of each ``key``, without moving any rows.

    For a bounded set of keys: their counts are sent to every task. Keys with up
    to ``size`` values come out exact. Rows are chosen by a hash of their
    contents, so the same rows give the same result.
    """
    rows = rows.where(F.col(value).isNotNull())
    counts = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_all"))
    chance = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.join(F.broadcast(counts), F.col(key) == F.col("_key")).where(chance * F.col("_all") < size)
    return chosen.groupBy(key).agg(*[F.percentile(value, F.lit(q)).alias(name) for name, q in quantiles.items()])
