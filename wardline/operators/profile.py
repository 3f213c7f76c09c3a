"""Generic profiling operators: frequencies, summaries, missing values and
histograms. All are aggregations that combine map-side; how the histogram's
per-group ranges are joined back is left to adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.clinical import exact_mean
from wardline.functions.text import frequency_string

def value_counts(df: DataFrame, columns: Sequence[str], dropna: bool = True) -> DataFrame:
    """Frequency of each combination of ``columns``, most frequent first."""
    rows = df
    if dropna:
        for c in columns:
            rows = rows.where(F.col(c).isNotNull())
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), *columns)


def numeric_summary(df: DataFrame, group: Sequence[str], value: str, median: bool = False) -> DataFrame:
    """Per group: count of values, min, mean (exact decimal sum) and max; the
    exact median too when asked (it buffers each group's distinct values)."""
    aggs = [F.count(F.col(value)).alias("n_values"), F.min(value).alias("value_min"),
            exact_mean(F.col(value)).alias("value_mean"), F.max(value).alias("value_max")]
    if median:
        aggs.append(F.median(value).alias("value_median"))
    return df.groupBy(*group).agg(*aggs)


def frequency_strings(df: DataFrame, group: Sequence[str], text: str, out: str = "top_values") -> DataFrame:
    """Per group ``'text: n, ...'`` over non-null, non-empty texts, by
    descending count then text. Counts are aggregated first, so the final
    aggregate sees each distinct text once."""
    counts = (df.where(F.col(text).isNotNull() & (F.col(text) != F.lit("")))
              .groupBy(*group, text).agg(F.count(F.lit(1)).alias("_n")))
    return counts.groupBy(*group).agg(frequency_string(text, "_n").alias(out))


def null_profile(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Missing count and rate per column (and group): one pass, then unpivot."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    per = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    long = per.unpivot([*group, "_rows"], list(columns), "column_name", "nulls")
    return long.select(*group, "column_name", F.col("_rows").cast("long").alias("rows"),
                       F.col("nulls").cast("long").alias("nulls"),
                       F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")).alias("null_rate"))


def histogram(df: DataFrame, group: Sequence[str], value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins per group between the group's min and max.

    bin = floor(bins * (v - lo) / (hi - lo)), capped at ``bins - 1`` (0 when
    hi = lo); groups with null keys are groups of their own.
    """
    if not group:
        raise ValueError("histogram needs at least one group column")
    rows = df.where(F.col(value).isNotNull())
    ranges = rows.groupBy(*group).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    r = ranges.select(*[F.col(g).alias(f"_r_{g}") for g in group], "lo", "hi")
    cond = [rows[g].eqNullSafe(r[f"_r_{g}"]) for g in group]
    j = rows.join(r, cond, "inner")
    width = F.col("hi") - F.col("lo")
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor(F.lit(float(bins)) * (F.col(value) - F.col("lo")) / width), F.lit(bins - 1))).cast("int")
    counted = j.withColumn("bin", b).groupBy(*group, "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(*group, "bin", (F.col("lo") + F.col("bin") * width / F.lit(float(bins))).alias("bin_low"),
                          (F.col("lo") + (F.col("bin") + 1) * width / F.lit(float(bins))).alias("bin_high"),
                          F.col("n").cast("long"))
