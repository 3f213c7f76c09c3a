"""Reproducible shuffle of a table into shards, without moving rows at random.

Rows are numbered in a stated order and the numbers are permuted by a Feistel
network. The permutation is a formula: shard and slot of any row number can be
computed anywhere, also later and without the table, and so can the row number
behind a slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.corpus import read_table, written

SHARDS = 24
ROUNDS = 6
# A number that lands outside the table is permuted again. Tables of up to 1,000 rows leave fewer
# numbers outside than this; for larger ones the chance to need more is below 10^-47.
WALKS = 32
_INDEX_BITS = 33  # a generated id holds the partition above this many bits of row index


def permuted(number: Column, count: int, seed: int = 1) -> Column:
    """The place of row ``number`` (0 to ``count`` - 1) in the shuffled order, each place taken once.

    A number is split into two digits of about equal range; round by round each
    digit is shifted by a hash of the other, which can be undone and so is a
    permutation. Results outside the table are permuted until they fall inside
    (cycle walking), which keeps it one.
    """
    high = max(1, isqrt(max(count - 1, 0)) + 1)
    low = max(1, -(-count // high))

    def shifted(digit: Column, by: Column, step: Column, size: int) -> Column:
        return F.pmod(digit + F.pmod(F.xxhash64(by, step, F.lit(seed)), F.lit(size)), F.lit(size))

    def once(n: Column) -> Column:
        digits = F.struct((n / low).cast("long").alias("h"), F.pmod(n, F.lit(low)).alias("l"))
        steps = F.sequence(F.lit(1), F.lit(2 * ROUNDS))

        def turn(d: Column, step: Column) -> Column:
            odd = step % 2 == 1
            return F.struct(F.when(odd, shifted(d["h"], d["l"], step, high)).otherwise(d["h"]).alias("h"),
                            F.when(odd, d["l"]).otherwise(shifted(d["l"], d["h"], step, low)).alias("l"))

        return F.aggregate(steps, digits, turn, lambda d: d["h"] * low + d["l"])

    inside = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), once(number.cast("long")),
                         lambda n, _: F.when(n < count, n).otherwise(once(n)))
    return F.when(inside < count, inside).otherwise(F.raise_error(F.lit("no place found inside the table")).cast("long"))


def numbered(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """``df`` with ``row_number`` from 0 in ``order``, and the number of rows.

    Rows that are equal in ``order`` may take each other's numbers. Rows are sorted
    into ranges once; the number is the row's index in its range plus the rows
    of the ranges before, of which there is one per partition.
    """
    placed = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()),
                     "numbered")
    part = F.shiftright("_id", _INDEX_BITS)
    sizes = placed.groupBy(part.alias("_part")).count().withColumn(
        "_before", F.sum("count").over(Window.orderBy("_part")) - F.col("count"))
    sizes = written(sizes, "ranges")
    count = sizes.agg(F.sum("count")).first()[0] or 0
    index = F.col("_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    rows = placed.join(F.broadcast(sizes), part == F.col("_part")).withColumn("row_number", F.col("_before") + index)
    return rows.drop("_id", "_part", "count", "_before"), count


def sharded(df: DataFrame, order: Sequence[str], shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) in a random order.

    Shards differ by at most one row. The same rows, ``order`` and ``seed`` give the
    same places, however the table is partitioned. Nulls sort first, repeated
    rows take a place each, and an empty table stays empty. Columns of ``df``
    named ``row_number``, ``shard`` or ``slot`` are replaced.
    """
    rows, count = numbered(df.drop("row_number", "shard", "slot"), order)
    place = rows.withColumn("_place", permuted(F.col("row_number"), count, seed))
    return place.withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int")).withColumn(
        "slot", F.floor(F.col("_place") / shards).cast("long")).drop("_place")


def write_shards(df: DataFrame, folder: str, order: Sequence[str], shards: int = SHARDS, seed: int = 1) -> None:
    """Write ``df`` as one folder of Parquet files per shard, rows in the order of their slots.

    Tasks take ranges of slots, so a shard may be larger than one task holds; its
    files, read in the order of their names, give the slots in order.
    """
    rows = sharded(df, order, shards, seed)
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def shards_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in shards of equal row counts, with the size and checksum of their texts."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                                                       F.crc32(text).alias("text_crc32"))
    return sharded(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
