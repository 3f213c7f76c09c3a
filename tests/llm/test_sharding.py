"""The shuffle is a permutation at every size, and shards are even, gapless and reproducible."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wardline.llm.sharding import permuted, sharded, write_shards


@pytest.mark.parametrize("count", [1, 2, 3, 5, 10, 17, 26, 101, 1000, 1001, 20_001])
def test_every_place_is_taken_once(spark, count):
    places = [r[0] for r in spark.range(count).select(permuted(F.col("id"), count)).collect()]
    assert sorted(places) == list(range(count))
    if count > 100:  # neighbours do not stay together
        assert sum(abs(a - b) < 3 for a, b in zip(places, places[1:])) < 0.1 * count


def test_shards(spark):
    rows = [(i * i, f"text {i}") for i in range(1000)] + [(None, "a"), (None, None), (4, "text 2"), (4, "text 2")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("clash"))
    first = sharded(table.repartition(7), ["doc_id", "text"], 24).collect()
    slots = defaultdict(list)
    for r in first:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(24)) and {len(s) for s in slots.values()} == {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r["doc_id"], r["text"]) for r in first) == Counter(rows)
    again = sharded(table.repartition(3), ["doc_id", "text"], 24).collect()
    assert Counter(again) == Counter(first)
    assert Counter(sharded(table, ["doc_id", "text"], 24, seed=2).collect()) != Counter(first)


def test_written_shards_and_empty_tables(spark, scratch):
    table = spark.range(100).withColumnRenamed("id", "doc_id")
    write_shards(table, f"{scratch}/shards", ["doc_id"], 8)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(r["doc_id"] for r in back.collect()) == list(range(100)) and back.select("shard").distinct().count() == 8
    assert sharded(table.limit(0), ["doc_id"]).collect() == []


def test_one_shard_may_take_many_files(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_shards(spark.range(1000).withColumnRenamed("id", "doc_id"), f"{scratch}/shards", ["doc_id"], 2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for shard in (0, 1):
        files = sorted(Path(f"{scratch}/shards/shard={shard}").glob("*.parquet"))
        assert len(files) > 1
        assert [slot for f in files for slot in pq.ParquetFile(f).read(["slot"])["slot"].to_pylist()] == list(range(500))
