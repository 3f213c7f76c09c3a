"""Benchmark items beyond one block are found as if there were a single one (texts made up for the test)."""

from wardline.llm import decontamination


def test_blocks_change_nothing(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"question {i * 7919} about the number {i * 104729} and its digits") for i in range(30)]
                                  + [(None, "an item without any number at all"), (90, None)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"before question {i * 7919} about the number {i * 104729} and its digits after") for i in range(0, 30, 3)]
                                 + [(100, "nothing to see"), (101, None)], "doc_id long, text string")
    whole = sorted(map(tuple, decontamination.find_leaks(docs, items).collect()))
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 7)
    assert sorted(map(tuple, decontamination.find_leaks(docs, items).collect())) == whole
    assert {(i, i, 1.0) for i in range(0, 30, 3)} <= set(whole)
