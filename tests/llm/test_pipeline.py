"""The pipeline keeps clean documents, with their columns, and acts on the others. Texts and secrets are made up."""

import random

import corpus_pipeline


def test_stages(spark, scratch):
    rnd = random.Random(8)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(300)]

    def text(n):
        return " ".join(rnd.choice(words) for _ in range(n))

    item = text(30)
    texts = [text(80) for _ in range(20)]
    rows = [(i, t, "en", len(t), i) for i, t in enumerate(texts)]
    rows += [(50, texts[3], None, len(texts[3]), 0), (51, "12 % 34", "en", 7, 0), (52, None, None, None, None), (4, texts[4], "en", len(texts[4]), 4),
             (53, f"{texts[5][:200]} {item} {texts[6][:200]}", "en", 1, 0), (54, f"{text(60)} password=hunter2hunter2 {text(9)}", "en", 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int, key int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema.names == ["doc_id", "text", "lang", "n_chars", "key"]
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(kept) == [*range(20), 54] and docs.count() == 21
    assert all(kept[i]["text"] == t for i, t in enumerate(texts))
    assert " [SECRET] " in kept[54]["text"] and kept[54]["n_chars"] == len(kept[54]["text"])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} == set(kept)
