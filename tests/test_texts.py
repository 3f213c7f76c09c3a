"""Ranked texts: the few commonest and all of them agree, whatever the size of a group."""

from wardline.plans.texts import ranked_texts


def test_all_ranks_and_the_first_few(spark):
    counts = spark.range(3000).selectExpr("id % 2 AS g", "concat('text ', id) AS text", "(id * 7919) % 50 AS n_rows")
    want = {}
    for g in (0, 1):
        rows = sorted((-(i * 7919 % 50), f"text {i}") for i in range(3000) if i % 2 == g)
        want.update({(g, text): rank for rank, (_, text) in enumerate(rows, 1)})
    assert {(r["g"], r["text"]): r["text_rank"] for r in ranked_texts(counts, ["g"]).collect()} == want
    for k in (5, 1200):
        assert {(r["g"], r["text"]): r["text_rank"] for r in ranked_texts(counts, ["g"], k).collect()} == {
            t: rank for t, rank in want.items() if rank <= k}
