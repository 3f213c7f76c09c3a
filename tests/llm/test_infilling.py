"""Fill-in-the-middle examples equal a plain version, text by text, and can be undone (all texts are made up)."""

import hashlib
import random
import re

from wardline.llm.infilling import rearrange_documents

SCHEMA = "doc_id long, text string, output int"  # the extra column shares a result's name


def one(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    h = hashlib.sha256(f"1:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, n)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_plain_version(spark):
    rng = random.Random(2)
    pieces = ["word", "Ab", " ", "\n", "é", "ß", "中文", "🙂", "<", "<P", ">", "S>", "<M", "1", "\r\n", "\x00", "٣"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([0, 1, 2, 5, 60]))) for _ in range(1500)]
    texts += [None, "", "<P>", "a<S>b", "x<M>", "<P", "P>", "<P><S><M>", "a" * 300_000, "中 b" * 900_000]  # the last is longer than a slice
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(5, texts[5], 7), (None, "no id at all", 7)]
    got = rearrange_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows)
    text_of = {i: t or "" for i, t, _ in rows}
    assert {"plain", "psm", "spm"} == {r["form"] for r in got}
    for r in got:
        text = text_of[r["doc_id"]]
        want = one(r["doc_id"], text)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == want
        assert r["output_sha256"] == hashlib.sha256(want[4].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark):
    assert rearrange_documents(spark.createDataFrame([], SCHEMA)).collect() == []
