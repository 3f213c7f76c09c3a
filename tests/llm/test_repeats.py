"""Repeated strings and passages equal a brute-force search; all texts are made up."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from wardline.llm import repeats
from wardline.llm.exact_substrings import remove_repeated_substrings
from wardline.llm.repeated_passages import remove_repeated_passages
from wardline.llm.suffix_order import suffix_order


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = ["the", "of", "éa", "thand", "on", "ß", "erring"]

    def text(n):
        return " ".join(rnd.choice(words) + str(rnd.randint(0, 3)) for _ in range(n))

    shared = [text(40), text(60), "ab " * 100, "x" * 250, text(25)]
    out = [(i, text(rnd.randint(0, 200))) for i in range(60)]
    for i in range(60, 250):
        out.append((i, text(rnd.randint(0, 50)) + "".join(rnd.choice(shared)[rnd.randint(0, 9):] + text(rnd.randint(0, 20))
                                                          for _ in range(rnd.randint(0, 3)))))
    out += [(i + 300, out[i][1]) for i in range(80, 110)] + [(500, None), (501, "")]
    rnd.shuffle(out)
    return out


def removed(rows, length, split, joiner, same_document):
    first, out = {}, {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        units = split((text or "").encode())
        for s in range(len(units) - length + 1):
            first.setdefault(tuple(units[s:s + length]), (key, s if same_document else 0))
    for key, text in rows:
        units = split((text or "").encode())
        gone = bytearray(len(units))
        for s in range(len(units) - length + 1):
            if first[tuple(units[s:s + length])] < (key, s if same_document else 0):
                gone[s:s + length] = b"\1" * length
        kept = joiner(u for u, g in zip(units, gone) if not g)
        out[key] = (len(units), sum(gone), sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("spread_above", [500, 2])
def test_strings(spark, rows, spread_above):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = remove_repeated_substrings(docs, 100, spread_above).selectExpr(
        "doc_id", "n_bytes", "aggregate(runs, 0L, (n, r) -> n + r.end - r.start)", "sha2(kept, 256)")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == removed(rows, 100, lambda b: b, bytes, True)


@pytest.mark.parametrize("spread_above", [500, 2])
def test_passages(spark, rows, spread_above):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = remove_repeated_passages(docs, 20, spread_above).selectExpr(
        "doc_id", "n_words", "aggregate(runs, 0L, (n, r) -> n + r.end - r.start)", "sha2(kept, 256)")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == removed(rows, 20, bytes.split, b" ".join, False)


def test_odd_rows(spark):
    long = "q" + "".join(chr(97 + i % 23) for i in range(300))
    docs = spark.createDataFrame([(None, long, 1), (1, long, 2), (1, long, 3), (2, "", 4)], "doc_id long, text string, runs int")
    sizes = sorted((r["doc_id"] or 0, r["n_bytes"], len(r["kept"])) for r in remove_repeated_substrings(docs).collect())
    assert sizes[1][1:] == sizes[2][1:] == (301, 0) and sizes[3] == (2, 0, 0)  # repeats of the row without an id
    assert sizes[0][2] < 301  # its own repetition
    assert remove_repeated_substrings(docs.limit(0)).count() == remove_repeated_passages(docs.limit(0)).count() == 0


def test_suffix_order_is_the_order_of_the_strings():
    rnd = random.Random(8)
    parts = [bytes(rnd.choices(b"ab", k=60)) for _ in range(4)]
    text = b"".join(rnd.choices(parts, k=80)) + bytes(50)
    starts = np.array(rnd.sample(range(len(text) - 50), 2000))
    order, opens = suffix_order(text, starts, 50)
    strings = [text[s:s + 50] for s in starts[order]]
    assert strings == sorted(strings)
    assert opens.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]


def test_tables_end_where_a_route_ends(monkeypatch):
    monkeypatch.setattr(repeats, "HELD_BYTES", 400)
    rnd = random.Random(9)
    routes = sorted([rnd.randrange(-40, 40) for _ in range(1000)] + [7] * 500)
    batches = [pa.RecordBatch.from_pydict({"route": routes[i:i + 30]}) for i in range(0, 1500, 30)]
    tables = [t["route"].to_pylist() for t in repeats._whole_routes(iter(batches))]
    assert sum(tables, []) == routes and len(tables) > 10
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]) if a and b)
    assert list(repeats._whole_routes(iter([]))) == []
