"""Counts, spans and digests of the whole-table jobs equal a plain version written row by row.

All texts, secrets included, are made up for the tests.
"""

import random
import re
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from wardline.llm.exact_substrings import repeated_substrings_job
from wardline.llm.likeness import compare_with_edits_job
from wardline.llm.repeated_passages import repeated_passages_job
from wardline.llm.secrets import secrets_job
from wardline.llm.simhash import near_duplicate_groups_job

SPACE = re.compile(rb"[^\x20\x09-\x0D]+")
PARTS = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ":", " ", "  ", '"', "'", "abc12", "x/+9=.-_", "AKIA",
         "ABCDEFGH01234567", "0123456789abcdef", "deadbeef", "é", "😀", "\n", "ab", "https://host/x?"]


@pytest.fixture(scope="module")
def docs():
    rnd = random.Random(3)
    words = ["alpha", "Beta", "gamma", "dél", "日本", "x"]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(0, 150))) for _ in range(40)]
    texts += [t[rnd.randint(0, 20):] + rnd.choice(texts[:40]) for t in texts]
    texts += ["".join(rnd.choices(PARTS, k=rnd.randint(1, 60))) for _ in range(300)]
    texts += [texts[3], texts[3].upper(), None, "", " \t\n", "lonely", "a\x0bb c d", "long " * 30_000]
    ids = rnd.sample(range(10_000), len(texts))
    return dict(zip(ids, texts))


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def covered(docs, units, length, same_document):
    """Per document its units and, for each, whether an earlier window covers it."""
    seen, out = {}, {}
    for key in sorted(docs):
        parts = units((docs[key] or "").encode())
        gone = bytearray(len(parts))
        for start in range(len(parts) - length + 1):
            window = hash(tuple(parts[start:start + length]) if isinstance(parts, list) else parts[start:start + length])
            first = seen.setdefault(window, (key, start))
            if first[0] != key or same_document and first[1] != start:
                gone[start:start + length] = b"\1" * length
        out[key] = parts, bytes(gone)
    return out


def rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_repeated_strings(spark, docs, folder):
    want = {key: (len(data), sum(gone), len(re.findall(b"\1+", gone)), digest(bytes(b for b, g in zip(data, gone) if not g)))
            for key, (data, gone) in covered(docs, bytes, 100, True).items()}
    assert rows(repeated_substrings_job(spark, folder)) == want


def test_repeated_passages(spark, docs, folder):
    want = {key: (len(words), sum(gone), digest(b" ".join(w for w, g in zip(words, gone) if not g)))
            for key, (words, gone) in covered(docs, SPACE.findall, 50, False).items()}
    assert rows(repeated_passages_job(spark, folder)) == want


def test_fingerprints(spark, docs, folder):
    def fingerprint(text):
        words = SPACE.findall((text or "").encode().lower())
        size = min(3, len(words))
        hashes = [xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    got = rows(near_duplicate_groups_job(spark, folder))
    assert {key: value[0] for key, value in got.items()} == {key: fingerprint(text) for key, text in docs.items()}


def test_edited_texts(spark, docs, folder):
    order = sorted(docs)
    want = {}
    for key, following in zip(order, order[1:] + order[:1]):
        text, other = docs[key] or "", docs[following] or ""
        half = len(text) // 2
        want[key] = len(text), digest((text[:len(text) - half] + other[:half]).encode())
    assert {key: value[:2] for key, value in rows(compare_with_edits_job(spark, folder)).items()} == want


def test_secret_spans(spark, docs, folder):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want = {}
    for key, text in docs.items():
        text = text or ""
        found = [[m.span() for m in assign.finditer(text) if len(m[2]) >= 6],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        listed = sorted((start, order, end) for order, spans in enumerate(found) for start, end in spans)
        written = ",".join(f"{('assign', 'access', 'hex')[order]}:{start}:{end}" for start, order, end in listed)
        want[key] = *map(len, found), digest(written.encode())
    assert sum(w[0] > 0 for w in want.values()) > 20 and any(w[1] for w in want.values()) and any(w[2] for w in want.values())
    assert {key: value[:4] for key, value in rows(secrets_job(spark, folder)).items()} == want
