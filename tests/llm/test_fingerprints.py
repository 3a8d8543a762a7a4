"""Order-sensitive fingerprints and the pairing of documents with the next one."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farewise.llm import fingerprints
from farewise.llm.fingerprints import (
    beside_next,
    compressed,
    edited_fingerprints_query,
    expanded,
    fingerprint,
    likeness,
    range_starts,
    with_fingerprints,
)
from farewise.llm.words import mix
from farewise.sources.tables import read_table


def plain_fingerprint(text):
    """The same values by plain loops: number the runs, pick, reorder, hash."""
    size = min(fingerprints.RUN, len(text))
    weights = [int(w) for w in fingerprints._WEIGHTS]
    mixed = {}

    def mix_one(x):
        if x not in mixed:
            mixed[x] = int(mix(np.array([x % (1 << 64)], dtype=np.uint64))[0])
        return mixed[x]

    runs, seen, numbered = [], Counter(), []
    for i in range(len(text) - size + 1):
        runs.append(mix_one((size + sum(ord(c) * w for c, w in zip(text[i:i + size], weights, strict=False))) % (1 << 64)))
        numbered.append(mix_one((runs[-1] + seen[runs[-1]]) % (1 << 64)) >> 32)
        seen[runs[-1]] += 1
    values = []
    for factor in fingerprints._FUNCTIONS[:, 0].tolist():
        picked = sorted(sorted(range(len(runs)), key=lambda i: (numbered[i] * factor % (1 << 32), i))[:fingerprints.PICKED])
        together = sum(runs[i] * w for i, w in zip(picked, weights[fingerprints.RUN:], strict=False))
        values.append(f"{mix_one(together % (1 << 64)) >> 48:04x}")
    return "".join(values)


def alike(a, b):
    return sum(a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4)) / fingerprints.VALUES


def test_fingerprint_equals_the_plain_method(monkeypatch):
    draw = random.Random(4)
    texts = ["a", "ab", "aaaaaaaaaaaa", "abcabcabcabcabc", "\U0001F600é文" * 7] + [
        "".join(draw.choices("abcd é文", k=draw.randint(1, 300))) for _ in range(20)]
    whole = [fingerprint(text) for text in texts]
    assert whole == [plain_fingerprint(text) for text in texts]
    monkeypatch.setattr(fingerprints, "_STEP", 7)  # long texts are read in steps
    assert [fingerprint(text) for text in texts] == whole


def test_order_counts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(600)]
    text, moved = " ".join(words), " ".join(words[300:] + words[:300])
    changed = " ".join(w if i % 100 else "new" for i, w in enumerate(words))
    other = " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(600))
    near = [alike(fingerprint(text), fingerprint(x)) for x in (text, changed, moved, other)]
    assert near[0] == 1 and near[1] > 0.7 and 0.2 < near[2] < 0.8 and near[3] < 0.1
    assert near[1] > near[2]


def test_fingerprints_of_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (2, "", "x"), (None, "ab", "x"), (3, "ab", None), (4, "long " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = with_fingerprints(docs)
    assert found.columns == ["doc_id", "text", "fingerprint"]
    assert Counter((r["doc_id"], r["text"], r["fingerprint"]) for r in found.collect()) == Counter(
        (i, text, fingerprint(text)) for i, text, _ in rows)
    assert with_fingerprints(docs.limit(0)).count() == 0
    share = found.select(likeness(F.col("fingerprint"), F.lit(fingerprint("ab"))).alias("s"), "text").collect()
    assert {r["text"]: r["s"] for r in share if r["text"] in ("ab", "")} == {"ab": 1.0, "": 0.0}


@pytest.mark.parametrize("count", [0, 1, 2, 23])
def test_each_row_meets_the_next(spark, monkeypatch, count):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 3)
    ids = random.Random(count).sample(range(-50, 50), count)
    rows = [(i, f"text {i}", i) for i in ids]
    if count > 2:
        rows += [(ids[0], "text again", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, range int")
    ordered = sorted(((-99 if i is None else i, text) for i, text, _ in rows))
    found = {(-99 if r["doc_id"] is None else r["doc_id"], r["text"]): r["next"]["text"] for r in beside_next(docs, range_starts(docs), ["text"]).collect()}
    assert found == {row: ordered[(i + 1) % len(ordered)][1] for i, row in enumerate(ordered)}


def test_texts_survive_compression(spark):
    texts = [None, "", "é\U0001F600", "again " * 10_000]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    found = table.select("text", expanded(compressed("text")).alias("back")).collect()
    assert {r["text"] for r in found} == set(texts) and all(r["text"] == r["back"] for r in found)


def test_edited_documents_stay_closer_than_the_next(spark, sf0001):
    found = {r["doc_id"]: r for r in edited_fingerprints_query(spark, sf0001).collect()}
    docs = sorted((r["doc_id"], r["text"] or "") for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect())
    assert len(found) == len(docs)
    for i, (key, text) in enumerate(docs):
        after = docs[(i + 1) % len(docs)][1]
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        row = found[key]
        assert (row["n_chars"], row["fingerprint"], row["edited_fingerprint"]) == (len(text), fingerprint(text), fingerprint(edited))
        assert row["near_edited"] == alike(row["fingerprint"], row["edited_fingerprint"])
        assert row["near_next"] == alike(row["fingerprint"], fingerprint(after))
    assert sum(r["near_edited"] > r["near_next"] for r in found.values()) > 0.9 * len(found)
