"""Very long and repetitive input, rare letters, and secrets against plain patterns."""

from __future__ import annotations

import random
import re

import numpy as np

from farewise.llm import decontaminate
from farewise.llm.decontaminate import benchmark_overlaps
from farewise.llm.language import fit_languages, predict_language
from farewise.llm.near_vectors import link_vectors
from farewise.llm.secrets import BASE_RULES, REDACTED, find_secrets, remove_secrets
from farewise.llm.url_filter import with_rule


def plain_secrets(text):
    return [(rule.kind, m.start(), m.end()) for rule in BASE_RULES for m in re.finditer(rule.pattern, text, re.ASCII)
            if len(m.group(rule.group)) >= rule.least]


def test_secrets_equal_plain_patterns(spark):
    draw = random.Random(9)
    # All credentials here are random characters made up for the test.
    pieces = ["token=", "Secret : '", "api_key=\"", "AKIA", "password", " ", "\n", "é\U0001F600", "0" * 23, "a1" * 12, "QWERTY123", "ABCDEFGH12345678", "-x."]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in find_secrets(docs, BASE_RULES).collect():
        assert sorted((s["kind"], s["start"], s["end"]) for s in row["secret_spans"]) == sorted(plain_secrets(row["text"]))
    for row in remove_secrets(docs, BASE_RULES).collect():
        text, at, clean = texts[row["doc_id"]], 0, ""
        for start, end in sorted((a, b) for _, a, b in plain_secrets(text)):
            if start >= at:
                clean += text[at:start] + REDACTED
            at = max(at, end)
        assert row["text"] == clean + text[at:]


def test_a_text_with_many_secrets(spark):
    many = 20_000
    text = "é " + " ".join("0123456789abcdef" * 2 for _ in range(many))
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    spans = find_secrets(docs).first()["secret_spans"]
    assert len(spans) == many and (spans[-1]["start"], spans[-1]["end"]) == (len(text) - 32, len(text))
    assert remove_secrets(docs).first()["text"] == "é " + " ".join([REDACTED] * many)


def test_benchmark_passages_in_repetitive_texts(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SLICE_PAIRS", 1 << 12)
    docs = spark.createDataFrame([(1, "ha " * 40_000), (2, "no " * 50), (3, "x " + "ha " * 99 + "x")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "ha " * 100), (8, "other words " * 20)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, items).collect()} == {(1, 7), (3, 7)}


def test_hosts_with_very_many_labels(spark):
    rules = spark.createDataFrame([("example.com", "/", "block")], "host string, path string, verdict string")
    hosts = ["a." * 20_000 + "example.com", "a." * 20_000 + "org", "com", ""]
    urls = spark.createDataFrame([(h, "/x") for h in hosts], "host string, path string")
    assert {r["host"]: r["rule_verdict"] for r in with_rule(urls, rules).collect()} == dict(zip(hosts, ["block", None, None, None], strict=True))


def test_letters_above_the_first_plane_are_learnt(spark):
    draw = random.Random(10)
    alphabets = {"rare ideographs": range(0x20020, 0x20060), "gothic": range(0x10330, 0x10340), "deseret": range(0x10428, 0x10440)}
    rows = [(i, "".join(chr(draw.choice(letters)) for _ in range(30)), lang) for i, (lang, letters) in enumerate(list(alphabets.items()) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict_language(docs, fit_languages(docs.where("doc_id < 60"))).where("doc_id >= 60").collect()
    assert len(found) == 30 and all(r["language"] == r["lang"] for r in found)


def test_a_long_vector_among_short_ones(spark):
    """Very long vectors and extreme numbers link by their cosine and take no more memory than they hold."""
    long = np.random.default_rng(1).normal(size=100_000)
    vectors = [(1, "a", long.tolist()), (2, "a", (long * 3 + 0.01).tolist()), (3, "a", long[::-1].tolist()), (4, "a", [1e200, 1e200]),
               (5, "a", [1e-200, 1.1e-200]), (6, "a", [-1.0, 1.0]), (7, "b", [1.0, 1.0])]
    vectors += [(100 + i, "a", [float(i == j) for j in range(64)]) for i in range(64)]
    found = link_vectors(spark.createDataFrame(vectors, "vec_id long, label string, embedding array<double>")).collect()
    assert {r["vec_id"]: r["component_id"] for r in found if r["n_links"]} == {1: 1, 2: 1, 4: 4, 5: 4}
    assert len(found) == len(vectors)
