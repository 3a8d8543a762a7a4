"""Importance weights, and the radix sort that ranks the drawn documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farewise.llm import resampling
from farewise.llm.resampling import draw_documents, radix_ranks, word_buckets

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def runs_of(text, run):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [" ".join(words[i:i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("run", [1, 3])
def test_buckets_equal_checksums_of_single_runs(run):
    draw = random.Random(run)
    texts = [None, "", "...", "ÀB İstanbul 12a-b", "x" * 200 + " Y" + "z" * 60] + [
        "".join(draw.choices("abC 9é文.", k=draw.randint(0, 80))) for _ in range(50)]
    found, rows, words = word_buckets(pa.array(texts), run, 997)
    assert Counter(zip(rows.tolist(), found.tolist(), strict=True)) == Counter(
        (i, zlib.crc32(x.encode()) % 997) for i, text in enumerate(texts) for x in runs_of(text, run)[1])
    assert words.tolist() == [len(runs_of(text, run)[0]) for text in texts]


def test_draw_equals_plain_scores(spark):
    draw = random.Random(6)
    some = "red green blue cyan pink gold grey teal".split()
    rows = [(i, " ".join(draw.choices(some, k=draw.randint(0, 12)))) for i in range(-5, 60)]
    rows += [(7, rows[12][1]), (1 << 40, "red " * 5000), (99, None), (100, ""), (None, "red green blue cyan")]
    docs = spark.createDataFrame([(*row, "x", 0) for row in rows], "doc_id long, text string, score string, rank int")
    target = spark.createDataFrame([("red red Gold",), (None,), ("red, pink",)], "text string")
    found = draw_documents(docs, target, percent=40, run=2, least_words=4, buckets=50, seed=1)
    counts = [Counter(zlib.crc32(x.encode()) % 50 for text in texts for x in runs_of(text, 2)[1])
              for texts in ([text for _, text in rows], ["red red Gold", "red, pink"])]
    source, wanted = counts
    total = sum(source.values()) + 50, sum(wanted.values()) + 50
    plain = []
    for key, text in rows:
        words, runs = runs_of(text, 2)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * total[0] / ((source[b] + 1) * total[1])))
                 for b in (zlib.crc32(x.encode()) % 50 for x in runs)]
        weight, score = sum(gains) // max(len(gains), 1), None
        if key is not None:
            share = (int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
            score = weight + math.floor(-1000 * math.log(-math.log(share)))
        plain.append([key, len(gains), weight, score, len(words)])
    order = sorted((row for row in plain if row[4] >= 4 and row[0] is not None), key=lambda r: (-r[3], r[0]))
    ranks = {id(row): i + 1 for i, row in enumerate(order[:len(order) * 40 // 100])}
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(((*row[:4], ranks.get(id(row))) for row in plain), key=repr)


def test_draw_from_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id int, text string")
    assert draw_documents(docs.limit(0), docs).count() == 0
    assert draw_documents(docs, docs.limit(0), least_words=1, percent=100).where("rank = 1").count() == 1


def test_radix_sort_numbers_rows_in_order(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 16)
    monkeypatch.setattr(resampling, "DIGIT_BITS", 5)
    draw = random.Random(7)
    ends = [-(1 << 63), (1 << 63) - 1, -(1 << 32), 1 << 32]
    rows = [(draw.choice([0, 0, 0, -3, 40, 1 << 33]), draw.choice([draw.randint(-99, 99), *ends]), i) for i in range(300)]
    table = spark.createDataFrame(rows, "a long, b long, i int").repartition(5)
    ranked = {r["rank"]: (r["a"], r["b"]) for r in radix_ranks(table, [F.col("a"), F.col("b")]).collect()}
    assert [ranked[i] for i in range(1, 301)] == sorted((a, b) for a, b, _ in rows)
    assert radix_ranks(table.limit(0), [F.col("a")]).count() == 0


def test_rank_of_a_single_row_in_a_late_partition(spark):
    rows = spark.range(0, 8, numPartitions=8).where("id = 7")
    assert [row["rank"] for row in radix_ranks(rows, [F.col("id")]).collect()] == [1]
