"""Near-duplicate texts, benchmark overlaps and word hashes against plain readings."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farewise.llm import near_texts, words
from farewise.llm.components import connected_components
from farewise.llm.decontaminate import SeedIndex, benchmark_overlaps
from farewise.llm.near_texts import first_of_each, link_texts
from farewise.llm.words import word_hashes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def smallest_reached(links, nodes):
    at = {n: n for n in nodes}

    def root(n):
        while at[n] != n:
            n = at[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        at[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def brute_force(rows, size, percent):
    sets = {}
    for key, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        runs = {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} or ({tuple(found)} if found else set())
        sets[key] = runs
    keys = list(sets)
    links = [(a, b) for i, a in enumerate(keys) for b in keys[:i]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    reached = smallest_reached(links, keys)
    return {k: (len(sets[k]), reached[k]) for k in keys}


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 400_000), (2, 60, 1500)])
def test_links_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_texts, "BLOCK_SHINGLES", block)
    draw = random.Random(size)
    vocabulary = [f"w{i}" for i in range(200)] + ["É", "x" * 3000]
    bases = [draw.choices(vocabulary, k=draw.choice([1, 3, 4, 5, 20, 60, 150])) for _ in range(60)]
    rows = [(900, None), (901, ""), (902, " \t")]
    for key in range(300):
        text = list(draw.choice(bases))
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            text[draw.randrange(len(text))] = draw.choice(vocabulary)
        text += bases[0][:30] if draw.random() < 0.3 else []
        rows.append((key, draw.choice([" ", "\n"]).join(text).upper() if key % 9 == 0 else " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_texts(docs, size, percent).collect()}
    assert found == brute_force(rows, size, percent)


def test_first_of_each_keeps_other_columns_and_rows_without_id(spark):
    text = "one two three four five six seven"
    rows = [(5, text, "a"), (3, text.upper(), "b"), (None, text, "c"), (4, "something else", "d"), (3, text, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    assert sorted(r["n"] for r in first_of_each(docs).collect()) == ["b", "c", "d", "e"]
    assert first_of_each(docs).columns == docs.columns
    assert link_texts(docs.limit(0)).count() == 0


def test_word_hashes_depend_on_the_word_alone(monkeypatch):
    monkeypatch.setattr(words, "STEP", 16)
    texts = pa.array(["Ab  cd\tEF", "", "ab", None, "x" * 50 + " cd", "cd", "x" * 50])
    hashes, at = word_hashes(texts)
    assert at.tolist() == [0, 3, 3, 4, 4, 6, 7, 8]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[5] == hashes[6] and hashes[4] == hashes[7]
    assert len(np.unique(hashes)) == 4


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(60)], [(7, i) for i in range(60)], [(1, 1), (-3, 2), (2, 9)], []])
def test_components(spark, edges):
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == smallest_reached(edges, {n for edge in edges for n in edge})


ITEM = " ".join(f"word{i}" for i in range(20))


def test_benchmark_passages_are_found_despite_substitutions(spark):
    changed = ITEM.replace("word4", "other").replace("word11", "other")
    rows = [(1, f"before {ITEM.upper()} after"), (2, f"a b c {changed} d"), (3, " ".join(reversed(ITEM.split()))),
            (4, None), (5, ""), (6, "Short   Item here"), (None, ITEM), (1, "clean"), (8, "short thing item")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(10, ITEM), (11, "short item here"), (12, None), (13, ""), (10, ITEM)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"], r["n_words"], r["n_equal"]) for r in benchmark_overlaps(docs, items).collect()}
    assert found == {(1, 10, 1, 20, 20), (2, 10, 3, 20, 18), (6, 11, 0, 3, 3), (None, 10, 0, 20, 20)}
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0
    assert benchmark_overlaps(docs.limit(0), items).count() == 0


def test_every_pair_of_near_substitutions_leaves_a_seed():
    index = SeedIndex([1], pa.array([ITEM]))
    original = ITEM.split()
    for i in range(20):
        for j in range(i):
            text = [w if k not in (i, j) else "zz" for k, w in enumerate(original)]
            assert index.overlaps(*word_hashes(pa.array([" ".join(text)]))), (i, j)


@pytest.mark.parametrize("size", range(1, 13))
def test_short_items_are_found_with_any_allowed_changes(size):
    original = ITEM.split()[:size]
    index = SeedIndex([1], pa.array([" ".join(original)]))
    for changes in range(min(size, 3) + 1):
        for places in combinations(range(size), changes):
            text = " ".join(["a", *("zz" if k in places else w for k, w in enumerate(original)), "b"])
            found = index.overlaps(*word_hashes(pa.array(["c d", text])))
            assert found == ([(1, 1, 1, size, size - changes)] if 5 * changes <= size else []), places
