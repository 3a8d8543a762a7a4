"""Secrets, languages, quality, token counts, packing and near vectors on small rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farewise.llm import language, near_vectors, quality
from farewise.llm.near_vectors import link_vectors
from farewise.llm.packing import pack, plan_sequences
from farewise.llm.secrets import find_secrets, remove_secrets, trigram_query
from farewise.llm.token_counts import PieceCounter, count_tokens
from farewise.sources.tables import read_table


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# The credentials in these texts are made up for the test.
SECRET_TEXTS = {
    "": [], None: [], "nothing": [],
    "token=token: abcdefg \U0001F600 token=abcdef": [("assign", 23, 35)],
    "\U0001F642 Password: 'abc' x AKIA" + "B" * 16 + " AKIA12": [("access", 20, 40)],
    "a" * 24 + "g" + "0" * 30 + " secret='" + "f" * 25 + "' api_KEY=\"zzzzzz":
        [("hex", 0, 24), ("hex", 25, 55), ("assign", 56, 89), ("hex", 64, 89), ("assign", 91, 106)],
}


def test_secret_places(spark):
    rows = [(i, text, 1) for i, text in enumerate(SECRET_TEXTS)] + [(None, "token=abcdefgh", 2), (1, "nothing", 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kinds int")
    for row in find_secrets(docs).collect():
        wanted = SECRET_TEXTS.get(row["text"], [("assign", 0, 14)])
        assert [(s["kind"], s["start"], s["end"]) for s in row["secret_spans"]] == wanted
    clean = {r["text"] for r in remove_secrets(docs).collect()}
    assert "[secret removed]g[secret removed] [secret removed]' [secret removed]" in clean and None in clean
    assert find_secrets(docs.limit(0)).count() == 0


def test_trigrams_a_pattern_demands():
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("AKIA[A-Z0-9]+") == [[{"aki", "kia"}]]
    assert trigram_query("(token|api_?key)x*") == [sorted([{"tok", "oke", "ken"}, {"api", "pik", "ike", "key"},
                                                            {"api", "pi_", "i_k", "_ke", "key"}], key=sorted)]
    assert trigram_query("ab|token") == []


def test_piece_counts_equal_greedy_matching():
    def greedy(word, first, later):
        count, allowed = 0, first
        while word:
            size = next((k for k in range(len(word), 0, -1) if word[:k] in allowed), 0)
            if not size:
                return (1 << 40) + 1
            count, word, allowed = count + 1, word[size:], later
        return count

    draw = random.Random(3)
    for _ in range(500):
        first, later = ({bytes(draw.choices(b"abc", k=draw.randint(1, 5))) for _ in range(draw.randint(0, 9))} for _ in range(2))
        pieces = PieceCounter(first, later)
        for _ in range(10):
            word = bytes(draw.choices(b"abc", k=draw.randint(1, 12)))
            assert pieces[word] == greedy(word, first, later)


def test_token_counts_of_odd_texts(spark):
    rows = [(1, "ab abab x"), (2, None), (3, ""), (None, "ab"), (1, "ab" * 5000)]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, n_words int")
    found = sorted(map(tuple, count_tokens(docs, [b"ab"], [b"ab"]).collect()), key=repr)
    assert found == sorted([(1, 3, 4, 1), (2, 0, 0, 0), (3, 0, 0, 0), (None, 1, 1, 0), (1, 1, 5000, 0)], key=repr)


def test_plan_equals_best_fit_of_single_pieces():
    draw = random.Random(1)
    for _ in range(200):
        capacity = draw.choice([7, 20, 64])
        counts = {draw.randint(1, capacity): draw.randint(1, 50) for _ in range(draw.randint(1, 10))}
        sequences, ranks = defaultdict(list), defaultdict(int)
        for size, first, last, each, sequence, offset in plan_sequences(counts, capacity):
            assert first == ranks[size]
            ranks[size] = last
            for i in range(last - first):
                sequences[sequence + i // each].append((offset + i % each * size, size))
        assert dict(ranks) == counts
        for pieces in sequences.values():
            ends = [0, *(a + n for a, n in sorted(pieces))]
            assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
        free = []
        for size in sorted(counts, reverse=True):
            for _ in range(counts[size]):
                _, place = min((room, i) for i, room in enumerate([*free, capacity]) if room >= size)
                free[place:place + 1] = [(free + [capacity])[place] - size]
        assert len(sequences) == len(free)


def test_packed_pieces_hold_the_tokens_of_their_texts(spark):
    texts = [None, "", "a  b", "a \n b", " ", "  x ", "\n \n q", "x \t", "a<|endoftext|>b", "it's  \n\n  x 12 é", "word " * 90, "word " * 64]
    docs = spark.createDataFrame([(i % 11, t, i) for i, t in enumerate(texts)] + [(None, "w", 0)], "doc_id int, text string, length int")
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found = pack(docs, vocabulary("byte_bpe_50k.tiktoken"), length=32).collect()
    wanted = []
    for key, text in [(r["doc_id"], r["text"]) for r in docs.collect()]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        cuts = [0, *range(len(ids) % 32 or 32, len(ids) + 1, 32)]
        wanted += [(key, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert sorted((tuple(r)[:5] for r in found), key=repr) == sorted(wanted, key=repr)
    sequences = defaultdict(list)
    for row in found:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 32
    assert pack(docs.limit(0), vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_held_out_documents_get_their_language(spark, sf001):
    found = language.document_language_query(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id").where("held_out")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right >= 0.97 * total


def test_languages_of_odd_texts(spark):
    rows = [("one two three", "en"), ("the other one", "en"), ("eins zwei drei", "de"), ("das andere", "de"), (None, "de"), ("x", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 !?", 3), ("the two", 4), ("zwei das " * 200_000, 5), ("中", 6)], "text string, language int")
    found = {(r["text"] or "")[:8]: (r["language"], r["language_score"]) for r in language.predict_language(odd, model).collect()}
    assert found[""] == found["12 !?"] == ("und", 0.0)
    assert found["the two"][0] == "en" and found["zwei das"][0] == "de" and found["中"][0] in ("de", "en")
    assert language.fit_languages(spark.createDataFrame(rows[-2:], "text string, lang string")) is None
    assert {r["language"] for r in language.predict_language(odd, None).collect()} == {"und"}


def test_rare_letter_sequences_count_in_full(spark):
    draw = random.Random(5)
    rows = [("".join(draw.choices(letters, k=60)), lang) for lang, letters in (("en", "abcde "), ("zh", "".join(map(chr, range(0x4e00, 0x4e40)))))
            for _ in range(30)]
    rows += [rows[0], ("zz " * 500_000, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    odd = docs.select("text").union(spark.createDataFrame([(None,), ("",), ("abq 丁丂 q",), ("12",)], "text string"))
    whole, cut = language.fit_languages(docs), language.fit_languages(docs, shared_values=20)
    assert whole.whole and not cut.whole
    assert np.allclose(whole.limits, cut.limits, rtol=1e-5)
    wanted, found = (sorted(map(tuple, language.predict_language(odd, m).collect()), key=repr) for m in (whole, cut))
    assert [r[:2] for r in found] == [r[:2] for r in wanted]
    assert np.allclose([r[2:4] for r in found], [r[2:4] for r in wanted], rtol=1e-4)


def test_rare_languages_have_a_doubt_limit(spark):
    rows = [(f"{'abcdefghij'[i % 10]} common words {'x' * (i % 7)}", "common") for i in range(6000)]
    rows += [(chr(0x4e00 + 9 * i) * 5 + chr(0x4e01 + 9 * i) * 4, f"rare{i}") for i in range(8)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.limits) == 9 and np.isfinite(model.limits).all()


def test_held_out_documents_get_their_quality(spark, sf001):
    found = quality.document_quality_query(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").where("held_out")
    right, total = found.agg(F.sum((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert total > 50 and right >= 0.95 * total


def test_quality_tells_texts_of_one_shape_by_their_words(spark):
    draw = random.Random(2)
    # Made-up sentences: good and bad ones differ in their words only, not in any word's length.
    kinds = {1: ["river", "stone", "cloud", "plant", "night", "table"], 0: ["deals", "prize", "bonus", "casin", "click", "money"]}
    chinese = {1: "山水花鸟风月", 0: "奖金赌博点击"}
    rows = [(i, (" ".join(draw.choices(kinds[i % 2], k=12)) if i % 4 < 2 else "".join(draw.choices(chinese[i % 2], k=30))) + ".", i % 2)
            for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs, docs.where("doc_id < 160").select("doc_id", "quality"))
    found = quality.score_quality(docs.where("doc_id >= 160"), model).collect()
    assert sum((r["quality_score"] >= 0.5) == r["quality"] for r in found) >= 0.95 * len(found)


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Plain words here."), (2, "## ## ## ##"), (3, None), (None, ""), (2, "## ## ##"), (5, "ab " * 2_000_000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (9, 1), (None, 1), (3, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    scores = [r["quality_score"] for r in scored.collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    unknown = quality.score_quality(scored, quality.fit_quality(docs, labels.limit(0)))
    assert {r["quality_score"] for r in unknown.collect()} == {0.5} and unknown.columns == scored.columns


@pytest.mark.parametrize("interval", [1024, 50])
def test_vector_links_equal_brute_force(spark, monkeypatch, interval):
    monkeypatch.setattr(near_vectors, "INTERVAL", interval)
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=6).tolist(), int(draw.integers(2))) for i in range(300)]
    rows += [(300 + i, [x * (1 + i % 3) for x in rows[i % 7][1]], rows[i % 7][2]) for i in range(60)]
    odd = [(500, None, 1), (501, [0.0] * 6, 1), (502, [1.0, None], 1), (503, [float("nan")] * 6, 0), (504, rows[0][1], None), (507, [], 1)]
    rows += [(505, [1.0, 2.0], 1), (506, [1.0, 2.1], 1)]
    linked = defaultdict(set)
    for i, v, a in rows:
        for j, w, b in rows:
            if i != j and a == b and len(v) == len(w) and np.dot(v, w) / np.sqrt(np.dot(v, v) * np.dot(w, w)) >= 0.93:
                linked[i].add(j)
    wanted = {}
    for i, *_ in rows + odd:
        reached, todo = {i}, [i]
        while todo:
            fresh = linked[todo.pop()] - reached
            reached |= fresh
            todo += fresh
        wanted[i] = (len(linked[i]), min(reached), i == min(reached))
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5)
    assert {r[0]: tuple(r)[1:] for r in link_vectors(vectors).collect()} == wanted
    assert link_vectors(vectors.limit(0)).count() == 0


def test_text_features_do_not_depend_on_blocks(monkeypatch):
    texts = pa.array(["Ab cd ab", None, "x", "ab ab ab ab", "", "Long text " * 40])
    whole = np.concatenate(list(quality.text_features(texts)))
    monkeypatch.setattr(quality, "_BYTES", 16)
    assert np.allclose(np.concatenate(list(quality.text_features(texts))), whole)
