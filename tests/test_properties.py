"""Properties: paging partitions the list; the price grammar agrees with float()."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farewise.functions import numbers
from farewise.operators import listing
from farewise.sources import tables as T


def test_pages_partition_the_filtered_list(spark, sf001):
    offers = T.stored_offers(spark, sf001).cache()
    base = dict(destination="a", trip_type="oneway", sort="collected_date", order="desc")
    total = listing.list_offers_pagination(offers, listing.OfferQuery(limit=37, **base)).first()
    seen = []
    for page in range(1, total.pages + 1):
        rows = listing.list_offers(offers, listing.OfferQuery(page=page, limit=37, **base))
        seen.extend((r.position, r.id) for r in rows.collect())
    assert [p for p, _ in seen] == list(range(1, total.total + 1))
    assert len({i for _, i in seen}) == total.total
    everything = listing.list_offers(offers, listing.OfferQuery(limit=100, page=1, **base))
    assert [i for _, i in seen[:100]] == [r.id for r in everything.collect()]


def _python_price(text):
    """The rule as Python states it: float() accepts it, not NaN/inf, 0 < v <= 50000."""
    try:
        v = float(text)
    except ValueError:
        return None
    if math.isnan(v) or math.isinf(v) or not 0 < v <= numbers.MAX_PRICE:
        return None
    return v


# Made-up price texts for the test: digits mixed with the characters that make
# numbers odd (underscores, signs, exponents, suffixes, blanks, words).
PRICE_TEXT = st.text(alphabet="0123456789_.eE+- dnaNif", min_size=0, max_size=9)


@settings(max_examples=5, deadline=None)
@given(st.lists(PRICE_TEXT, min_size=50, max_size=200))
def test_price_grammar_matches_float(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    value = numbers.number_text_to_double(F.col("t"))
    ok = F.coalesce((value > 0) & (value <= numbers.MAX_PRICE), F.lit(False))
    got = {r.i: (r.v if r.ok else None) for r in df.select("i", value.alias("v"),
                                                           ok.alias("ok")).collect()}
    for i, t in enumerate(texts):
        want = _python_price(t)
        assert (got[i] is None) == (want is None), t
        if want is not None:
            assert math.isclose(got[i], want, rel_tol=1e-12), t


def test_prefix_max_spans_partitions_with_a_hot_key(spark):
    import random

    from farewise.operators.ordering import prefix_max

    rng = random.Random(11)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 20)}"   # a third of rows on one key
        rows.append((key, i, rng.randint(0, 10_000)))
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = {(r.k, r.t): r.m for r in
           prefix_max(df, "k", [F.col("t").desc()], "v", "m", partitions=7).collect()}
    best = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], -r[1])):
        best[k] = max(best.get(k, v), v)
        assert got[(k, t)] == best[k]


def test_with_position_is_dense_and_ordered_across_partitions(spark):
    import random

    from farewise.operators.ordering import with_position

    rng = random.Random(5)
    rows = [(rng.randint(0, 50), i) for i in range(400)]   # repeated first keys
    df = spark.createDataFrame(rows, "a int, b int")
    got = with_position(df, [F.col("a").asc(), F.col("b").asc()], "pos", start=101,
                        partitions=5).collect()
    want = {(a, b): 101 + i for i, (a, b) in enumerate(sorted(rows))}
    assert {(r.a, r.b): r.pos for r in got} == want
