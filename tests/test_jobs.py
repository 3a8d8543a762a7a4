"""Stateful jobs: stepwise replay, streams with restarts, export round trip, rebuild law."""

from __future__ import annotations

import json
import os
import random
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from farewise.operators import cleaning, export, items, replay
from farewise.plans import refresh
from farewise.session import new_work_dir
from farewise.sources import tables as T


def _stepwise_python(rows):
    """Row-by-row fold in exact decimals: the definition of the stepwise mean."""
    state = {}
    for dest, _, _, price in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        m, n = state.get(dest, (None, 0))
        if n == 0:
            m = Decimal(price)
        else:
            m = ((m * n + Decimal(price)) / (n + 1)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        state[dest] = (m, n + 1)
    return {d: (n, m) for d, (m, n) in state.items()}


@pytest.mark.parametrize("chunk_rows", [37, replay.CHUNK_ROWS])
def test_stepwise_mean_matches_row_by_row_fold(spark, sf001, chunk_rows):
    cleaned = cleaning.accepted_offers(T.offer_records(spark, sf001)).checkpoint(eager=True)
    rows = [(r.destination, r.landed_at, r.record_id, r.price)
            for r in cleaned.select("destination", "landed_at", "record_id", "price").collect()]
    want = _stepwise_python(rows)
    got = {r.destination: (r.n, r.mean_stepwise)
           for r in replay.stepwise_mean(cleaned, chunk_rows=chunk_rows).collect()}
    assert got == want
    assert max(n for n, _ in want.values()) > 37  # several rounds were needed


def test_stepwise_mean_stops_once_rounding_holds_it(spark):
    draw = random.Random(8)
    rows = [(dest, i, Decimal(draw.randint(low, high)) / 100) for dest, low, high in (("A", 500, 500), ("B", 100, 103), ("C", 1, 40), ("D", 1, 2))
            for i in range(300)]
    table = spark.createDataFrame(rows, "destination string, record_id long, price decimal(10,2)").withColumn("landed_at", F.lit(0))
    got = {r.destination: (r.n, r.mean_stepwise) for r in replay.stepwise_mean(table, chunk_rows=50).collect()}
    assert got == _stepwise_python([(d, 0, i, p) for d, i, p in rows])


def _landing_with_runs(spark, folder, copies_into_last: int = 25):
    """Split offer_records into one file per run (landing order), plus re-delivered copies."""
    landing = tempfile.mkdtemp(prefix="farewise-landing-")
    recs = T.offer_records(spark, folder)
    runs = [r.run_id for r in recs.groupBy("run_id").agg(F.min("landed_at").alias("t"))
            .orderBy("t").collect()]
    paths = []
    for i, run in enumerate(runs):
        part = recs.filter(F.col("run_id") == run)
        if i == len(runs) - 1 and copies_into_last:
            first = recs.filter(F.col("run_id") == runs[0]).orderBy("record_id").limit(
                copies_into_last)
            part = part.unionByName(first)
        path = os.path.join(landing, f"stage-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return landing, paths, recs.schema


def _publish(paths, landing, upto):
    for i, src in enumerate(paths[:upto]):
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                dst = os.path.join(landing, f"offer_records-{i:03d}.parquet")
                if not os.path.exists(dst):
                    os.link(os.path.join(src, name), dst)


def test_export_round_trip(spark, sf0001):
    import datetime as dt
    out = tempfile.mkdtemp(prefix="farewise-export-")
    offers = T.stored_offers(spark, sf0001)
    meta = export.export_offers_json(offers, f"{out}/x", dt.datetime(2026, 6, 1, 12, 0))
    lines = []
    for name in sorted(os.listdir(f"{out}/x/offers")):
        if name.endswith(".json"):
            with open(os.path.join(out, "x", "offers", name), encoding="utf-8") as fh:
                lines.extend(json.loads(line) for line in fh if line.strip())
    assert len(lines) == offers.count()
    assert all(set(obj) == set(offers.columns) for obj in lines)   # nulls kept as null
    assert any(obj["price"] is None for obj in lines) == (offers.filter("price is null").count() > 0)
    sample = next(obj for obj in lines if obj["depart_ts"])
    assert sample["depart_ts"][10] == "T" and len(sample["collected_date"]) == 10
    assert {r.origin: r.total for r in meta.collect()} == \
        {r.origin: r["count"] for r in offers.groupBy("origin").count().collect()}


def test_rebuild_gives_dense_ids_in_collection_order(spark, sf0001):
    state = new_work_dir(spark, "test-rebuild")
    refresh.rebuild(spark, sf0001, state)
    table = refresh.current(spark, state, "stored_offers").cache()
    n = table.count()
    ids = table.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()
    assert (ids[0], ids[1], ids[2]) == (1, n, n)
    keyed = table.filter("offer_key is not null")
    assert keyed.select("offer_key").distinct().count() == keyed.count()
    first = [r[0] for r in table.orderBy("id").select("_first_landed").collect()]
    assert first == sorted(first)


def test_refresh_continues_the_stored_rollup(spark, sf0001):
    before = {r.destination: r for r in T.stored_rollup(spark, sf0001).collect()}
    after = {r.destination: r for r in refresh.successive_refreshes_query(spark, sf0001).collect()}
    flattened = items.response_records(*(t(spark, sf0001) for t in (T.search_responses, T.quote_responses, T.destination_catalog)))
    new = {}
    for r in cleaning.accepted_offers(flattened.drop("_copies")).select("destination", "price").collect():
        new.setdefault(r.destination, []).append(r.price)
    assert set(after) == set(before) | set(new)
    for name, row in after.items():
        prices, old = new.get(name, []), before.get(name)
        assert row.n == len(prices) + (old.n if old else 0)
        total = sum(prices) + (old.price_sum if old else 0)
        assert row.price_mean == (Decimal(total) / row.n).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert row.price_min == min([*prices, *([old.price_min] if old else [])])
