"""Upkeep of the offer table and its summaries, booking curves, unusual fares and response fields."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from farewise.operators import booking, fields, summaries, upkeep
from farewise.plans import alerts, ingest, records
from farewise.plans import upkeep as plans
from farewise.sources.tables import destination_catalog, stored_offers
from tests.conftest import assert_same_rows, duck_for, scale_dir

CASES = {
    "repair_offer_places": (plans.repair_offer_places_query, plans.REPAIR_OFFER_PLACES_SQL),
    "retire_stored_offers": (plans.retire_stored_offers_query, plans.RETIRE_STORED_OFFERS_SQL),
    "dashboard_refresh": (plans.dashboard_refresh_query, plans.DASHBOARD_REFRESH_SQL),
    "unusual_fares": (records.unusual_fares_query, records.UNUSUAL_FARES_SQL),
    "search_suggestions": (alerts.search_suggestions_query, alerts.SEARCH_SUGGESTIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, scale, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, scale_dir(scale)), duck_for(scale_dir(scale)), sql)


def test_second_repair_changes_nothing(spark, sf0001):
    catalog = destination_catalog(spark, sf0001)
    once = upkeep.repair_offer_places(stored_offers(spark, sf0001), catalog)
    assert once.where("changed").count() > 0
    assert upkeep.repair_offer_places(once.drop("changed"), catalog).where("changed").count() == 0


def test_retired_offers_are_in_one_table(spark, sf0001, tmp_path):
    root, offers = str(tmp_path / "offers"), stored_offers(spark, sf0001)
    upkeep.retire_offers(offers, root)
    (tmp_path / "offers" / "v=00000009.interrupted").mkdir()  # a run that stopped before it was done
    left = upkeep.current_offers(spark, root)
    again = upkeep.retire_offers(left, root)
    assert again.where("retired").count() == 0
    ids = [r.id for t in (upkeep.current_offers(spark, root), upkeep.retired_offers(spark, root)) for r in t.select("id").collect()]
    assert sorted(ids) == sorted(r.id for r in offers.select("id").collect())
    assert left.columns == offers.columns


def test_booking_curve_is_the_least_squares_fit(spark):
    draw, day = np.random.default_rng(5), dt.date(2026, 6, 1)
    rows = [("AAA", "return", f"D{trip}", day, day - dt.timedelta(int(7 * week + draw.integers(7))), Decimal(int(draw.integers(50, 900))))
            for trip in range(12) for week in draw.choice([1, 2, 3, 5] if trip % 2 else [0, 4, 9], 3)]
    rows += [("AAA", "return", "X", day, day - dt.timedelta(200), Decimal(7)), ("AAA", "return", "X", day, day + dt.timedelta(1), Decimal(1)),
             ("BBB", "return", "X", None, day, Decimal(7)), ("BBB", "oneway", "X", day, day, Decimal(9))]
    schema = "origin string, trip_type string, destination string, depart_date date, collected_date date, price decimal(10,2)"
    found = {(r.origin, r.weeks_before): r for r in booking.booking_curve(spark.createDataFrame(rows * 2, schema)).collect()}
    fares = defaultdict(lambda: float("inf"))
    for origin, _, trip, leaves, seen, price in rows:
        if origin == "AAA" and leaves >= seen:
            key = trip, (leaves - seen).days // 7
            fares[key] = min(fares[key], float(price))
    trips, weeks = sorted({t for t, _ in fares}), sorted({w for _, w in fares})
    system = np.array([[t == x for x in trips] + [w == x for x in weeks] for t, w in fares], dtype=float)
    effect = dict(zip(weeks, np.linalg.lstsq(system, np.log(list(fares.values())), rcond=None)[0][len(trips):], strict=True))
    bases = {0: 0, 4: 0, 9: 0, 1: 1, 2: 1, 3: 1, 5: 1, 28: 28}
    assert {w: r.base for (o, w), r in found.items() if o == "AAA"} == bases
    for week, base in bases.items():
        assert found["AAA", week]["index"] == pytest.approx(100 * np.exp(effect[week] - effect[base]))
        assert found["AAA", week].trips == sum(w == week for _, w in fares)
    assert {k for k in found if k[0] == "BBB"} == {("BBB", 0)} and found["BBB", 0]["index"] == 100


def test_booking_curve_of_the_records(spark, sf001):
    rows = records.booking_curve_query(spark, sf001).collect()
    assert rows and all(r.trips > 0 and r.base <= r.weeks_before and (r.base != r.weeks_before or r["index"] == 100) for r in rows)


def test_fields_of_small_bodies(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    deep = "[" * 300 + "]" * 300
    rows = [(late, '{"a": [1, {"b c": null}, 2.5e3], "é.": true, "a\\"": ""}'), (early, '{"a": [], "a": [7]}'), (early, "{} x"), (early, None),
            (early, ""), (late, "3"), (late, deep)]
    found = {(r.path, r.type): tuple(r)[3:] for r in
             fields.response_fields(spark.createDataFrame(rows, "landed_at timestamp, body string"), "search").collect()}
    assert found.pop(("$" + "[]" * 299, "list")) == (1, 1, late, late)
    assert {k: v for k, v in found.items() if "[][]" not in k[0]} == {
        ("$", "object"): (2, 2, early, late), ("$", "number"): (1, 1, late, late), ("$", "list"): (1, 1, late, late), ("$[]", "list"): (1, 1, late, late),
        ("$.a", "list"): (2, 2, early, late), ("$.a[]", "number"): (2, 3, early, late), ("$.a[]", "object"): (1, 1, late, late),
        ("$.a[].b c", "null"): (1, 1, late, late), ("$.é.", "boolean"): (1, 1, late, late), ('$.a"', "string"): (1, 1, late, late)}


def test_every_valid_body_counts_once(spark, sf001):
    found = ingest.response_fields_query(spark, sf001).where("path = '$'").groupBy("endpoint").sum("responses").collect()
    valid = ingest.response_offer_counts_query(spark, sf001).where("valid").groupBy("endpoint").count().collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, valid))
    bodies = [r.body for r in ingest.search_responses(spark, sf001).select("body").collect()]
    texts = set()
    for body in bodies:
        try:
            texts |= set(json.loads(body)) if body else set()
        except ValueError:
            continue
    keys = {r.path for r in ingest.response_fields_query(spark, sf001).where("endpoint = 'search'").collect()}
    assert {f"$.{t}" for t in texts} <= keys
