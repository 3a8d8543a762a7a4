"""Cleaning rules on small hand-built records, boundary values included."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from farewise.operators import cleaning

COLUMNS = ["record_id", "run_id", "landed_at", "offer_key", "origin", "destination",
           "origin_city", "city", "country", "continent", "depart_date", "arrive_date",
           "duration_min", "depart_time", "arrive_time", "price", "currency", "price_local",
           "carrier", "cabin", "stops", "stopovers", "trip_type", "collected_date",
           "collected_time", "source"]
SCHEMA = ", ".join(f"{c} {'bigint' if c == 'record_id' else 'timestamp' if c == 'landed_at' else 'string'}"
                   for c in COLUMNS)
LANDED = dt.datetime(2026, 3, 5, 18, 7, 30)


def record(rid, **over):
    base = dict(record_id=rid, run_id="r1", landed_at=LANDED, offer_key=f"k{rid}", origin="ZAA",
                destination="ABC", origin_city="Home", city="Town", country="Land",
                continent="Africa", depart_date="2026-04-01", arrive_date="2026-04-02",
                duration_min="95", depart_time="10:05", arrive_time="12:40", price="100.00",
                currency="USD", price_local="62000", carrier="Air", cabin="ECONOMY", stops="1",
                stopovers="Mid", trip_type="oneway", collected_date="2026-03-05",
                collected_time="18:05:00", source="search")
    base.update(over)
    return tuple(base[c] for c in COLUMNS)


def classify(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.record_id: r for r in
            cleaning.classify_records(cleaning.distinct_records(df)).collect()}


@pytest.mark.parametrize("text,ok,price,local", [
    ("100.00", True, Decimal("100.00"), 62000),
    (" 485.305 ", True, Decimal("485.31"), 300889),   # padded, three decimals, half-up
    ("0.01", True, Decimal("0.01"), 6),
    ("50000", True, Decimal("50000.00"), 31000000),
    ("50000.01", False, None, None),
    ("50000.000000000001", False, None, None),  # equals the limit as a double
    ("0", False, None, None),
    ("-12.50", False, None, None),
    ("abc", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
    ("NaN", False, None, None),
    ("inf", False, None, None),
    ("1e3", True, Decimal("1000.00"), 620000),
    ("1_000", True, Decimal("1000.00"), 620000),
    ("1__000", False, None, None),
    ("12.5d", False, None, None),
])
def test_price_rules(spark, text, ok, price, local):
    r = classify(spark, [record(1, price=text)])[1]
    assert (r.status != cleaning.STATUS_BAD_PRICE) == ok
    if ok:
        assert r.price == price and r.price_local == local


def test_normalisation(spark):
    rows = [record(1, origin=" zaa ", destination=" abj ", city=None, carrier=" Air X ",
                   stops="2.9", duration_min="-1", trip_type="Return ", depart_date="None",
                   arrive_date="2026-04-02T10:00:00", collected_date=None, collected_time=""),
            record(2, trip_type=None, stops="x", duration_min="", depart_date="nan",
                   arrive_date=""),
            record(3, trip_type="aller-simple", destination="   ")]
    got = classify(spark, rows)
    a = got[1]
    assert (a.origin, a.destination, a.city, a.carrier) == ("ZAA", "ABJ", "", "Air X")
    assert (a.stops, a.duration_min, a.trip_type) == (2, 0, "return")
    assert a.depart_date is None and a.arrive_date == dt.date(2026, 4, 2)
    assert a.collected_date == dt.date(2026, 3, 5) and a.collected_time == "18:07:30"
    assert a.status == cleaning.STATUS_ACCEPTED
    b = got[2]
    assert (b.trip_type, b.stops, b.duration_min) == ("oneway", 0, 0)
    assert b.status == cleaning.STATUS_ACCEPTED
    c = got[3]
    assert c.destination == "" and c.status == cleaning.STATUS_ACCEPTED   # blanks alone pass


@pytest.mark.parametrize("over,status,reason", [
    (dict(destination=None), cleaning.STATUS_NO_DESTINATION, None),
    (dict(destination=""), cleaning.STATUS_NO_DESTINATION, None),
    (dict(origin=None), cleaning.STATUS_REJECTED, "origin_null"),
    (dict(destination="LDK-TERMINAL-2"), cleaning.STATUS_REJECTED, "too_long"),
    (dict(carrier="A" * 256), cleaning.STATUS_REJECTED, "too_long"),
    (dict(currency="DOLLAR"), cleaning.STATUS_REJECTED, "too_long"),
    (dict(depart_date="2026-02-30"), cleaning.STATUS_REJECTED, "bad_date"),
    (dict(arrive_date="2026-1-1"), cleaning.STATUS_ACCEPTED, None),          # 1-digit parts
    (dict(arrive_date="2026-10-1T"), cleaning.STATUS_REJECTED, "bad_date"),   # 9 chars + T
    (dict(depart_time="25:99"), cleaning.STATUS_REJECTED, "bad_time"),
    (dict(arrive_time="10:05:07"), cleaning.STATUS_ACCEPTED, None),
    (dict(collected_date="nan"), cleaning.STATUS_REJECTED, "bad_collected"),
    (dict(collected_time="7pm"), cleaning.STATUS_REJECTED, "bad_collected"),
    (dict(origin=None, depart_date="bad"), cleaning.STATUS_REJECTED, "origin_null"),  # first wins
    (dict(price="abc", origin=None), cleaning.STATUS_BAD_PRICE, None),
])
def test_first_failing_rule(spark, over, status, reason):
    r = classify(spark, [record(1, **over)])[1]
    assert (r.status, r.reason) == (status, reason)


def test_copies_count_once_in_funnel(spark):
    rows = [record(1), record(1), record(2, price="x"), record(3, destination=None),
            record(4, origin=None), record(4, origin=None), record(4, origin=None)]
    df = spark.createDataFrame(rows, SCHEMA)
    f = cleaning.clean_funnel(df).collect()[0]
    assert (f.landed, f.duplicates, f.bad_price, f.no_destination, f.rejected, f.accepted) == \
        (4, 3, 1, 1, 1, 1)
    assert f.landed == f.bad_price + f.no_destination + f.rejected + f.accepted
    assert cleaning.accepted_offers(df).count() == 1
    assert [r.reason for r in cleaning.rejected_records(df).collect()] == ["origin_null"]


def test_checks_compile_to_methods_the_jvm_optimises(spark, capsys):
    """HotSpot never compiles a method above 8000 bytes of bytecode, so one such method runs interpreted."""
    cleaning.classify_records(spark.createDataFrame([record(1)], SCHEMA)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert max(sizes, default=0) <= 8000
