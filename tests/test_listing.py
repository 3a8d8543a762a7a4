"""Offer list, search and heatmap on small hand-built stored offers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from farewise.operators import heatmap, listing

SCHEMA = ("id bigint, destination string, city string, country string, continent string, "
          "carrier string, price decimal(10,2), trip_type string, stops int, duration_min int, "
          "depart_ts timestamp, collected_date date")


def offer(i, dest, city, country, price, trip="oneway", stops=0, dur=100, day=10,
          carrier="Air", continent="Africa"):
    ts = None if day is None else dt.datetime(2026, 6, day)
    return (i, dest, city, country, continent, carrier,
            None if price is None else Decimal(price), trip, stops, dur, ts, dt.date(2026, 5, 1))


@pytest.fixture(scope="module")
def offers(spark):
    rows = [
        offer(1, "LUX", "Lüragué", "Kanaland", "300.00"),
        offer(2, "KAN", "Kanana", "Norri", "120.00", trip="return", dur=None),
        offer(3, "ABC", "Baka", "Canada", "120.00", trip="return", dur=300),
        offer(4, "ABC", None, None, None, trip="return", dur=200),
        offer(5, "X_Y", "Under_score", "Pct%Land", "90.00", day=None),
        offer(6, "BSL", "Back\\slash", "Slashia", "80.00", day=9),
        offer(7, "LUX", "LÜRAGUÉ", "Kanaland", "80.00", day=9, carrier="Lü Express"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return [r.id for r in df.collect()]


def test_contains_is_case_insensitive_and_unicode(offers):
    got = listing.list_offers(offers, listing.OfferQuery(destination="lü", limit=10))
    assert ids(got) == [7, 1]


def test_wildcards_and_backslash(offers):
    assert ids(listing.list_offers(offers, listing.OfferQuery(destination="x_y"))) == [5]
    assert set(ids(listing.list_offers(offers, listing.OfferQuery(destination="%land")))) == \
        {5, 1, 7}
    assert ids(listing.list_offers(offers, listing.OfferQuery(destination="k\\s"))) == [6]


def test_sort_nulls_and_paging(offers):
    q = listing.OfferQuery(trip_type="return", sort="duration_min", order="desc", limit=2)
    assert ids(listing.list_offers(offers, q)) == [2, 3]          # null first descending
    q2 = listing.OfferQuery(trip_type="return", sort="duration_min", order="desc", limit=2, page=2)
    page2 = listing.list_offers(offers, q2).collect()
    assert [(r.position, r.id) for r in page2] == [(3, 4)]
    asc = listing.OfferQuery(trip_type="return", sort="nonsense", limit=5)
    assert ids(listing.list_offers(offers, asc)) == [2, 3, 4]     # price, ties by id, null last
    past = listing.OfferQuery(page=99, limit=5)
    assert ids(listing.list_offers(offers, past)) == []


@pytest.mark.parametrize("page,limit,want", [(0, 150, (7, 1, 100, 1)), (1, 0, (7, 1, 1, 7)),
                                              (None, None, (7, 1, 20, 1)), (3, 3, (7, 3, 3, 3))])
def test_pagination_clamps(offers, page, limit, want):
    r = listing.list_offers_pagination(offers, listing.OfferQuery(page=page, limit=limit)).collect()
    assert (r[0].total, r[0].page, r[0].limit, r[0].pages) == want


def test_search(offers):
    got = listing.search_offers(offers, " lü ").collect()
    assert [(r["rank"], r["id"], r["count"]) for r in got] == [(1, 7, 2), (2, 1, 2)]
    assert listing.search_offers(offers, "   ").count() == 0


def test_heatmap_window_and_bands(spark, offers):
    base = dt.date(2026, 6, 1)
    rows = heatmap.fare_heatmap(offers, "a", "oneway", base, cap=None).collect()
    assert len(rows) == 31 and rows[0].day == dt.date(2026, 6, 8)
    assert rows[-1].day == dt.date(2026, 7, 8)
    priced = {r.day: r for r in rows if r.day_price is not None}
    assert set(priced) == {dt.date(2026, 6, 9), dt.date(2026, 6, 10)}
    assert rows[0].days_with_price == 2 and rows[0].offset == 1      # 2026-06-08 is a Monday
    assert priced[dt.date(2026, 6, 9)].band == "low"
    assert priced[dt.date(2026, 6, 10)].band == "high"
    assert priced[dt.date(2026, 6, 10)].intensity == pytest.approx(1.3)
    assert all(r.band == "none" and r.intensity is None for r in rows if r.day_price is None)


def test_heatmap_single_price_and_empty(spark, offers):
    base = dt.date(2026, 6, 1)
    one = heatmap.fare_heatmap(offers.filter("id = 6"), "slash", "oneway", base).collect()
    hit = [r for r in one if r.day_price is not None][0]
    assert (hit.ratio, hit.band, hit.intensity) == (0.0, "low", 0.5)   # range 0 counts as 1
    empty = heatmap.fare_heatmap(offers, "nowhere", "oneway", base).collect()
    assert len(empty) == 31 and all(r.day_price is None and r.band == "none" for r in empty)
    assert empty[0].days_with_price == 0


def test_deep_pages_use_distributed_positions(offers):
    q = listing.OfferQuery(trip_type="return", sort="duration_min", order="desc", limit=1, page=3)
    shallow = listing.list_offers(offers, q).collect()
    deep = listing.list_offers(offers, q, top_k_depth=0).collect()
    assert [(r.position, r.id) for r in deep] == [(r.position, r.id) for r in shallow] == [(3, 4)]


@pytest.mark.parametrize(("query", "want"), [
    ({"continent": "ASI"}, [3, 4]), ({"continent": "a_ia"}, [3, 4]), ({"carrier": "blue"}, [2, 4]), ({"carrier": "%wing"}, [2]),
    ({"stops": 0}, [1, 5]), ({"stops": 2, "carrier": "blue"}, [4]), ({"continent": "asia", "stops": 1}, [3]), ({"carrier": "none"}, [])])
def test_continent_carrier_and_stops_filters(spark, query, want):
    rows = [offer(1, "A", "a", "a", "1", continent="Europe"), offer(2, "B", "b", "b", "2", stops=1, carrier="BLUE wings", continent="Africa"),
            offer(3, "C", "c", "c", "3", stops=1, continent="Asia"), offer(4, "D", "d", "d", "4", stops=2, carrier="Blue", continent="asia minor"),
            offer(5, "E", "e", "e", "5", carrier=None, continent=None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert ids(listing.list_offers(table, listing.OfferQuery(**query))) == want
    assert listing.list_offers_pagination(table, listing.OfferQuery(**query)).first().total == len(want)


@pytest.mark.parametrize(("sort", "order", "want"), [
    ("depart_ts", "asc", [6, 7, 1, 2, 3, 4, 5]), ("depart_ts", "desc", [5, 1, 2, 3, 4, 6, 7]), ("stops", "asc", [1, 2, 3, 4, 5, 6, 7]),
    ("collected_date", "desc", [1, 2, 3, 4, 5, 6, 7]), ("price", "desc", [4, 1, 2, 3, 5, 6, 7])])
def test_sort_columns(offers, sort, order, want):
    assert ids(listing.list_offers(offers, listing.OfferQuery(sort=sort, order=order))) == want
