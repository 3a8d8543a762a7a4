"""Fare alerts against SQL that compares every search with every offer."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from farewise.operators import alerts
from farewise.plans.alerts import FARE_ALERTS_SQL, fare_alerts_query
from farewise.sources.tables import read_table, stored_offers
from tests.conftest import assert_same_rows, duck_for, duck_rows, scale_dir, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_equal_sql(spark, scale):
    folder = scale_dir(scale)
    assert_same_rows(fare_alerts_query(spark, folder), duck_for(folder), FARE_ALERTS_SQL)


def test_small_blocks_and_parts_change_nothing(spark, sf0001):
    searches, offers = read_table(spark, sf0001, "saved_searches"), stored_offers(spark, sf0001)
    assert spark_rows(alerts.fare_alerts(searches, offers, block_rows=7, part_rows=2)) == duck_rows(duck_for(sf0001), FARE_ALERTS_SQL)


def test_wildcards_ties_and_empty_conditions(spark, tmp_path):
    day = dt.datetime(2026, 3, 1)
    offers = [(i, "AAA", d, city, None, None, "return", stops, carrier, None if p is None else decimal.Decimal(p), day + dt.timedelta(i))
              for i, (d, city, stops, carrier, p) in enumerate([
                  ("PAR", "Paris", 0, "100% Air", "9.00"), ("PAR", "Paris", None, "Air_B", "5.00"), ("LIS", "Lisboa", 1, "AirxB", "5.00"),
                  ("ÉVR", "Évreux", 1, None, None), ("ÉVR", None, 1, "a\\b", "7.00")])]
    conditions = [dict(), dict(destination="", carrier=""), dict(destination="pAr"), dict(destination="évr"), dict(carrier="air_b"),
                  dict(carrier="air\\_b"), dict(carrier="0\\%"), dict(carrier="a\\\\b"), dict(stops=1, price_max="5.00"),
                  dict(trip_type="return", notified_at=day + dt.timedelta(1)), dict(destination="p%s"), dict(continent="x")]
    searches = [(i, "AAA" if i < 11 else "BBB", c.get("notified_at"), c.get("destination"), c.get("continent"), c.get("trip_type"),
                 c.get("stops"), c.get("carrier"), decimal.Decimal(c["price_max"]) if "price_max" in c else None) for i, c in enumerate(conditions)]
    spark.createDataFrame(offers, "id long, origin string, destination string, city string, country string, continent string, trip_type string, "
                          "stops int, carrier string, price decimal(10,2), updated_at timestamp").write.parquet(f"{tmp_path}/stored_offers.parquet")
    spark.createDataFrame(searches, "search_id long, origin string, notified_at timestamp, destination string, continent string, trip_type string, "
                          "stops int, carrier string, price_max decimal(10,2)").write.parquet(f"{tmp_path}/saved_searches.parquet")
    con = duckdb.connect()
    for name in os.listdir(tmp_path):
        con.execute(f"create view {name.removesuffix('.parquet')} as select * from '{tmp_path}/{name}/*.parquet'")
    assert spark_rows(fare_alerts_query(spark, str(tmp_path))) == duck_rows(con, FARE_ALERTS_SQL)


def test_counting_newer_offers_in_a_prefix():
    draw = np.random.default_rng(3)
    for size in (0, 1, 5, 64, 200):
        updated = draw.integers(0, 20, size)
        ends, since = draw.integers(0, size + 1, 50), draw.integers(-2, 22, 50)
        assert alerts._newer(updated, ends, since).tolist() == [int((updated[:e] > s).sum()) for e, s in zip(ends, since, strict=True)]


def test_many_groups_are_answered_together():
    draw = np.random.default_rng(4)
    offers = {"k1": draw.integers(0, 6, 300), "k2": draw.integers(0, 2, 300), "id": np.arange(300), "cents": draw.integers(0, 40, 300), "updated": draw.integers(0, 30, 300)}
    searches = {"k1": draw.integers(0, 7, 80), "k2": draw.integers(0, 2, 80), "search_id": np.arange(80), "most": draw.integers(-1, 42, 80), "since": draw.integers(-2, 32, 80)}
    wanted = []
    for k1, k2, number, most, since in zip(*searches.values(), strict=True):
        found = (offers["k1"] == k1) & (offers["k2"] == k2) & (offers["cents"] <= most)
        new = sorted(zip(offers["cents"][found & (offers["updated"] > since)].tolist(), offers["id"][found & (offers["updated"] > since)].tolist(), strict=True))
        wanted.append((int(number), int(found.sum()), len(new), *(new[0] if new else (None, None))))
    assert [tuple(row.values()) for row in alerts._answer(pa.table(offers), pa.table(searches)).to_pylist()] == wanted
