"""Sketched distinct counts and price percentiles on generated offers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from farewise.operators import stats


def generated(spark, destinations, carriers):
    return spark.range(3 * destinations).select(
        F.concat(F.lit("D"), F.col("id") % destinations).alias("destination"),
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("C"), F.col("id") % carriers)).otherwise("").alias("carrier"),
        F.lit("Asia").alias("continent"), (F.col("id") + 1).cast("decimal(10,2)").alias("price"))


def test_sketched_counts(spark):
    small = stats.approx_stats_overview(generated(spark, 5000, 900)).first()
    assert (small.offers, small.destinations, small.carriers) == (15000, 5000, 900)
    large = generated(spark, 60000, 25000)
    row = stats.approx_stats_overview(large).first()
    assert abs(row.destinations - 60000) < 3000 and abs(row.carriers - 25000) < 1250 and row.min_price == 1
    place = stats.approx_continent_map(large).first()
    assert abs(place.destinations - 60000) < 3000 and place.price_min == 1
    assert tuple(stats.approx_stats_overview(large.limit(0)).first()) == (0, 0, 0, None)


def test_sketched_counts_scan_the_table_once(spark, sf001):
    from farewise.plans import dashboards
    for query in (dashboards.approx_stats_overview_query, dashboards.approx_continent_map_query):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1


def test_price_percentiles(spark):
    rows = [("A", "oneway", p) for p in (10, 20, 30, 40)] + [("A", None, 5), ("B", "return", None)]
    offers = spark.createDataFrame([(d, t, p and Decimal(p)) for d, t, p in rows], "destination string, trip_type string, price decimal(10,2)")
    found = {(r.destination, r.trip_type): (r.n, round(r.p10, 9), r.p50, round(r.p90, 9)) for r in stats.route_price_percentiles(offers).collect()}
    assert found == {("A", "oneway"): (4, 13.0, 25.0, 37.0), ("A", None): (1, 5.0, 5.0, 5.0)}
