"""Headline figures and grouped statistics over the stored offer table.

Every function is one scan plus at most one grouped aggregate; the scalar
figures are computed in a single pass (distinct counts share one Expand).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewise.functions.dates import iso_date_text
from farewise.functions.numbers import half_up_mean, local_from_price
from farewise.functions.text import non_empty, stop_label
from farewise.operators.fares import PLACE_KEYS
from farewise.operators.ordering import asc, desc, rank_small, top_k

#: Size of the distinct-count sketches (2 to this power values): counts are exact
#: up to about 16,000 and within a few per cent above.
SKETCH_SIZE = 14


def _sketched_count(value: Column) -> Column:
    """Distinct non-null values by a theta sketch, in the same pass as other aggregates.

    The sketch skips empty text, so every value gets a letter in front.
    """
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("v"), value), SKETCH_SIZE)), F.lit(0))


def _positive_price():
    return F.when(F.col("price") > 0, F.col("price"))


def stats_overview(offers: DataFrame) -> DataFrame:
    """Offers, distinct destinations and carriers, mean and lowest positive price."""
    positive = _positive_price()
    carrier = F.when(non_empty(F.col("carrier")), F.col("carrier"))
    return offers.agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct(F.col("destination")).alias("destinations"),
        F.count_distinct(carrier).alias("carriers"),
        F.coalesce(half_up_mean(positive), F.lit(0).cast("decimal(14,2)")).alias("mean_price"),
        F.coalesce(F.min(positive), F.lit(0).cast("decimal(10,2)")).alias("min_price"),
    )


def kpi_cards(offers: DataFrame) -> DataFrame:
    """Dashboard KPIs; the lowest price also in local currency."""
    positive = _positive_price()
    carrier = F.when(non_empty(F.col("carrier")), F.col("carrier"))
    figures = offers.agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct(F.col("destination")).alias("destinations"),
        F.count_distinct(carrier).alias("carriers"),
        F.min(positive).alias("min_price"),
    )
    return figures.withColumn("min_price_local", local_from_price(F.col("min_price")))


def approx_stats_overview(offers: DataFrame) -> DataFrame:
    """Headline figures with sketched distinct counts, from one scan and one small row per task."""
    carrier = F.when(non_empty(F.col("carrier")), F.col("carrier"))
    return offers.agg(
        F.count(F.lit(1)).alias("offers"),
        _sketched_count(F.col("destination")).alias("destinations"),
        _sketched_count(carrier).alias("carriers"),
        F.min(_positive_price()).alias("min_price"),
    )


def _continent_offers(offers: DataFrame) -> DataFrame:
    return offers.filter(non_empty(F.col("continent")))


def stats_by_continent(offers: DataFrame) -> DataFrame:
    """Per non-empty continent: count, lowest and mean price, ranked by count."""
    grouped = _continent_offers(offers).groupBy("continent").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("price_min"),
        half_up_mean(F.col("price")).alias("price_mean"))
    ranked = rank_small(grouped, [desc("n"), asc("continent")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "continent", "n",
                         "price_min", "price_mean").orderBy("rank")


def continent_map(offers: DataFrame) -> DataFrame:
    """Per non-empty continent: lowest price and distinct destinations."""
    return _continent_offers(offers).groupBy("continent").agg(
        F.min("price").alias("price_min"),
        F.count_distinct(F.col("destination")).alias("destinations"))


def approx_continent_map(offers: DataFrame) -> DataFrame:
    """Per continent: exact lowest price and a sketched destination count, from one scan."""
    return _continent_offers(offers).groupBy("continent").agg(
        F.min("price").alias("price_min"), _sketched_count(F.col("destination")).alias("destinations"))


def continent_share(offers: DataFrame) -> DataFrame:
    """Count per continent and its share of all counted offers.

    The total is a window over the aggregated rows (one per continent).
    """
    grouped = _continent_offers(offers).groupBy("continent").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return grouped.select("continent", "n", (F.col("n") / total).cast("double").alias("share"))


def stats_by_destination(offers: DataFrame) -> DataFrame:
    """Per destination group with a city: count and prices, ranked cheapest first."""
    grouped = offers.filter(non_empty(F.col("city"))).groupBy(*PLACE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("price_min"),
        half_up_mean(F.col("price")).alias("price_mean"),
        F.min("price_local").alias("price_local_min"))
    ranked = rank_small(grouped, [asc("price_min")] + [asc(k) for k in PLACE_KEYS])
    return ranked.select(F.col("rank").cast("int").alias("rank"), *PLACE_KEYS, "n",
                         "price_min", "price_mean", "price_local_min").orderBy("rank")


def top_destinations_bar(offers: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` cheapest destination groups with a label and local price."""
    grouped = offers.filter(non_empty(F.col("city"))).groupBy(*PLACE_KEYS).agg(
        F.min("price").alias("price_min"))
    top = top_k(grouped, [asc("price_min")] + [asc(k) for k in PLACE_KEYS], k)
    label = F.when(F.col("city") == "", F.col("destination")).otherwise(F.col("city"))
    return top.select(F.col("rank").cast("int").alias("rank"), "destination",
                      label.alias("label"), "price_min",
                      local_from_price(F.col("price_min")).alias("price_min_local")).orderBy("rank")


def _carrier_groups(offers: DataFrame) -> DataFrame:
    return offers.filter(non_empty(F.col("carrier"))).groupBy("carrier")


def route_price_percentiles(offers: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th price percentiles per destination and trip type.

    ``percentile`` keeps a count per distinct price and combines those before the
    shuffle, so a busy route sends its price list, not its offers.
    """
    levels = F.percentile(F.col("price").cast("double"), [0.1, 0.5, 0.9])
    grouped = offers.where(F.col("price").isNotNull()).groupBy("destination", "trip_type").agg(
        F.count(F.lit(1)).alias("n"), levels.alias("p"))
    return grouped.select("destination", "trip_type", "n", *(F.col("p")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))))


def stats_by_carrier(offers: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` busiest non-empty carriers with lowest and mean price."""
    grouped = _carrier_groups(offers).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("price_min"),
        half_up_mean(F.col("price")).alias("price_mean"))
    top = top_k(grouped, [desc("n"), asc("carrier")], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "carrier", "n", "price_min",
                      "price_mean").orderBy("rank")


def view_carrier_stats(offers: DataFrame) -> DataFrame:
    """Per non-empty carrier: count, prices and distinct destinations."""
    return _carrier_groups(offers).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("price_min"),
        half_up_mean(F.col("price")).alias("price_mean"),
        F.count_distinct(F.col("destination")).alias("destinations"),
    ).orderBy(desc("n"), asc("carrier"))


def _stops_groups(offers: DataFrame) -> DataFrame:
    return offers.groupBy("stops").agg(
        F.count(F.lit(1)).alias("n"),
        half_up_mean(F.col("price")).alias("price_mean"))


def stats_by_stops(offers: DataFrame) -> DataFrame:
    """Per number of stops (null a group): count and mean price."""
    return _stops_groups(offers).orderBy(asc("stops"))


def stops_labels(offers: DataFrame) -> DataFrame:
    """Per non-null number of stops: count, mean price and display label."""
    grouped = _stops_groups(offers.filter(F.col("stops").isNotNull()))
    return grouped.select("stops", stop_label(F.col("stops")).alias("label"), "n",
                          "price_mean").orderBy(asc("stops"))


def _by_collection_date(offers: DataFrame) -> DataFrame:
    return offers.groupBy("collected_date").agg(
        F.min("price").alias("price_min"),
        half_up_mean(F.col("price")).alias("price_mean"),
        F.count(F.lit(1)).alias("n"))


def collection_evolution(offers: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` latest collection days: lowest and mean price, count."""
    latest = _by_collection_date(offers).orderBy(desc("collected_date")).limit(k)
    return latest.select(iso_date_text(F.col("collected_date")).alias("date"), "price_min",
                         "price_mean", "n").orderBy(desc("date"))


def collection_timeline(offers: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` latest collection days, returned oldest first."""
    latest = _by_collection_date(offers).orderBy(desc("collected_date")).limit(k)
    return latest.select("collected_date", "n", "price_min").orderBy(asc("collected_date"))


def view_fare_evolution(offers: DataFrame) -> DataFrame:
    """Lowest and mean price and count per destination, city and collection day."""
    return offers.groupBy("destination", "city", "collected_date").agg(
        F.min("price").alias("price_min"),
        half_up_mean(F.col("price")).alias("price_mean"),
        F.count(F.lit(1)).alias("n"),
    ).orderBy(asc("destination"), asc("city"), asc("collected_date"))


#: Offers not refreshed for longer than this before the table's latest update are stale.
STALE_AFTER_HOURS = 72


def observation_freshness(offers: DataFrame,
                          stale_after_hours: int = STALE_AFTER_HOURS) -> DataFrame:
    """Per destination: offers, last refresh, hours since it, and the stale share.

    The as-of time is the table's latest ``updated_at`` (a one-row
    aggregate, broadcast onto every row); the per-destination figures are one
    grouped aggregate combined map-side.
    """
    as_of = offers.agg(F.max("updated_at").alias("_ref"))
    age_hours = (F.col("_ref").cast("long") - F.col("updated_at").cast("long")) / 3600.0
    rows = offers.select("destination", "updated_at").crossJoin(F.broadcast(as_of))
    grouped = rows.groupBy("destination").agg(
        F.count(F.lit(1)).alias("offers"),
        F.max("updated_at").alias("last_update"),
        F.max("_ref").alias("_ref"),
        F.count(F.when(age_hours > stale_after_hours, F.lit(1))).alias("stale"))
    hours = (F.col("_ref").cast("long") - F.col("last_update").cast("long")) / 3600.0
    return grouped.select(
        "destination", "offers", "last_update",
        F.round(hours, 2).cast("double").alias("hours_since"),
        F.col("stale").cast("bigint").alias("stale"),
        (F.col("stale") / F.col("offers")).cast("double").alias("stale_share"))
