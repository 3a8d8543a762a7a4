"""Best-fare aggregates over the stored offer table.

One grouped aggregate (partial + final HashAggregate, one shuffle on the
group keys) feeds the best-fares list, the view over all trip types and the
dashboard variants cut from it (cards, range chart, ranked top 15, selection
summary).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.functions.dates import iso_date_text
from farewise.functions.numbers import half_up_mean
from farewise.functions.text import non_empty
from farewise.operators.ordering import asc, rank_small, top_k

#: Place columns that identify a destination group.
PLACE_KEYS = ["destination", "city", "country", "continent"]


def fare_aggregates() -> list[Column]:
    """The per-group fare figures shared by the best-fare queries."""
    return [
        F.min("price").alias("price_min"),
        F.min("price_local").alias("price_local_min"),
        half_up_mean(F.col("price")).alias("price_mean"),
        F.max("price").alias("price_max"),
        F.min("stops").alias("stops_min"),
        F.count(F.lit(1)).alias("n"),
        F.max("collected_date").alias("last_collected"),
    ]


def best_fare_order() -> list[Column]:
    """Cheapest first (nulls last), then the place columns."""
    return [asc("price_min")] + [asc(k) for k in PLACE_KEYS]


def fare_groups(offers: DataFrame, trip_type: str) -> DataFrame:
    """Per destination group for one trip type (exact match)."""
    return (offers.filter(F.col("trip_type") == F.lit(trip_type))
            .groupBy(*PLACE_KEYS).agg(*fare_aggregates())
            .withColumn("trip_type", F.lit(trip_type)))


def best_fares(offers: DataFrame, trip_type: str = "oneway") -> DataFrame:
    """Best fares per destination group for one trip type, with rank and last collection."""
    ranked = rank_small(fare_groups(offers, trip_type), best_fare_order())
    return ranked.select(
        *PLACE_KEYS, "trip_type", "price_min", "price_local_min", "price_mean", "price_max",
        "stops_min", "n", F.col("rank").cast("int").alias("rank"),
        iso_date_text(F.col("last_collected")).alias("last_collected"),
    ).orderBy("rank")


def best_fares_top(offers: DataFrame, trip_type: str, k: int) -> DataFrame:
    """The ``k`` cheapest destination groups with rank 1..k."""
    top = top_k(fare_groups(offers, trip_type), best_fare_order(), k)
    return top.withColumn("rank", F.col("rank").cast("int"))


def best_fares_ranked(offers: DataFrame, trip_type: str = "oneway", k: int = 15) -> DataFrame:
    """The ``k`` cheapest groups with their rank and fare figures."""
    return best_fares_top(offers, trip_type, k).select(
        "rank", *PLACE_KEYS, "price_min", "price_local_min", "price_mean", "price_max",
        "stops_min", "n").orderBy("rank")


def destination_cards(offers: DataFrame, trip_type: str = "oneway", k: int = 15) -> DataFrame:
    """The ``k`` cheapest groups as cards: place name, prices and a stop tag."""
    top = best_fares_top(offers, trip_type, k)
    name = F.when(non_empty(F.col("city")), F.col("city")).otherwise(F.col("destination"))
    tag = (F.when(F.col("stops_min") == 0, F.lit("Direct"))
           .otherwise(F.concat(F.col("stops_min").cast("string"), F.lit(" stop(s)"))))
    return top.select("rank", "destination", name.alias("name"), "price_min",
                      "price_local_min", tag.alias("tag")).orderBy("rank")


def fare_range_top(offers: DataFrame, trip_type: str = "oneway", k: int = 10) -> DataFrame:
    """Lowest, mean and highest price of the ``k`` cheapest groups."""
    top = best_fares_top(offers, trip_type, k)
    return top.select("rank", "destination", "city", "price_min", "price_mean",
                      "price_max").orderBy("rank")


def view_best_fares(offers: DataFrame) -> DataFrame:
    """Best fares per destination group and trip type, all trip types."""
    grouped = offers.groupBy(*PLACE_KEYS, "trip_type").agg(*fare_aggregates())
    return grouped.select(
        *PLACE_KEYS, "trip_type", "price_min", "price_local_min", "price_mean", "price_max",
        "stops_min", "n", "last_collected",
    ).orderBy(asc("price_min"), *[asc(k) for k in PLACE_KEYS], asc("trip_type"))


def selection_summary(offers: DataFrame, destinations: DataFrame,
                      trip_type: str = "oneway") -> DataFrame:
    """Summary over the groups whose destination is in ``destinations``.

    ``destinations`` is a one-column frame of codes (the user's selection);
    a left-semi join keeps matching groups without duplicating them.
    """
    groups = fare_groups(offers, trip_type).join(
        destinations.select(F.col("destination")).distinct(), "destination", "left_semi")
    mean_or_min = F.when(F.coalesce(F.col("price_mean"), F.lit(0)) == 0,
                         F.col("price_min")).otherwise(F.col("price_mean"))
    return groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.min("price_min").alias("sel_min"),
        F.round(F.try_divide(F.sum(mean_or_min), F.count(mean_or_min)), 0)
        .try_cast("bigint").alias("sel_mean"),
        F.max("price_max").alias("sel_max"),
    ).select(
        F.when(F.col("groups") > 0, F.col("groups")).alias("groups"),
        "sel_min", "sel_mean", "sel_max")


def fare_evolution(offers: DataFrame, destination: str, trip_type: str = "oneway") -> DataFrame:
    """Daily history of one destination code (upper-cased) and trip type."""
    matched = offers.filter((F.col("destination") == F.lit(destination.upper()))
                            & (F.col("trip_type") == F.lit(trip_type)))
    return (matched.groupBy("collected_date").agg(
        F.min("price").alias("price_min"),
        half_up_mean(F.col("price")).alias("price_mean"),
        F.min("price_local").alias("price_local_min"),
        F.count(F.lit(1)).alias("n"))
        .orderBy(asc("collected_date"))
        .select(iso_date_text(F.col("collected_date")).alias("date"),
                "price_min", "price_mean", "price_local_min", "n"))


def multi_fare_evolution(offers: DataFrame, destinations: DataFrame,
                         trip_type: str = "oneway") -> DataFrame:
    """Daily series for several destinations in one pass (semi join, one group-by)."""
    codes = destinations.select(F.upper(F.col("destination")).alias("destination")).distinct()
    matched = (offers.filter(F.col("trip_type") == F.lit(trip_type))
               .join(codes, "destination", "left_semi"))
    return (matched.groupBy("destination", "collected_date").agg(
        F.min("price").alias("price_min"),
        half_up_mean(F.col("price")).alias("price_mean"),
        F.min("price_local").alias("price_local_min"),
        F.count(F.lit(1)).alias("n"))
        .orderBy(asc("destination"), asc("collected_date")))
