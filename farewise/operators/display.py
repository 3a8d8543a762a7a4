"""Row projections for the dashboard tables and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.functions.text import non_empty

#: Placeholder shown for a missing value.
DASH = "—"
#: Longest carrier text shown before it is cut and an ellipsis added.
CARRIER_WIDTH = 30


def offers_display(offers: DataFrame) -> DataFrame:
    """Display texts: duration, stop label and class, trip label, carrier, local price."""
    minutes = F.col("duration_min")
    duration_text = F.when(
        minutes > 0,
        F.concat(F.floor(minutes / 60).cast("string"), F.lit("h"),
                 F.lpad(F.pmod(minutes, F.lit(60)).cast("string"), 2, "0"))
    ).otherwise(F.lit(DASH))
    stops = F.col("stops")
    unit = F.when(stops > 1, F.lit(" stops")).otherwise(F.lit(" stop"))
    stop_label = (F.when(stops == 0, F.lit("Direct"))
                  .otherwise(F.concat(stops.cast("string"), unit)))
    stop_class = (F.when(stops == 0, F.lit("green")).when(stops == 1, F.lit("amber"))
                  .otherwise(F.lit("red")))
    trip_label = F.when(F.col("trip_type") == "return", F.lit("Round trip")).otherwise(
        F.lit("One way"))
    carrier = F.col("carrier")
    carrier_text = (F.when(~non_empty(carrier), F.lit(DASH))
                    .when(F.length(carrier) > CARRIER_WIDTH,
                          F.concat(F.substring(carrier, 1, CARRIER_WIDTH), F.lit("…")))
                    .otherwise(carrier))
    local = F.col("price_local")
    local_text = F.when(local.isNull() | (local == 0), F.lit(DASH)).otherwise(local.cast("string"))
    return offers.select("id", duration_text.alias("duration_text"),
                         stop_label.alias("stop_label"), stop_class.alias("stop_class"),
                         trip_label.alias("trip_label"), carrier_text.alias("carrier_text"),
                         local_text.alias("price_local_text"))


def catalog_labels(catalog: DataFrame) -> DataFrame:
    """One label per code: that of the catalog row with the smallest sky_id."""
    first = F.min(F.struct(F.col("sky_id"), F.col("label"))).alias("first")
    return catalog.groupBy(F.col("code")).agg(first).select(
        F.col("code"), F.col("first.label").alias("catalog_label"))


def destination_label_lookup(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each offer's display label, falling back to its city, then its code.

    The label table has one row per catalog code; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    labels = catalog_labels(catalog)
    joined = offers.select("id", "destination", "city").join(
        labels, offers["destination"] == labels["code"], "left")
    fallback = F.when(non_empty(F.col("city")), F.col("city")).otherwise(F.col("destination"))
    return joined.select("id", "destination",
                         F.coalesce(F.col("catalog_label"), fallback).alias("label"))
