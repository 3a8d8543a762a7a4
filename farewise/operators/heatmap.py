"""Calendar heatmap of the lowest fare per departure day.

The matching offers (optionally cut to the ``cap`` cheapest, a top-k) are
reduced to one price per departure day, and those to a single row: the scale
(lowest, highest, count) and a map from day to price. A 31-day calendar made
from the base date looks its days up there, so the offers are scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.operators.listing import place_match
from farewise.operators.ordering import asc

#: The calendar shows base+FIRST_DAY .. base+LAST_DAY inclusive (31 days).
FIRST_DAY = 7
LAST_DAY = 37

#: Band thresholds on the relative position in the price range.
LOW_BELOW = 0.33
MID_BELOW = 0.66


def fare_heatmap(offers: DataFrame, text: str, trip_type: str, base_date: dt.date,
                 cap: int | None = 100) -> DataFrame:
    """Lowest fare per departure day on the 31-day calendar, with price bands."""
    spark = offers.sparkSession
    matched = offers.filter((F.col("trip_type") == F.lit(trip_type)) & place_match(text))
    if cap is not None:
        matched = matched.select("id", "price", "depart_ts").orderBy(
            asc("price"), asc("id")).limit(cap)
    days = (matched.select(F.to_date("depart_ts").alias("d"), "price")
            .filter(F.col("d").isNotNull() & F.col("price").isNotNull() & (F.col("price") != 0))
            .groupBy("d").agg(F.min("price").alias("day_price")))
    scale = days.agg(F.min("day_price").alias("lo"), F.max("day_price").alias("hi"),
                     F.count(F.lit(1)).cast("int").alias("days_with_price"),
                     F.map_from_entries(F.collect_list(F.struct("d", "day_price"))).alias("prices"))
    base = F.lit(base_date)
    spine = spark.range(FIRST_DAY, LAST_DAY + 1).select(
        F.date_add(base, F.col("id").cast("int")).alias("day"))
    first_day = F.date_add(base, F.lit(FIRST_DAY))
    span = F.col("hi") - F.col("lo")
    rng = F.when(span == 0, F.lit(1)).otherwise(span).cast("double")
    ratio = (F.col("day_price") - F.col("lo")).cast("double") / rng
    band = (F.when(F.col("day_price").isNull(), F.lit("none"))
            .when(F.col("ratio") < LOW_BELOW, F.lit("low"))
            .when(F.col("ratio") < MID_BELOW, F.lit("mid"))
            .otherwise(F.lit("high")))
    intensity = (F.when(F.col("day_price").isNull(), F.lit(None).cast("double"))
                 .when(F.col("ratio") < LOW_BELOW, 0.5 + 1.5 * F.col("ratio"))
                 .when(F.col("ratio") < MID_BELOW, 0.5 + F.col("ratio"))
                 .otherwise(0.5 + 0.8 * F.col("ratio")))
    joined = (spine.crossJoin(F.broadcast(scale))
              .withColumn("day_price", F.try_element_at("prices", F.col("day"))))
    return (joined.withColumn("ratio", ratio)
            .select("day", "day_price", "lo", "hi", "ratio", band.alias("band"),
                    intensity.alias("intensity"),
                    (F.dayofweek(first_day) - 1).cast("int").alias("offset"),
                    "days_with_price")
            .orderBy("day"))
