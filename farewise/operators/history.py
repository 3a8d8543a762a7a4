"""What the stored offer table forgets: fare periods, and forecasts learnt from past observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewise.operators.ordering import with_position

#: One trip: where from and to, when, and whether it includes the way back.
TRIP = ["origin", "destination", "depart_date", "trip_type"]
#: Share of the newest observations that are forecast from the others.
FORECAST_SHARE = 5
#: Weight of a group's next wider estimate, in observations.
PRIOR_WEIGHT = 2.0


def lowest_fare_history(cleaned: DataFrame) -> DataFrame:
    """Periods of unchanged lowest fare per trip.

    Observations are first reduced to one fare per trip and collection day, so
    the windows hold as many rows as a trip has days, however busy it is.
    """
    daily = (cleaned.where(F.col("depart_date").isNotNull())
             .groupBy(*TRIP, "collected_date").agg(F.min("price").alias("price")))
    by_day = Window.partitionBy(*TRIP).orderBy("collected_date")
    starts = F.coalesce(F.col("price") != F.lag("price").over(by_day), F.lit(True)).cast("int")
    numbered = daily.withColumn("_starts", starts).withColumn("_period", F.sum("_starts").over(by_day))
    periods = numbered.groupBy(*TRIP, "_period").agg(
        F.min("collected_date").alias("valid_from"), F.min("price").alias("price"), F.count(F.lit(1)).alias("days"))
    in_order = Window.partitionBy(*TRIP).orderBy("_period")
    return periods.select(
        *TRIP, "valid_from", F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"), "price", "days",
        (F.col("price") - F.lag("price").over(in_order)).cast("decimal(11,2)").alias("change"))


def fare_forecast(cleaned: DataFrame) -> DataFrame:
    """Expected price of the newest fifth of the observations, learnt from the others.

    Estimates go from wide to narrow: all fares, a destination and trip type,
    then its departure day. Each is the mean log price of its observations, drawn towards the
    wider one where there are few, so places without history still get a price.
    """
    placed = with_position(cleaned.select("record_id", "landed_at", *TRIP, "price"),
                           [F.col("landed_at"), F.col("record_id")], "_at", 0)
    total = placed.agg(F.count(F.lit(1)).alias("_total"))  # one row
    split = placed.join(F.broadcast(total)).withColumn("_new", F.col("_at") >= F.col("_total") - F.expr(f"_total div {FORECAST_SHARE}"))
    past = split.where(~F.col("_new")).withColumn("_log", F.log(F.col("price").cast("double")))
    forecast = split.where("_new").withColumn("_expected", F.lit(None).cast("double"))
    everything = past.agg(F.avg("_log").alias("_all"))
    forecast = forecast.join(F.broadcast(everything)).withColumn("_expected", F.coalesce("_all", F.lit(0.0)))
    for keys in (["destination", "trip_type"], ["destination", "trip_type", "depart_date"]):
        known = past.groupBy(*keys).agg(F.sum("_log").alias("_sum"), F.count(F.lit(1)).alias("_n"))
        drawn = (F.col("_sum") + PRIOR_WEIGHT * F.col("_expected")) / (F.col("_n") + PRIOR_WEIGHT)
        forecast = (forecast.join(known, keys, "left")
                    .withColumn("_expected", F.coalesce(drawn, "_expected")).drop("_sum", "_n"))
    return forecast.select("record_id", "destination", "trip_type", "depart_date", "price", F.exp("_expected").alias("predicted"))
