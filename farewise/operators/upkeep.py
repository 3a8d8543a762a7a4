"""Upkeep of the stored offer table: place names made uniform, and fares no longer on sale moved out.

Both jobs reduce the table to one small row per destination, origin or trip
first, combined in every task, and join that back to the offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.functions.text import non_empty
from farewise.sources import versions

PLACE_NAMES = ["city", "country", "continent"]
CURRENT, DEPARTED, REPLACED = "current", "departed", "replaced"


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where null equals null; the keys of ``right`` start with an underscore."""
    condition = [left[k].eqNullSafe(right[f"_{k}"]) for k in keys]
    return left.join(right, condition, "left").drop(*(f"_{k}" for k in keys))


def _usual_names(offers: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Most frequent non-empty value of each of ``names`` per ``key``; of equally frequent ones the first in text order."""
    values = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in names)))
    counts = (offers.select(F.col(key).alias(f"_{key}"), values.alias("_v")).select(f"_{key}", "_v.*")
              .where(non_empty(F.col("value"))).groupBy(f"_{key}", "name", "value").count())
    first = F.struct(-F.col("count"), F.col("value").alias("value"))
    return counts.groupBy(f"_{key}").agg(*(F.min(F.when(F.col("name") == n, first))["value"].alias(f"_usual_{n}") for n in names))


def repair_offer_places(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """``offers`` with one city, country and continent per destination and one origin city per origin.

    The catalog's names count; a destination that it lacks takes its most
    frequent stored ones. ``changed`` tells whether a row differs from before.
    """
    listed = catalog.groupBy(F.col("code").alias("_destination")).agg(
        F.min_by(F.struct(*PLACE_NAMES), "sky_id").alias("_listed"))
    found = _same(offers, _usual_names(offers, "destination", PLACE_NAMES), ["destination"])
    found = _same(found, _usual_names(offers, "origin", ["origin_city"]), ["origin"])
    found = found.join(listed, found["destination"] == listed["_destination"], "left")
    names = {n: F.when(F.col("_listed").isNotNull(), F.col("_listed")[n]).otherwise(F.col(f"_usual_{n}")) for n in PLACE_NAMES}
    names["origin_city"] = F.col("_usual_origin_city")
    changed = F.lit(False)
    for name, value in names.items():
        changed = changed | ~F.col(name).eqNullSafe(value)
    return found.select(*(names.get(c, F.col(c)).alias(c) for c in offers.columns), changed.alias("changed"))


def offer_states(offers: DataFrame) -> DataFrame:
    """``offers`` with ``last_collected``, the latest collection day of their trip, and ``state``.

    Offers are departed once their departure day is before the table's latest
    update, and replaced when their trip was collected again on a later day.
    Those without a departure day stay current.
    """
    trip = ["origin", "destination", "_depart_day", "trip_type"]
    dated = offers.withColumn("_depart_day", F.to_date("depart_ts"))
    latest = (dated.where(F.col("_depart_day").isNotNull())
              .groupBy(*(F.col(c).alias(f"_{c}") for c in trip)).agg(F.max("collected_date").alias("last_collected")))
    today = offers.agg(F.to_date(F.max("updated_at")).alias("_today"))  # one row
    later = F.col("collected_date").isNull() | (F.col("collected_date") < F.col("last_collected"))
    state = (F.when(F.col("_depart_day") < F.col("_today"), DEPARTED)
             .when(F.col("last_collected").isNotNull() & later, REPLACED).otherwise(CURRENT))
    return (_same(dated, latest, trip).join(F.broadcast(today))
            .select(*offers.columns, "last_collected", state.alias("state")))


def retire_offers(offers: DataFrame, root: str, number: int | None = None) -> DataFrame:
    """Write current and retired offers to the table at ``root``; all of them with their state.

    Both are parts of one version, which readers see whole or not at all. So an
    offer is never in both tables or in none, wherever a run is interrupted.
    """
    stated = offer_states(offers).withColumn("retired", F.col("state") != CURRENT)
    path = versions.commit_version(stated, root, number, partition_by="retired")
    return offers.sparkSession.read.schema(stated.schema).parquet(path)


def current_offers(spark: SparkSession, root: str) -> DataFrame:
    """The offer table that the last retirement left."""
    found = spark.read.parquet(versions.latest_version(spark, root))
    return found.where("retired = 'false'").drop("retired", "state", "last_collected")


def retired_offers(spark: SparkSession, root: str) -> DataFrame:
    """The archive: what every retirement so far moved out of the offer table."""
    folders = list(versions.committed(spark, root).values())
    found = spark.read.parquet(folders[0])
    for folder in folders[1:]:
        found = found.unionByName(spark.read.parquet(folder))
    return found.where("retired = 'true'").drop("retired")
