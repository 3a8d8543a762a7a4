"""When to book: how fares move towards departure, and fares far below the usual ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURVE = ["origin", "trip_type"]
ROUTE = ["origin", "destination", "trip_type"]
#: Days before a fare's own whose fares are the usual ones, and the share of their median that is unusually low.
USUAL_DAYS, LOW_FACTOR = 28, 0.5


def _week_effects(rows: pd.DataFrame) -> pd.DataFrame:
    """Solve one curve: the effect of each week, relative to the first week linked with it."""
    weeks = np.unique(rows["week"])
    i, j = np.searchsorted(weeks, rows["week"]), np.searchsorted(weeks, rows["other"])
    shared = np.zeros((len(weeks), len(weeks)))
    shared[i, j] = rows["shared"]
    pull, trips = np.bincount(i, rows["pull"]), np.bincount(i, rows["trips"])
    system = np.diag(trips) - shared
    effect, base = np.zeros(len(weeks)), np.full(len(weeks), -1)
    for first in range(len(weeks)):
        if base[first] >= 0:
            continue
        linked = np.arange(len(weeks)) == first
        while (grown := (shared[linked] > 0).any(axis=0)).sum() > linked.sum():
            linked = grown
        rest = np.flatnonzero(linked)[1:]
        effect[rest] = np.linalg.solve(system[np.ix_(rest, rest)], pull[rest])
        base[linked] = weeks[first]
    return pd.DataFrame({**{c: rows[c].iloc[0] for c in CURVE}, "weeks_before": weeks, "base": base,
                         "trips": trips.astype(np.int64), "index": 100 * np.exp(effect)})


def booking_curve(cleaned: DataFrame) -> DataFrame:
    """Fare level by whole weeks before departure, from trips seen in several weeks.

    The lowest fares of each trip and week are fitted as log fare = trip effect + week
    effect, by least squares, for each origin and trip type. A trip's own
    effect drops out as its mean, which leaves sums for pairs of weeks: they
    are added up in all tasks, and one task solves a matrix as wide as the
    number of weeks, however many trips there are. 100 is the level of ``base``,
    the first week that common trips link with the row's.
    """
    before = F.floor(F.date_diff("depart_date", "collected_date") / 7).cast("int")
    fares = (cleaned.where(F.col("depart_date") >= F.col("collected_date"))
             .groupBy(*CURVE, "destination", "depart_date", before.alias("week"))
             .agg(F.log(F.min("price").cast("double")).alias("fare")))
    trips = fares.groupBy(*CURVE, "destination", "depart_date").agg(
        F.collect_list(F.struct("week", "fare")).alias("fares"), F.avg("fare").alias("mean"), F.count(F.lit(1)).alias("n"))
    pairs = (trips.select(*CURVE, "mean", "n", "fares", F.explode("fares").alias("own"))
             .select(*CURVE, "n", F.col("own.week").alias("week"), (F.col("own.fare") - F.col("mean")).alias("above"),
                     F.explode("fares.week").alias("other")))
    sums = pairs.groupBy(*CURVE, "week", "other").agg(
        F.sum(1 / F.col("n")).alias("shared"), F.sum(F.col("above") / F.col("n")).alias("pull"),
        F.count(F.when(F.col("week") == F.col("other"), 1)).alias("trips"))
    return sums.groupBy(*CURVE).applyInPandas(
        _week_effects, "origin string, trip_type string, weeks_before int, base int, trips long, index double")


def unusual_fares(cleaned: DataFrame, days: int = USUAL_DAYS, factor: float = LOW_FACTOR) -> DataFrame:
    """Fares of at most ``factor`` times the median of their route over the ``days`` days before.

    Fares are first counted per route, day and price. A day then passes these
    counts on to the days that look back on it, so a busy route costs as
    much as it has different prices. Medians of whole cents are exact.
    """
    cents = (F.col("price") * 100).cast("long")
    counts = cleaned.groupBy(*ROUTE, "collected_date", cents.alias("cents")).count()
    later = F.explode(F.sequence(F.lit(1), F.lit(days)))
    usual = (counts.withColumn("later", later)
             .groupBy(*ROUTE, F.date_add("collected_date", F.col("later")).alias("collected_date"))
             .agg((F.percentile("cents", 0.5, F.col("count")) * 10).cast("long").alias("mills"), F.sum("count").alias("seen")))
    usual = usual.withColumn("usual", (F.col("mills").cast("decimal(14,0)") / 1000).cast("decimal(11,3)"))
    limit = F.lit(str(factor)).cast("decimal(18,9)") * F.col("usual")
    return cleaned.join(usual, [*ROUTE, "collected_date"]).where(F.col("price") <= limit).select(
        "record_id", *ROUTE, "depart_date", "collected_date", "price", "usual", "seen")
