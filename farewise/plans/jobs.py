"""Maintenance jobs: export and stepwise-mean replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.operators import cleaning, export, replay, rollup
from farewise.session import new_work_dir
from farewise.sources import versions
from farewise.sources.tables import offer_records, stored_offers

EXPORT_OFFERS_JSON_SQL = """
select origin, count(*) as total, 'stored_offers' as source from stored_offers group by origin
"""


def export_offers_json_query(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored table as JSON lines with per-origin metadata."""
    work = new_work_dir(spark, "export")
    meta = export.export_offers_json(stored_offers(spark, folder), work,
                                     dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return meta.select("origin", "total", "source")


def destination_rollup_replay_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stepwise-rounded mean beside the exact mean, per destination.

    The cleaned records feed both means, so they are persisted once; the exact
    roll-up state is committed as a table version (it is the mergeable state
    later runs build on) and the stepwise state is the fold's last round.
    """
    cleaned = cleaning.accepted_offers(offer_records(spark, folder)).persist()
    try:
        stepwise = replay.stepwise_mean(cleaned)
        exact = rollup.rollup_state(cleaned)
        root = new_work_dir(spark, "destination_rollup")
        path = versions.commit_version(exact, root)
    finally:
        cleaned.unpersist()
    means = rollup.rollup_view(spark.read.parquet(path)).select(
        "destination", F.col("price_mean").alias("mean_exact"))
    return stepwise.join(means, "destination").select("destination", "n", "mean_stepwise",
                                                      "mean_exact")
