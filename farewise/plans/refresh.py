"""The scheduled refresh: bring the offer table and the roll-up up to date with what has landed.

One folder keeps the state between refreshes: versioned tables of the offers,
the roll-up and the run log, and the landing time up to which each refresh
went. A refresh takes everything that landed after the last one, whatever run
it belongs to, so late records are neither lost nor counted twice. Its range
is written down first and its roll-up last. One that failed is repeated over
the same range and keeps what was already written.

Records apply in the order in which they were collected. A late record
therefore never overwrites a newer one, and any number of refreshes gives the
same tables as one over everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.operators import cleaning, items, responses, rollup, runs, upsert
from farewise.operators.ordering import with_position
from farewise.session import new_work_dir
from farewise.sources import batches, parts, versions
from farewise.sources.tables import (destination_catalog, offer_records, quote_responses, run_log, search_responses,
                                     stored_offers, stored_rollup)

#: Records that one refresh can number; later refreshes number theirs above.
NUMBERS_PER_REFRESH = 1 << 40


def begin_state(state: str, offers: DataFrame, rolled_up: DataFrame, log: DataFrame) -> None:
    """Write the tables that the first refresh continues from, unless they are there."""
    spark = offers.sparkSession
    if versions.latest_number(spark, f"{state}/stored_offers") is None:
        parts.begin(upsert.with_merge_order(offers), f"{state}/stored_offers", "offer_key")
    for name, table in (("run_log", log), ("destination_rollup", rolled_up)):
        if versions.latest_number(spark, f"{state}/{name}") is None:
            versions.commit_version(table, f"{state}/{name}", 0)


def current(spark: SparkSession, state: str, name: str) -> DataFrame:
    if name == "stored_offers":
        return parts.read(spark, f"{state}/{name}")
    return spark.read.parquet(versions.latest_version(spark, f"{state}/{name}"))


def in_collection_order(classified: DataFrame, first_number: int) -> DataFrame:
    """Accepted records with ``applied_at``, the time of collection, and numbers in that order."""
    accepted = (classified.where(F.col("status") == cleaning.STATUS_ACCEPTED)
                .select(*cleaning.CLEAN_COLUMNS, "origin_city", "_kind", "_id", "_item").drop("record_id"))
    collected = F.concat_ws(" ", F.col("collected_date").cast("string"), "collected_time").try_cast("timestamp")
    timed = accepted.withColumn("applied_at", F.coalesce(collected, "landed_at"))
    order = [F.col(c) for c in ("applied_at", "landed_at", "_kind", "_id", "_item")]
    return with_position(timed, order, "record_id", first_number).drop("_kind", "_id", "_item")


def _range(spark: SparkSession, state: str, number: int, until: dt.datetime) -> tuple[dt.datetime | None, dt.datetime]:
    """Landing times after and up to which refresh ``number`` goes; a repeated one keeps its range."""
    root = f"{state}/ranges"
    known = versions.committed(spark, root)
    if number not in known:
        versions.commit_version(spark.createDataFrame([(until,)], "until timestamp"), root, number)
        known = versions.committed(spark, root)
    ends = [spark.read.parquet(known[n]).first()[0] if n in known else None for n in (number - 1, number)]
    return ends[0], ends[1]


def refresh(state: str, search: DataFrame, quote: DataFrame, catalog: DataFrame, records: DataFrame | None = None,
            until: dt.datetime | None = None, task_id: str = "refresh") -> DataFrame:
    """Apply what landed since the last refresh, up to ``until`` (default: all); the closed run-log row.

    The run-log row is written as running first, and closed with the number of
    offers, or with the error's text if the refresh fails.
    """
    spark = search.sparkSession
    number = versions.latest_number(spark, f"{state}/destination_rollup") + 1
    landed = [df for df in (search, quote, records) if df is not None]
    if until is None:
        times = [df.agg(F.max("landed_at")).first()[0] for df in landed]
        until = max((t for t in times if t is not None), default=dt.datetime(1970, 1, 1))
    log = current(spark, state, "run_log")
    log_id = (log.agg(F.max("log_id")).first()[0] or 0) + 1
    started = dt.datetime.now()

    def write_log(status: str, collected: int = 0, errors: int = 0, message: str | None = None) -> DataFrame:
        ended = None if status == "running" else dt.datetime.now()
        row = spark.createDataFrame([(log_id, task_id, started, ended, status, collected, 0, errors,
                                      message and message[:runs.MESSAGE_WIDTH])], log.schema)
        versions.commit_version(log.unionByName(row), f"{state}/run_log")
        return row

    write_log("running")
    try:
        since, until = _range(spark, state, number, until)
        new = F.col("landed_at") <= F.lit(until)
        if since is not None:
            new = new & (F.col("landed_at") > F.lit(since))
        search, quote = search.where(new), quote.where(new)
        offers = items.response_records(search, quote, catalog)
        if records is not None:
            offers = offers.unionByName(items.flat_records(records.where(new)))
        batches.write_batch(cleaning.classify_records(cleaning.distinct_records(offers)), f"{state}/classified", number)
        classified = batches.read_batch(spark, f"{state}/classified", number)
        batches.write_batch(responses.quarantined(search, quote), f"{state}/quarantine", number)
        errors = batches.read_batch(spark, f"{state}/quarantine", number).count()
        cleaned = in_collection_order(classified, number * NUMBERS_PER_REFRESH)
        if versions.latest_number(spark, f"{state}/stored_offers") < number:
            upsert.upsert_into(f"{state}/stored_offers", cleaned, number)
        versions.commit_version(rollup.merge_states(current(spark, state, "destination_rollup"), rollup.rollup_state(cleaned)),
                                f"{state}/destination_rollup", number)
        collected = cleaned.count()
    except Exception as error:
        write_log("error", errors=1, message=str(error) or type(error).__name__)
        raise
    return write_log("success", collected, errors, f"{collected} offers stored, {errors} unreadable responses")


def rejected(spark: SparkSession, state: str) -> DataFrame:
    """Offers that no refresh stored, with the rule or storage check they failed."""
    classified = batches.read_batches(spark, f"{state}/classified")
    return classified.where(F.col("status") != cleaning.STATUS_ACCEPTED).select(
        "record_id", "run_id", "status", "reason", "destination", "price", "landed_at")


def _landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return search_responses(spark, folder), quote_responses(spark, folder), destination_catalog(spark, folder)


def no_rollup(spark: SparkSession) -> DataFrame:
    """The roll-up state before any observation."""
    return spark.createDataFrame([], (
        "destination string, n bigint, price_sum decimal(38,2), price_min decimal(10,2), price_max decimal(10,2), "
        "first struct<ord:struct<landed_at:timestamp,record_id:bigint>,city:string,country:string,continent:string>, "
        "last struct<ord:struct<landed_at:timestamp,record_id:bigint>,collected_date:date>"))


def collection_refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored offers with everything landed; the run-log row that the job closed."""
    state = new_work_dir(spark, "refresh")
    begin_state(state, stored_offers(spark, folder), no_rollup(spark), run_log(spark, folder))
    return refresh(state, *_landed(spark, folder), offer_records(spark, folder))


def rebuild(spark: SparkSession, folder: str, state: str) -> None:
    """Build the offer table and the roll-up in ``state`` from everything that ever landed."""
    begin_state(state, stored_offers(spark, folder).limit(0), no_rollup(spark), run_log(spark, folder).limit(0))
    refresh(state, *_landed(spark, folder), offer_records(spark, folder), task_id="rebuild")


def rebuild_stored_offers_query(spark: SparkSession, folder: str) -> DataFrame:
    """The offer table rebuilt from all landed responses and records, in collection order."""
    state = new_work_dir(spark, "rebuild")
    rebuild(spark, folder, state)
    return current(spark, state, "stored_offers").select(*upsert.STORED_COLUMNS)


def successive_refreshes_query(spark: SparkSession, folder: str) -> DataFrame:
    """The roll-up and offers per destination after two refreshes, the second continuing the first."""
    state = new_work_dir(spark, "refreshes")
    search, quote, catalog = _landed(spark, folder)
    log = spark.createDataFrame([], run_log(spark, folder).schema)
    begin_state(state, stored_offers(spark, folder), rollup.state_of_stored(stored_rollup(spark, folder)), log)
    half = search.select("landed_at").union(quote.select("landed_at")).agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    for until in (half or dt.datetime(1970, 1, 1), None):
        refresh(state, search, quote, catalog, until=until)
    offers = current(spark, state, "stored_offers").groupBy("destination").agg(
        F.count(F.lit(1)).alias("offers"), F.min("price").alias("offers_price_min"))
    return (rollup.rollup_view(current(spark, state, "destination_rollup")).join(offers, "destination", "left")
            .select("destination", "city", "country", "continent", "price_min", "price_mean", "price_max", "n", "last_date",
                    F.coalesce("offers", F.lit(0)).alias("offers"), "offers_price_min"))
