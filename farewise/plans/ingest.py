"""Ingest queries over the landed search and cheapest-quote responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewise.operators import fields, responses, runs
from farewise.session import new_work_dir
from farewise.sources import store
from farewise.sources.tables import (destination_catalog, quote_responses, run_log,
                                     search_responses)


def _ingest(spark: SparkSession, responses_df: DataFrame, endpoint: str, flatten) -> DataFrame:
    """Parse the bodies once, set aside the unparseable ones, append the offers
    to a table and return them as written."""
    work = new_work_dir(spark, f"{endpoint}_offers")
    parsed = responses.parsed_responses(responses_df).persist()
    try:
        store.write_side_table(responses.unparseable(parsed, endpoint), f"{work}/quarantine")
        written = store.write_side_table(flatten(parsed), f"{work}/offers")
    finally:
        parsed.unpersist()
    return written


def ingest_search_responses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten landed search responses into offers (quarantining bad bodies)."""
    catalog = destination_catalog(spark, folder)
    return _ingest(spark, search_responses(spark, folder), "search",
                   lambda parsed: responses.search_offers(parsed, catalog))


def ingest_quote_responses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten landed cheapest-quote responses into offers (quarantining bad bodies)."""
    catalog = destination_catalog(spark, folder)
    return _ingest(spark, quote_responses(spark, folder), "quote",
                   lambda parsed: responses.quote_offers(parsed, catalog))


def itinerary_details_query(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers, stops, stopovers, duration and cabin of every search itinerary."""
    return responses.itinerary_details(search_responses(spark, folder))


def quote_details_query(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers, stops, stopovers, duration and cabin of every cheapest quote."""
    return responses.quote_details(quote_responses(spark, folder))


def quarantine_bad_responses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine side table and the per-run error totals; return the quarantine."""
    work = new_work_dir(spark, "quarantine")
    bad = store.write_side_table(responses.quarantined(search_responses(spark, folder), quote_responses(spark, folder)),
                                 f"{work}/unreadable")
    stored = store.write_side_table(responses.with_run_counts(bad), f"{work}/quarantine")
    store.write_side_table(runs.run_error_totals(run_log(spark, folder), stored),
                           f"{work}/run_errors")
    return stored


def response_offer_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed response: parsed or not, results listed, results priced."""
    return responses.response_offer_counts(search_responses(spark, folder),
                                           quote_responses(spark, folder))


def response_fields_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the landed responses, with types, counts and first and last sighting."""
    return (fields.response_fields(search_responses(spark, folder), "search")
            .unionByName(fields.response_fields(quote_responses(spark, folder), "quote")))
