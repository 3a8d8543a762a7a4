"""Flattened response offers shaped as landed offer records.

Offers flattened from responses go through the same cleaning as landed flat
records, so both are turned into the record layout (raw text columns) first,
with columns that state their order: ``_kind`` (search, quote, flat record),
``_id`` (of the response or record) and ``_item`` (position in the response).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.operators import responses

#: Currency of flattened prices.
BASE_CURRENCY = "USD"
#: Kinds of landed offers, in the order in which those landed together apply.
SEARCH, QUOTE, RECORD = 0, 1, 2


def _as_records(offers: DataFrame, kind: int) -> DataFrame:
    arrive = F.col("arrive_date") if "arrive_date" in offers.columns else F.lit(None)
    return offers.select(
        F.col("response_id").alias("record_id"),
        "run_id", F.col("collected_at").alias("landed_at"), "offer_key", "origin",
        "destination", F.lit(None).cast("string").alias("origin_city"), "city", "country",
        "continent", "depart_date", arrive.cast("string").alias("arrive_date"),
        F.col("duration_min").cast("string").alias("duration_min"),
        "depart_time", "arrive_time",
        F.col("price").cast("string").alias("price"),
        F.lit(BASE_CURRENCY).alias("currency"),
        F.floor(F.col("price_local")).cast("string").alias("price_local"),
        "carrier", "cabin", F.col("stops").cast("string").alias("stops"), "stopovers",
        "trip_type",
        F.date_format("collected_at", "yyyy-MM-dd").alias("collected_date"),
        F.date_format("collected_at", "HH:mm:ss").alias("collected_time"),
        "source", F.lit(kind).alias("_kind"), F.col("response_id").alias("_id"), F.col("item_index").alias("_item"))


def response_records(search: DataFrame, quote: DataFrame, catalog: DataFrame) -> DataFrame:
    """All priced offers of both response tables in the landed-record layout.

    Offer fields and details come from the same parsed, exploded items, so each
    body is parsed once and nothing is joined back.
    """
    s = _as_records(responses.search_offers_with_details(search, catalog), SEARCH)
    q = _as_records(responses.quote_offers_with_details(quote, catalog), QUOTE)
    return s.unionByName(q)


def flat_records(records: DataFrame) -> DataFrame:
    """Landed flat records with the same order columns."""
    return records.withColumns({"_kind": F.lit(RECORD), "_id": F.col("record_id"), "_item": F.lit(0)})
