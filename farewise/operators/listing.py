"""Filtered, sorted and paged offer lists, free-text search and point lookup.

Filters are composed as one AND-ed predicate so Catalyst can push the
equality parts (trip type, stops, id) into the Parquet scan; the contains
matches run in the scan's projection. Pages use ``orderBy().offset().limit()``
which plans as a TakeOrderedAndProject: each task keeps only its best
``offset + limit`` rows, so no full sort is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewise.functions.text import any_ilike_contains, ilike_contains
from farewise.operators.ordering import asc, desc, rank_small, with_position

#: Columns the offer list may be sorted by; anything else sorts by price.
SORTABLE = ("price", "depart_ts", "duration_min", "collected_date", "stops")

DEFAULT_LIMIT = 20
MAX_LIMIT = 100
SEARCH_LIMIT = 50
#: Deepest page end served by a top-k (each task keeps this many rows); deeper
#: pages number the whole filtered list with distributed positions instead.
TOP_K_DEPTH = 10_000

LIST_COLUMNS = ["id", "destination", "city", "country", "price", "trip_type", "stops",
                "duration_min", "depart_ts", "collected_date"]


@dataclass(frozen=True)
class OfferQuery:
    """Parameters of the offers endpoint; every filter is optional."""

    destination: str | None = None
    continent: str | None = None
    trip_type: str | None = None
    stops: int | None = None
    carrier: str | None = None
    sort: str | None = None
    order: str | None = None
    page: int | None = None
    limit: int | None = None

    @property
    def clamped_limit(self) -> int:
        value = DEFAULT_LIMIT if self.limit is None else int(self.limit)
        return max(1, min(MAX_LIMIT, value))

    @property
    def clamped_page(self) -> int:
        value = 1 if self.page is None else int(self.page)
        return max(1, value)

    @property
    def sort_column(self) -> str:
        return self.sort if self.sort in SORTABLE else "price"

    @property
    def descending(self) -> bool:
        return self.order == "desc"


def place_match(needle: str) -> Column:
    """Code, city or country contains ``needle`` (case-insensitive)."""
    return any_ilike_contains([F.col("destination"), F.col("city"), F.col("country")], needle)


def offer_predicate(q: OfferQuery) -> Column:
    """The AND of the filters the query sets."""
    parts: list[Column] = []
    if q.destination:
        parts.append(place_match(q.destination))
    if q.continent:
        parts.append(ilike_contains(F.col("continent"), q.continent))
    if q.trip_type:
        parts.append(F.col("trip_type") == F.lit(q.trip_type))
    if q.stops is not None:
        parts.append(F.col("stops") == F.lit(int(q.stops)))
    if q.carrier:
        parts.append(ilike_contains(F.col("carrier"), q.carrier))
    return reduce(lambda a, b: a & b, parts, F.lit(True))


def list_offers(offers: DataFrame, q: OfferQuery, top_k_depth: int = TOP_K_DEPTH) -> DataFrame:
    """One page of the filtered list, with the 1-based position of each row.

    Shallow pages are a top-k (``orderBy().offset().limit()``). A page ending
    deeper than ``top_k_depth`` would make every task keep that many rows, so
    the filtered list is numbered with distributed dense positions and the
    page's range is kept.
    """
    key = q.sort_column
    order = [desc(key) if q.descending else asc(key), asc("id")]
    skip = (q.clamped_page - 1) * q.clamped_limit
    matched = offers.filter(offer_predicate(q)).select(*LIST_COLUMNS)
    if skip + q.clamped_limit > top_k_depth:
        numbered = with_position(matched, order, "position")
        return (numbered.filter(F.col("position").between(skip + 1, skip + q.clamped_limit))
                .select("position", *LIST_COLUMNS).orderBy("position"))
    page = matched.orderBy(*order).offset(skip).limit(q.clamped_limit)
    ranked = rank_small(page, order, "_row")
    return ranked.select((F.col("_row") + F.lit(skip)).cast("bigint").alias("position"),
                         *LIST_COLUMNS).orderBy("position")


def list_offers_pagination(offers: DataFrame, q: OfferQuery) -> DataFrame:
    """Matching total, clamped page and limit, and page count."""
    limit = q.clamped_limit
    total = offers.filter(offer_predicate(q)).agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        "total",
        F.lit(q.clamped_page).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("limit"),
        F.greatest(F.lit(1).cast("bigint"),
                   F.ceil(F.col("total") / F.lit(limit)).cast("bigint")).alias("pages"))


def offer_by_id(offers: DataFrame, offer_id: int) -> DataFrame:
    """The stored offer with ``offer_id`` (no row when unknown)."""
    return offers.filter(F.col("id") == F.lit(offer_id))


def search_offers(offers: DataFrame, text: str | None, k: int = SEARCH_LIMIT) -> DataFrame:
    """Cheapest offers whose place, carrier or continent contains ``text``."""
    needle = (text or "").strip()
    columns = ["city", "destination", "country", "carrier", "continent"]
    if needle:
        matched = offers.filter(any_ilike_contains([F.col(c) for c in columns], needle))
    else:
        matched = offers.filter(F.lit(False))
    order = [asc("price"), asc("id")]
    top = matched.select("id", "destination", "city", "country", "carrier", "continent",
                         "price").orderBy(*order).limit(k)
    ranked = rank_small(top, order)
    count = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "id", "destination", "city",
                         "country", "carrier", "continent", "price",
                         count.cast("int").alias("count")).orderBy("rank")


def price_duration_scatter(offers: DataFrame, k: int = 100) -> DataFrame:
    """Among the ``k`` cheapest offers, those with a duration and a price."""
    cheapest = offers.select("id", "continent", "duration_min", "price").orderBy(
        asc("price"), asc("id")).limit(k)
    series = F.when((F.col("continent").isNull()) | (F.col("continent") == ""),
                    F.lit("Other")).otherwise(F.col("continent"))
    return (cheapest.filter((F.col("duration_min") > 0) & (F.col("price") > 0))
            .select("id", series.alias("series"), "duration_min", "price"))
