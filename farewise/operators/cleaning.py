"""Validation and normalisation of landed flat offer records.

Every rule is a native column expression evaluated in narrow projections, so
the checks and the normalisation fuse into one codegen stage.
Each record gets a ``status``: the first rule it fails (``bad_price``,
``no_destination``, ``rejected``) or ``accepted``; rejected records also get
the first storage check they would fail (``reason``).

Records are re-delivered as exact copies under the same ``record_id``; they
are collapsed by one aggregation over all columns (combined map-side, so a
record delivered many times is one row per task before the shuffle) before
the checks, which then run at the shuffle's parallelism.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.functions import dates, numbers

#: Storage width limits (characters) checked before a record is stored.
WIDTH_LIMITS = (
    ("offer_key", 255), ("carrier", 255), ("stopovers", 255),
    ("origin", 10), ("destination", 10),
    ("city", 100), ("country", 100),
    ("continent", 50), ("cabin", 50),
    ("source", 100), ("currency", 5),
)

#: Columns of a cleaned offer, in output order.
CLEAN_COLUMNS = [
    "record_id", "run_id", "offer_key", "origin", "destination", "city", "country", "continent",
    "depart_date", "arrive_date", "depart_time", "arrive_time", "duration_min", "price",
    "price_local", "currency", "carrier", "cabin", "stops", "stopovers", "trip_type",
    "collected_date", "collected_time", "source", "landed_at",
]

STATUS_BAD_PRICE = "bad_price"
STATUS_NO_DESTINATION = "no_destination"
STATUS_REJECTED = "rejected"
STATUS_ACCEPTED = "accepted"


def _code(column: str) -> Column:
    return F.upper(F.trim(F.col(column)))


def _text(column: str) -> Column:
    return F.coalesce(F.trim(F.col(column)), F.lit(""))


def _trip_type(column: str) -> Column:
    return F.when(F.coalesce(F.lower(F.col(column)).contains("ret"), F.lit(False)),
                  F.lit("return")).otherwise(F.lit("oneway"))


def _date_or_null(column: str) -> Column:
    raw = F.col(column)
    return F.when(~dates.is_missing_date_text(raw), dates.date_from_prefix(raw))


def _reject_reason() -> Column:
    """First storage check a normalised record fails, else null."""
    too_long = F.exists(F.array(*[F.length(F.col(name)) > width for name, width in WIDTH_LIMITS]),
                        lambda longer: F.coalesce(longer, F.lit(False)))
    # Dates were parsed once in the typed projection; a present text that
    # gave no date is a bad one.
    bad_date = ((~dates.is_missing_date_text(F.col("_raw_depart_date"))
                 & F.col("depart_date").isNull())
                | (~dates.is_missing_date_text(F.col("_raw_arrive_date"))
                   & F.col("arrive_date").isNull()))
    bad_time = F.lit(False)
    for name in ("depart_time", "arrive_time"):  # empty text is no time of day either
        bad_time = bad_time | (F.col(name).isNotNull() & ~dates.is_time_text(F.col(name)))
    raw_cd, raw_ct = F.col("_raw_collected_date"), F.col("_raw_collected_time")
    bad_collected = ((~dates.is_blank_or_null(raw_cd) & F.col("collected_date").isNull())
                     | dates.bad_time_text(raw_ct))
    return (F.when(F.col("origin").isNull(), F.lit("origin_null"))
            .when(too_long, F.lit("too_long"))
            .when(bad_date, F.lit("bad_date"))
            .when(bad_time, F.lit("bad_time"))
            .when(bad_collected, F.lit("bad_collected")))


def classify_records(records: DataFrame) -> DataFrame:
    """Normalised, typed records with ``status`` and ``reason`` (narrow, no shuffle).

    The price text is parsed once (its double and exact decimal values) in a
    first projection that the later ones reuse.
    """
    landed = F.col("landed_at")
    parsed = records.select(
        "*",
        numbers.number_text_to_double(F.col("price")).alias("_price_dbl"),
        numbers.number_text_to_decimal(F.col("price")).alias("_price_dec"))
    price_dbl, price_dec = F.col("_price_dbl"), F.col("_price_dec")
    extra = [c for c in records.columns if c.startswith("_")]
    typed = parsed.select(
        "record_id", "run_id", "landed_at", "offer_key",
        _code("origin").alias("origin"),
        _code("destination").alias("destination"),
        F.col("origin_city"),
        *[_text(c).alias(c) for c in ("city", "country", "continent")],
        F.col("depart_date").alias("_raw_depart_date"),
        F.col("arrive_date").alias("_raw_arrive_date"),
        _date_or_null("depart_date").alias("depart_date"),
        _date_or_null("arrive_date").alias("arrive_date"),
        "depart_time", "arrive_time",
        numbers.count_from_text(F.col("duration_min")).alias("duration_min"),
        F.round(price_dec, 2).try_cast("decimal(10,2)").alias("price"),
        F.round(price_dec * F.lit(numbers.LOCAL_PER_BASE), 0).try_cast("int").alias("price_local"),
        "currency",
        *[_text(c).alias(c) for c in ("carrier", "cabin")],
        numbers.count_from_text(F.col("stops")).alias("stops"),
        _text("stopovers").alias("stopovers"),
        _trip_type("trip_type").alias("trip_type"),
        F.col("collected_date").alias("_raw_collected_date"),
        F.col("collected_time").alias("_raw_collected_time"),
        F.when(dates.is_blank_or_null(F.col("collected_date")), F.to_date(landed))
        .otherwise(dates.date_from_prefix(F.col("collected_date"))).alias("collected_date"),
        F.when(dates.is_blank_or_null(F.col("collected_time")),
               F.date_format(landed, "HH:mm:ss"))
        .otherwise(F.col("collected_time")).alias("collected_time"),
        "source",
        F.coalesce((price_dbl > 0) & (price_dec <= numbers.MAX_PRICE), F.lit(False))
        .alias("_price_ok"),
        (F.col("destination").isNotNull() & (F.col("destination") != "")).alias("_dest_ok"),
        *extra,
    )
    reason = _reject_reason()
    status = (F.when(~F.col("_price_ok"), F.lit(STATUS_BAD_PRICE))
              .when(~F.col("_dest_ok"), F.lit(STATUS_NO_DESTINATION))
              .when(F.col("reason").isNotNull(), F.lit(STATUS_REJECTED))
              .otherwise(F.lit(STATUS_ACCEPTED)))
    with_reason = typed.withColumn(
        "reason", F.when(F.col("_price_ok") & F.col("_dest_ok"), reason))
    return with_reason.withColumn("status", status).drop(
        "_price_ok", "_dest_ok", "_raw_depart_date", "_raw_arrive_date",
        "_raw_collected_date", "_raw_collected_time")


def distinct_records(records: DataFrame) -> DataFrame:
    """Landed records with exact copies collapsed and counted in ``_copies``.

    Copies are whole-row repeats, so grouping by every column is exact. The
    aggregation combines map-side, so even a record delivered a huge number of
    times leaves each task as one row before the shuffle; the per-row checks
    then run after the shuffle, at its parallelism rather than the scan's.
    """
    return records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_copies"))


def accepted_offers(records: DataFrame, keep_origin_city: bool = False) -> DataFrame:
    """Cleaned offers, one per accepted record, in the storage stage's shape."""
    cols = CLEAN_COLUMNS + (["origin_city"] if keep_origin_city else [])
    classified = classify_records(distinct_records(records))
    return classified.filter(F.col("status") == STATUS_ACCEPTED).select(*cols)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that pass price and destination rules but fail a storage check."""
    classified = classify_records(distinct_records(records))
    return classified.filter(F.col("status") == STATUS_REJECTED).select(
        "record_id", "run_id", "reason", "destination", "price")


def clean_funnel(records: DataFrame) -> DataFrame:
    """Per run: landed, duplicate copies, and removals per rule.

    Copies are collapsed (and counted) in one aggregation before the checks;
    the second aggregation is one row per run.
    """
    classified = classify_records(distinct_records(records))

    def count_status(name: str) -> Column:
        return F.count(F.when(F.col("status") == name, F.lit(1))).cast("bigint").alias(name)

    return classified.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("landed"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
        count_status(STATUS_BAD_PRICE),
        count_status(STATUS_NO_DESTINATION),
        count_status(STATUS_REJECTED),
        count_status(STATUS_ACCEPTED),
    )
