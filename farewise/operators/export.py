"""JSON-lines export of the stored offer table with a metadata record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Source tag written into the export metadata.
EXPORT_SOURCE = "stored_offers"


def export_offers_json(offers: DataFrame, folder: str, generated_at: dt.datetime,
                       source: str = EXPORT_SOURCE) -> DataFrame:
    """Write every row once as a JSON object (nulls kept as JSON null, dates and
    timestamps in ISO 8601) under ``folder/offers``, and the metadata (one
    record per origin: total exported rows, generation time, source) under
    ``folder/_meta``. Returns the metadata as read back.

    The write either completes or fails the job, so the totals are counted from
    one column of the source instead of the exported text.
    """
    spark = offers.sparkSession
    (offers.write.mode("errorifexists")
     .option("ignoreNullFields", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("dateFormat", "yyyy-MM-dd")
     .json(f"{folder}/offers"))
    meta = offers.groupBy("origin").agg(F.count(F.lit(1)).alias("total")).select(
        "origin", "total",
        F.lit(generated_at).cast("timestamp").alias("generated"),
        F.lit(source).alias("source"))
    (meta.coalesce(1).write.mode("errorifexists")
     .option("ignoreNullFields", "false").json(f"{folder}/_meta"))
    return spark.read.schema(meta.schema).json(f"{folder}/_meta")
