"""Dashboard summaries that keep up with merges into the offer table.

A cell counts the offers of one part of the table that agree in all columns
which panels group by. Counts, sums and lowest prices of cells add up, so every panel is an
aggregate over cells. After a merge only the cells of the parts it touched are
counted again. That also forgets values the merge has overwritten, which
adding up changes could not do for lowest prices and distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.functions.text import non_empty
from farewise.operators import upsert
from farewise.operators.fares import PLACE_KEYS
from farewise.sources import parts, versions

GROUP_COLUMNS = [*PLACE_KEYS, "carrier", "stops", "collected_date"]
#: Columns each panel groups by, and the one that must not be empty for an offer to count.
PANELS = {"overview": ([], None), "continent": (["continent"], "continent"), "destination": (PLACE_KEYS, "city"),
          "carrier": (["carrier"], "carrier"), "stops": (["stops"], None), "collection": (["collected_date"], None)}


def count_cells(offers: DataFrame, part: Column) -> DataFrame:
    """Cells of ``offers``: counts, price sums and lowest prices, over all prices and over those above 0."""
    positive = F.when(F.col("price") > 0, F.col("price"))
    return offers.groupBy(part.alias("part"), *GROUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        *(f(value).alias(f"{name}_{kind}") for kind, value in (("all", F.col("price")), ("positive", positive))
          for name, f in (("priced", F.count), ("total", F.sum), ("least", F.min))))


def panel_summaries(cells: DataFrame) -> DataFrame:
    """One row per panel and group; columns that a panel doesn't group by are null."""
    types = dict(cells.dtypes)
    shown = []
    for panel, (keys, needed) in PANELS.items():
        kind = "positive" if panel == "overview" else "all"
        row = F.struct(F.lit(panel).alias("panel"),
                       *((F.col(c) if c in keys else F.lit(None).cast(types[c])).alias(c) for c in GROUP_COLUMNS),
                       *(F.col(f"{name}_{kind}").alias(name) for name in ("priced", "total", "least")))
        shown.append(F.when(non_empty(F.col(needed)), row) if needed else row)
    rows = cells.select("n", F.col("destination").alias("_destination"), F.when(non_empty(F.col("carrier")), F.col("carrier")).alias("_carrier"),
                        F.explode(F.array_compact(F.array(*shown))).alias("_row")).select("n", "_destination", "_carrier", "_row.*")
    mean = F.round(F.try_divide(F.sum("total").cast("decimal(20,2)"), F.sum("priced")), 2).cast("decimal(14,2)")
    found = rows.groupBy("panel", *GROUP_COLUMNS).agg(
        F.sum("n").alias("n"), F.min("least").alias("price_min"), mean.alias("price_mean"),
        F.count_distinct("_destination").alias("destinations"), F.count_distinct("_carrier").alias("carriers"))
    overview = F.col("panel") == "overview"  # has 0 where no price is above 0
    return found.withColumns({c: F.when(overview & F.col(c).isNull(), F.lit(0)).otherwise(F.col(c)).cast(t)
                              for c, t in (("price_min", "decimal(10,2)"), ("price_mean", "decimal(14,2)"))})


def begin_summaries(root: str, offers: DataFrame) -> None:
    """Write the offer table in parts and the cells of all its offers."""
    spark, table = offers.sparkSession, f"{root}/offers"
    parts.begin(upsert.with_merge_order(offers), table, "offer_key")
    _write(spark, root, count_cells(parts.read(spark, table), parts.part_of("offer_key", parts.count(spark, table))), 0)


def _write(spark: SparkSession, root: str, cells: DataFrame, number: int) -> None:
    path = versions.commit_version(cells, f"{root}/cells", number)
    versions.commit_version(panel_summaries(spark.read.parquet(path)), f"{root}/summaries", number)


def merge_and_summarise(root: str, cleaned: DataFrame, number: int) -> DataFrame:
    """Merge batch ``number`` (from 1 on) into the offer table and bring the summaries up to date.

    A batch that failed is repeated with its number: what it had finished
    isn't done again. ``cleaned`` is read several times, so callers store it first.
    """
    spark, table = cleaned.sparkSession, f"{root}/offers"
    if versions.latest_number(spark, table) < number:
        upsert.upsert_into(table, cleaned, number)
    if versions.latest_number(spark, f"{root}/summaries") < number:
        only = parts.touched(cleaned, table, "offer_key")
        before = spark.read.parquet(versions.committed(spark, f"{root}/cells")[number - 1])
        changed = count_cells(parts.read(spark, table, only), parts.part_of("offer_key", parts.count(spark, table)))
        _write(spark, root, before.where(~F.col("part").isin(*only)).unionByName(changed) if only else before, number)
    return summaries(spark, root)


def summaries(spark: SparkSession, root: str) -> DataFrame:
    """The summaries as the last batch left them."""
    return spark.read.parquet(versions.latest_version(spark, f"{root}/summaries"))
