"""Jobs that keep the offer table and its dashboard summaries in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.operators import cleaning, summaries, upkeep, upsert
from farewise.plans.dashboards import MEAN
from farewise.plans.records import UPSERT_OFFERS_SQL
from farewise.plans.sqltext import mean_half_up
from farewise.session import new_work_dir
from farewise.sources import store, versions
from farewise.sources.tables import destination_catalog, offer_records, stored_offers

REPAIR_OFFER_PLACES_SQL = """
with named as (
  select 'd' as kind, destination as code, unnest([{'n': 'city', 'v': city}, {'n': 'country', 'v': country},
                                                   {'n': 'continent', 'v': continent}]) as x from stored_offers
  union all select 'o', origin, {'n': 'origin_city', 'v': origin_city} from stored_offers),
counted as (select kind, code, x.n as name, x.v as value, count(*) as times from named where x.v <> '' group by all),
usual as (select kind, code, name, arg_min(value, (-times, value)) as value from counted group by all),
listed as (select code, arg_min({'city': city, 'country': country, 'continent': continent}, sky_id) as p
           from destination_catalog group by code),
repaired as (
  select o.id, o.origin, o.destination,
         (select value from usual where kind = 'o' and code = o.origin) as origin_city,
         case when l.code is not null then l.p.city else
           (select value from usual where kind = 'd' and code = o.destination and name = 'city') end as city,
         case when l.code is not null then l.p.country else
           (select value from usual where kind = 'd' and code = o.destination and name = 'country') end as country,
         case when l.code is not null then l.p.continent else
           (select value from usual where kind = 'd' and code = o.destination and name = 'continent') end as continent
  from stored_offers o left join listed l on l.code = o.destination)
select r.*, r.origin_city is distinct from o.origin_city or r.city is distinct from o.city
         or r.country is distinct from o.country or r.continent is distinct from o.continent as changed
from repaired r join stored_offers o using (id)
"""


def repair_offer_places_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the offer table with uniform place names, and show each offer's."""
    repaired = upkeep.repair_offer_places(stored_offers(spark, folder), destination_catalog(spark, folder))
    path = versions.commit_version(repaired, new_work_dir(spark, "repaired_offers"))
    return spark.read.parquet(path).select("id", "origin", "destination", "origin_city", "city", "country", "continent", "changed")


RETIRE_STORED_OFFERS_SQL = f"""
with offers as ({UPSERT_OFFERS_SQL}),
dated as (select *, cast(depart_ts as date) as depart_day, (select cast(max(updated_at) as date) from offers) as today from offers),
latest as (select *, case when depart_day is not null then
                       max(collected_date) over (partition by origin, destination, depart_day, trip_type) end as last_collected from dated)
select id, destination, trip_type, collected_date, last_collected,
       case when depart_day < today then 'departed'
            when last_collected is not null and (collected_date is null or collected_date < last_collected) then 'replaced'
            else 'current' end as state
from latest
"""


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaning.accepted_offers(offer_records(spark, folder), keep_origin_city=True)
    return store.write_side_table(cleaned, new_work_dir(spark, "accepted"))


def retire_stored_offers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Merge what landed into the offer table, then move departed and replaced fares to the archive."""
    merged = upsert.upsert_offers(stored_offers(spark, folder), _accepted(spark, folder))
    table = spark.read.parquet(versions.commit_version(merged, new_work_dir(spark, "stored_offers")))
    return upkeep.retire_offers(table, new_work_dir(spark, "retired_offers")).select(
        "id", "destination", "trip_type", "collected_date", "last_collected", "state")


def _panel_sql(panel: str, mean: str = MEAN, least: str = "min(price)") -> str:
    keys, needed = summaries.PANELS[panel]
    types = {"stops": "integer", "collected_date": "date"}
    shown = ", ".join(c if c in keys else f"cast(null as {types.get(c, 'varchar')}) as {c}" for c in summaries.GROUP_COLUMNS)
    where, group = f"where {needed} <> ''" if needed else "", f"group by {', '.join(keys)}" if keys else ""
    return (f"select '{panel}' as panel, {shown}, count(*) as n, {least} as price_min, {mean} as price_mean, "
            f"count(distinct destination) as destinations, count(distinct nullif(carrier, '')) as carriers from offers {where} {group}")


_POSITIVE_MEAN = f"coalesce({mean_half_up('case when price > 0 then price end')}, 0)"
DASHBOARD_REFRESH_SQL = f"with offers as ({UPSERT_OFFERS_SQL})\n" + "\nunion all ".join(
    _panel_sql(p, _POSITIVE_MEAN, "coalesce(min(price) filter (price > 0), 0)") if p == "overview" else _panel_sql(p)
    for p in summaries.PANELS)


def dashboard_refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed records in two batches, each followed by its summaries; the last ones."""
    root, accepted = new_work_dir(spark, "dashboard"), _accepted(spark, folder)
    summaries.begin_summaries(root, stored_offers(spark, folder))
    half = F.lit(accepted.agg(F.percentile_approx("landed_at", 0.5)).first()[0])
    summaries.merge_and_summarise(root, accepted.where(F.col("landed_at") <= half), 1)
    return summaries.merge_and_summarise(root, accepted.where(F.col("landed_at") > half), 2)
