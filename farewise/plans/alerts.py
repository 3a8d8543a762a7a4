"""Fare alerts for saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewise.operators.alerts import fare_alerts, search_suggestions
from farewise.sources.tables import read_table, stored_offers

FARE_ALERTS_SQL = r"""
with matched as (
  select s.search_id, o.id, o.price, s.notified_at is null or o.updated_at > s.notified_at as is_new
  from saved_searches s join stored_offers o
    on o.origin = s.origin and o.price is not null
   and (coalesce(s.destination, '') = '' or coalesce(o.destination ilike '%' || s.destination || '%' escape '\', false)
        or coalesce(o.city ilike '%' || s.destination || '%' escape '\', false)
        or coalesce(o.country ilike '%' || s.destination || '%' escape '\', false))
   and (coalesce(s.continent, '') = '' or o.continent ilike '%' || s.continent || '%' escape '\')
   and (coalesce(s.carrier, '') = '' or o.carrier ilike '%' || s.carrier || '%' escape '\')
   and (coalesce(s.trip_type, '') = '' or o.trip_type = s.trip_type)
   and (s.stops is null or o.stops = s.stops)
   and (s.price_max is null or o.price <= s.price_max))
select s.search_id, count(m.id) as matches, count(m.id) filter (m.is_new) as new_matches,
       arg_min(m.id, (m.price, m.id)) filter (m.is_new) as offer_id, min(m.price) filter (m.is_new) as price
from saved_searches s left join matched m using (search_id)
group by s.search_id
"""


def fare_alerts_query(spark: SparkSession, folder: str) -> DataFrame:
    """What each saved search has to report: matches, new ones and the cheapest new fare."""
    return fare_alerts(read_table(spark, folder, "saved_searches"), stored_offers(spark, folder))


SEARCH_SUGGESTIONS_SQL = r"""
with fits as (
  select s.search_id, o.id, o.price, unnest([
      {'name': 'destination', 'asked': coalesce(s.destination, '') <> '',
       'fits': coalesce(o.destination ilike '%' || s.destination || '%' escape '\', false)
            or coalesce(o.city ilike '%' || s.destination || '%' escape '\', false)
            or coalesce(o.country ilike '%' || s.destination || '%' escape '\', false)},
      {'name': 'continent', 'asked': coalesce(s.continent, '') <> '', 'fits': o.continent ilike '%' || s.continent || '%' escape '\'},
      {'name': 'carrier', 'asked': coalesce(s.carrier, '') <> '', 'fits': o.carrier ilike '%' || s.carrier || '%' escape '\'},
      {'name': 'trip_type', 'asked': coalesce(s.trip_type, '') <> '', 'fits': o.trip_type = s.trip_type},
      {'name': 'stops', 'asked': s.stops is not null, 'fits': o.stops = s.stops},
      {'name': 'price_max', 'asked': s.price_max is not null, 'fits': o.price <= s.price_max}]) as c
  from saved_searches s join stored_offers o on o.origin = s.origin and o.price is not null),
failed as (
  select search_id, id, price, count(*) filter (c.asked and not coalesce(c.fits, false)) as failures,
         min(c.name) filter (c.asked and not coalesce(c.fits, false)) as dropped
  from fits group by search_id, id, price)
select search_id, dropped, count(*) as matches, arg_min(id, (price, id)) as offer_id, min(price) as price
from failed where failures = 1 and search_id not in (select search_id from failed where failures = 0)
group by search_id, dropped
"""


def search_suggestions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which single condition to drop from each saved search that finds nothing."""
    return search_suggestions(read_table(spark, folder, "saved_searches"), stored_offers(spark, folder))
