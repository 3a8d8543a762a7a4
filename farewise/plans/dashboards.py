"""Dashboard and endpoint queries over the stored offer table.

Each ``*_query(spark, folder)`` reads the tables in ``folder`` and returns the
lazy result DataFrame; each ``*_SQL`` constant states the same result in plain
SQL over tables registered under their own names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.operators import fares, heatmap, listing, stats, display
from farewise.operators.ordering import asc, desc
from farewise.plans.sqltext import iso_date, mean_half_up
from farewise.sources.tables import destination_catalog, stored_offers

MEAN = mean_half_up("price")

# ---------------------------------------------------------------- best fares

BEST_FARES_SQL = f"""
select destination, city, country, continent, 'oneway' as trip_type,
       min(price) as price_min, min(price_local) as price_local_min, {MEAN} as price_mean,
       max(price) as price_max, min(stops) as stops_min, count(*) as n,
       cast(row_number() over (order by min(price) asc nulls last, destination asc nulls last,
            city asc nulls last, country asc nulls last, continent asc nulls last) as int) as rank,
       {iso_date('max(collected_date)')} as last_collected
from stored_offers where trip_type = 'oneway'
group by destination, city, country, continent
order by rank
"""


def best_fares_query(spark: SparkSession, folder: str) -> DataFrame:
    """Best fares per destination for one-way trips, cheapest first, ranked."""
    return fares.best_fares(stored_offers(spark, folder), "oneway")


def _top_groups_sql(k: int, columns: str) -> str:
    return f"""
with g as (
  select destination, city, country, continent,
         min(price) as price_min, min(price_local) as price_local_min, {MEAN} as price_mean,
         max(price) as price_max, min(stops) as stops_min, count(*) as n
  from stored_offers where trip_type = 'oneway'
  group by destination, city, country, continent),
r as (
  select *, cast(row_number() over (order by price_min asc nulls last, destination asc nulls last,
         city asc nulls last, country asc nulls last, continent asc nulls last) as int) as rank
  from g)
select {columns} from r where rank <= {k} order by rank
"""


BEST_FARES_RANKED_SQL = _top_groups_sql(
    15, "rank, destination, city, country, continent, price_min, price_local_min, price_mean, "
        "price_max, stops_min, n")

DESTINATION_CARDS_SQL = _top_groups_sql(
    15, "rank, destination, case when city is not null and city <> '' then city else destination "
        "end as name, price_min, price_local_min, case when stops_min = 0 then 'Direct' else "
        "cast(stops_min as varchar) || ' stop(s)' end as tag")

FARE_RANGE_TOP10_SQL = _top_groups_sql(
    10, "rank, destination, city, price_min, price_mean, price_max")


def best_fares_ranked_query(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen cheapest one-way destination groups with their rank."""
    return fares.best_fares_ranked(stored_offers(spark, folder), "oneway", 15)


def destination_cards_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cards for the fifteen cheapest one-way destinations: name, prices, stop tag."""
    return fares.destination_cards(stored_offers(spark, folder), "oneway", 15)


def fare_range_top10_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest, mean and highest price of the ten cheapest one-way destinations."""
    return fares.fare_range_top(stored_offers(spark, folder), "oneway", 10)


VIEW_BEST_FARES_SQL = f"""
select destination, city, country, continent, trip_type,
       min(price) as price_min, min(price_local) as price_local_min, {MEAN} as price_mean,
       max(price) as price_max, min(stops) as stops_min, count(*) as n,
       max(collected_date) as last_collected
from stored_offers
group by destination, city, country, continent, trip_type
order by price_min asc nulls last
"""


def view_best_fares_query(spark: SparkSession, folder: str) -> DataFrame:
    """Best fares per destination group and trip type, cheapest first."""
    return fares.view_best_fares(stored_offers(spark, folder))


# ------------------------------------------------- selections and evolutions

def busiest_destinations(offers: DataFrame, trip_type: str, k: int) -> DataFrame:
    """The ``k`` destination codes with the most offers of a trip type (a lazy frame)."""
    counts = (offers.filter((F.col("trip_type") == F.lit(trip_type))
                            & F.col("destination").isNotNull())
              .groupBy("destination").agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(desc("n"), asc("destination")).limit(k).select("destination")


_BUSIEST3_SQL = """
select destination from stored_offers where trip_type = 'oneway' and destination is not null
group by destination order by count(*) desc, destination asc limit 3
"""

SELECTION_SUMMARY_SQL = f"""
with g as (
  select destination, city, country, continent, min(price) as price_min, max(price) as price_max,
         {MEAN} as price_mean
  from stored_offers where trip_type = 'oneway'
  group by destination, city, country, continent),
s as (select * from g where destination in ({_BUSIEST3_SQL}))
select case when count(*) > 0 then count(*) end as groups, min(price_min) as sel_min,
       cast(round(avg(cast(case when coalesce(price_mean, 0) = 0 then price_min else price_mean end
            as decimal(18,2)))) as bigint) as sel_mean,
       max(price_max) as sel_max
from s
"""


def selection_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Summary over the three busiest one-way destinations (the test selection)."""
    offers = stored_offers(spark, folder)
    return fares.selection_summary(offers, busiest_destinations(offers, "oneway", 3), "oneway")


MULTI_FARE_EVOLUTION_SQL = f"""
select destination, collected_date, min(price) as price_min, {MEAN} as price_mean,
       min(price_local) as price_local_min, count(*) as n
from stored_offers
where trip_type = 'oneway' and destination in ({_BUSIEST3_SQL})
group by destination, collected_date
order by destination, collected_date nulls last
"""


def multi_fare_evolution_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price series of the three busiest one-way destinations."""
    offers = stored_offers(spark, folder)
    return fares.multi_fare_evolution(offers, busiest_destinations(offers, "oneway", 3), "oneway")


def busiest_destination_code(offers: DataFrame) -> str:
    """Code of the destination with the most offers (ties: smallest code)."""
    row = (offers.filter(F.col("destination").isNotNull())
           .groupBy("destination").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(desc("n"), asc("destination")).select("destination").first())
    return row[0] if row else ""


FARE_EVOLUTION_SQL = f"""
select {iso_date('collected_date')} as date, min(price) as price_min, {MEAN} as price_mean,
       min(price_local) as price_local_min, count(*) as n
from stored_offers
where destination = upper(lower((select destination from stored_offers
                                 where destination is not null group by destination
                                 order by count(*) desc, destination limit 1)))
  and trip_type = 'return'
group by collected_date
order by collected_date asc nulls last
"""


def fare_evolution_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily return-trip price history of the destination with the most offers."""
    offers = stored_offers(spark, folder)
    code = busiest_destination_code(offers).lower()
    return fares.fare_evolution(offers, code, "return")


VIEW_FARE_EVOLUTION_SQL = f"""
select destination, city, collected_date, min(price) as price_min, {MEAN} as price_mean,
       count(*) as n
from stored_offers group by destination, city, collected_date
"""


def view_fare_evolution_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and mean price and count per destination, city and collection day."""
    return stats.view_fare_evolution(stored_offers(spark, folder))


# ---------------------------------------------------------------- headline stats

STATS_OVERVIEW_SQL = f"""
select count(*) as offers, count(distinct destination) as destinations,
       count(distinct case when carrier <> '' then carrier end) as carriers,
       coalesce({mean_half_up('case when price > 0 then price end')}, 0) as mean_price,
       coalesce(min(case when price > 0 then price end), 0) as min_price
from stored_offers
"""


def stats_overview_query(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures: offers, destinations, carriers, mean and lowest price."""
    return stats.stats_overview(stored_offers(spark, folder))


KPI_CARDS_SQL = """
select count(*) as offers, count(distinct destination) as destinations,
       count(distinct case when carrier <> '' then carrier end) as carriers,
       min(case when price > 0 then price end) as min_price,
       cast(round(min(case when price > 0 then price end) * 620) as bigint) as min_price_local
from stored_offers
"""


def kpi_cards_query(spark: SparkSession, folder: str) -> DataFrame:
    """The four dashboard KPIs, with the lowest price in local currency."""
    return stats.kpi_cards(stored_offers(spark, folder))


APPROX_STATS_OVERVIEW_SQL = """
select count(*) as offers, count(distinct destination) as destinations,
       count(distinct case when carrier <> '' then carrier end) as carriers,
       min(case when price > 0 then price end) as min_price
from stored_offers
"""


def approx_stats_overview_query(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures with sketch-based distinct counts."""
    return stats.approx_stats_overview(stored_offers(spark, folder))


STATS_BY_CONTINENT_SQL = f"""
select cast(row_number() over (order by count(*) desc, continent asc) as int) as rank,
       continent, count(*) as n, min(price) as price_min, {MEAN} as price_mean
from stored_offers where continent <> ''
group by continent order by rank
"""


def stats_by_continent_query(spark: SparkSession, folder: str) -> DataFrame:
    """Offer count, lowest and mean price per continent, busiest first."""
    return stats.stats_by_continent(stored_offers(spark, folder))


CONTINENT_MAP_SQL = """
select continent, min(price) as price_min, count(distinct destination) as destinations
from stored_offers where continent <> '' group by continent
"""


def continent_map_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest price and distinct destinations per continent."""
    return stats.continent_map(stored_offers(spark, folder))


#: Distinct counts below a thousand are exact, so the exact statement applies.
APPROX_CONTINENT_MAP_SQL = CONTINENT_MAP_SQL


def approx_continent_map_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest price and sketch-based distinct destinations per continent."""
    return stats.approx_continent_map(stored_offers(spark, folder))


CONTINENT_SHARE_SQL = """
select continent, count(*) as n, count(*) / sum(count(*)) over () as share
from stored_offers where continent <> '' group by continent
"""


def continent_share_query(spark: SparkSession, folder: str) -> DataFrame:
    """Offer count per continent and its share of all counted offers."""
    return stats.continent_share(stored_offers(spark, folder))


STATS_BY_DESTINATION_SQL = f"""
select cast(row_number() over (order by min(price) asc nulls last, destination asc nulls last,
            city asc nulls last, country asc nulls last, continent asc nulls last) as int) as rank,
       destination, city, country, continent, count(*) as n, min(price) as price_min,
       {MEAN} as price_mean, min(price_local) as price_local_min
from stored_offers where city <> ''
group by destination, city, country, continent order by rank
"""


def stats_by_destination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Offer count and prices per destination group, cheapest first."""
    return stats.stats_by_destination(stored_offers(spark, folder))


TOP_DESTINATIONS_BAR_SQL = """
with g as (
  select destination, city, country, continent, min(price) as price_min
  from stored_offers where city <> '' group by destination, city, country, continent),
r as (
  select *, cast(row_number() over (order by price_min asc nulls last, destination asc nulls last,
         city asc nulls last, country asc nulls last, continent asc nulls last) as int) as rank
  from g)
select rank, destination, case when city = '' then destination else city end as label, price_min,
       cast(round(price_min * 620) as bigint) as price_min_local
from r where rank <= 12 order by rank
"""


def top_destinations_bar_query(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve cheapest destinations with their local-currency price."""
    return stats.top_destinations_bar(stored_offers(spark, folder))


STATS_BY_CARRIER_SQL = f"""
with g as (
  select carrier, count(*) as n, min(price) as price_min, {MEAN} as price_mean
  from stored_offers where carrier <> '' group by carrier),
r as (select *, cast(row_number() over (order by n desc, carrier asc) as int) as rank from g)
select rank, carrier, n, price_min, price_mean from r where rank <= 15 order by rank
"""


def stats_by_carrier_query(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen busiest carriers with lowest and mean price."""
    return stats.stats_by_carrier(stored_offers(spark, folder))


VIEW_CARRIER_STATS_SQL = f"""
select carrier, count(*) as n, min(price) as price_min, {MEAN} as price_mean,
       count(distinct destination) as destinations
from stored_offers where carrier <> '' group by carrier
order by n desc, carrier
"""


def view_carrier_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: offers, prices and distinct destinations, busiest first."""
    return stats.view_carrier_stats(stored_offers(spark, folder))


STATS_BY_STOPS_SQL = f"""
select stops, count(*) as n, {MEAN} as price_mean
from stored_offers group by stops order by stops asc nulls last
"""


def stats_by_stops_query(spark: SparkSession, folder: str) -> DataFrame:
    """Offer count and mean price per number of stops."""
    return stats.stats_by_stops(stored_offers(spark, folder))


STOPS_LABELS_SQL = f"""
select stops, case when stops = 0 then 'Direct' when stops = 1 then '1 stop'
                   else cast(stops as varchar) || ' stops' end as label,
       count(*) as n, {MEAN} as price_mean
from stored_offers where stops is not null group by stops order by stops
"""


def stops_labels_query(spark: SparkSession, folder: str) -> DataFrame:
    """Offer count and mean price per number of stops, with a display label."""
    return stats.stops_labels(stored_offers(spark, folder))


COLLECTION_EVOLUTION_SQL = f"""
select {iso_date('collected_date')} as date, min(price) as price_min, {MEAN} as price_mean,
       count(*) as n
from stored_offers group by collected_date
order by collected_date desc nulls first limit 30
"""


def collection_evolution_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and mean price and count for the thirty latest collection days."""
    return stats.collection_evolution(stored_offers(spark, folder))


COLLECTION_TIMELINE_SQL = """
select * from (
  select collected_date, count(*) as n, min(price) as price_min
  from stored_offers group by collected_date
  order by collected_date desc nulls first limit 30)
order by collected_date asc nulls last
"""


def collection_timeline_query(spark: SparkSession, folder: str) -> DataFrame:
    """Count and lowest price for the thirty latest collection days, oldest first."""
    return stats.collection_timeline(stored_offers(spark, folder))


# ---------------------------------------------------------------- lists and search

LIST_OFFERS_TEST = listing.OfferQuery(destination="ka", trip_type="return", sort="duration_min",
                                      order="desc", page=2, limit=150)

LIST_OFFERS_SQL = """
select * from (
  select cast(row_number() over (order by duration_min desc nulls first, id asc) as bigint)
           as position,
         id, destination, city, country, price, trip_type, stops, duration_min, depart_ts,
         collected_date
  from stored_offers
  where (destination ilike '%ka%' or city ilike '%ka%' or country ilike '%ka%')
    and trip_type = 'return')
where position between 101 and 200 order by position
"""


def list_offers_query(spark: SparkSession, folder: str) -> DataFrame:
    """One page of the offer list: places matching "ka", return trips, longest first."""
    return listing.list_offers(stored_offers(spark, folder), LIST_OFFERS_TEST)


PAGINATION_TEST = listing.OfferQuery(destination="ka", trip_type="return", page=0, limit=150)

LIST_OFFERS_PAGINATION_SQL = """
select count(*) as total, 1 as page, 100 as "limit",
       cast(greatest(1, ceil(count(*) / 100)) as bigint) as pages
from stored_offers
where (destination ilike '%ka%' or city ilike '%ka%' or country ilike '%ka%')
  and trip_type = 'return'
"""


def list_offers_pagination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Paging summary for the offer list filtered on "ka" and return trips."""
    return listing.list_offers_pagination(stored_offers(spark, folder), PAGINATION_TEST)


OFFER_BY_ID_SQL = """
select id, offer_key, origin, destination, city, country, continent, depart_ts, price, price_local,
       carrier, stops, trip_type, collected_date
from stored_offers where id = (select min(id) from stored_offers)
"""


def offer_by_id_query(spark: SparkSession, folder: str) -> DataFrame:
    """Point lookup of the stored offer with the smallest id."""
    offers = stored_offers(spark, folder)
    first = offers.agg(F.min("id")).first()[0]
    return listing.offer_by_id(offers, first if first is not None else -1).select(
        "id", "offer_key", "origin", "destination", "city", "country", "continent", "depart_ts",
        "price", "price_local", "carrier", "stops", "trip_type", "collected_date")


SEARCH_OFFERS_SQL = """
with m as (
  select id, destination, city, country, carrier, continent, price
  from stored_offers
  where city ilike '%lü%' or destination ilike '%lü%' or country ilike '%lü%'
     or carrier ilike '%lü%' or continent ilike '%lü%'
  order by price asc nulls last, id asc limit 50)
select cast(row_number() over (order by price asc nulls last, id asc) as int) as rank, *,
       cast(count(*) over () as int) as count
from m order by rank
"""


def search_offers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text offer search for "lü", cheapest first."""
    return listing.search_offers(stored_offers(spark, folder), " lü ")


PRICE_DURATION_SCATTER_SQL = """
with c as (select id, continent, duration_min, price from stored_offers
           order by price asc nulls last, id asc limit 100)
select id, case when continent is null or continent = '' then 'Other' else continent end as series,
       duration_min, price
from c where duration_min > 0 and price > 0
"""


def price_duration_scatter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Price against duration for the hundred cheapest offers, by continent."""
    return listing.price_duration_scatter(stored_offers(spark, folder))


# ---------------------------------------------------------------- heatmap

HEATMAP_BASE_DATE = dt.date(2026, 6, 1)


def _heatmap_sql(cap: str) -> str:
    return f"""
with m as (
  select id, price, cast(depart_ts as date) as d from stored_offers
  where trip_type = 'oneway'
    and (destination ilike '%a%' or city ilike '%a%' or country ilike '%a%')
  order by price asc nulls last, id asc {cap}),
days as (select d, min(price) as day_price from m
         where d is not null and price is not null and price <> 0 group by d),
sc as (select min(day_price) as lo, max(day_price) as hi, count(*) as days_with_price from days),
spine as (select cast(date '2026-06-01' + to_days(cast(i as integer)) as date) as day
          from range(7, 38) t(i)),
j as (select spine.day, days.day_price, sc.lo, sc.hi, sc.days_with_price,
             case when sc.hi - sc.lo = 0 then 1 else sc.hi - sc.lo end as rng
      from spine left join days on days.d = spine.day cross join sc)
select day, day_price, lo, hi,
       cast(day_price - lo as double) / cast(rng as double) as ratio,
       case when day_price is null then 'none'
            when cast(day_price - lo as double) / cast(rng as double) < 0.33 then 'low'
            when cast(day_price - lo as double) / cast(rng as double) < 0.66 then 'mid'
            else 'high' end as band,
       case when day_price is null then null
            when cast(day_price - lo as double) / cast(rng as double) < 0.33
              then 0.5 + 1.5 * (cast(day_price - lo as double) / cast(rng as double))
            when cast(day_price - lo as double) / cast(rng as double) < 0.66
              then 0.5 + (cast(day_price - lo as double) / cast(rng as double))
            else 0.5 + 0.8 * (cast(day_price - lo as double) / cast(rng as double)) end
         as intensity,
       cast(dayofweek(date '2026-06-08') as int) as "offset",
       cast(days_with_price as int) as days_with_price
from j order by day
"""


FARE_HEATMAP_SQL = _heatmap_sql("limit 100")
FARE_HEATMAP_FULL_SQL = _heatmap_sql("")


def fare_heatmap_query(spark: SparkSession, folder: str) -> DataFrame:
    """Departure-day heatmap for places matching "a", one-way, among the 100 cheapest."""
    return heatmap.fare_heatmap(stored_offers(spark, folder), "a", "oneway", HEATMAP_BASE_DATE,
                                cap=100)


def fare_heatmap_full_query(spark: SparkSession, folder: str) -> DataFrame:
    """Departure-day heatmap for places matching "a", one-way, over all offers."""
    return heatmap.fare_heatmap(stored_offers(spark, folder), "a", "oneway", HEATMAP_BASE_DATE,
                                cap=None)


# ---------------------------------------------------------------- display

OFFERS_DISPLAY_SQL = """
select id,
       case when duration_min > 0
            then cast(duration_min // 60 as varchar) || 'h'
                 || lpad(cast(duration_min % 60 as varchar), 2, '0')
            else '—' end as duration_text,
       case when stops = 0 then 'Direct' when stops = 1 then '1 stop'
            else cast(stops as varchar) || ' stops' end as stop_label,
       case when stops = 0 then 'green' when stops = 1 then 'amber' else 'red' end as stop_class,
       case when trip_type = 'return' then 'Round trip' else 'One way' end as trip_label,
       case when carrier is null or carrier = '' then '—'
            when length(carrier) > 30 then substring(carrier, 1, 30) || '…'
            else carrier end as carrier_text,
       case when price_local is null or price_local = 0 then '—'
            else cast(price_local as varchar) end as price_local_text
from stored_offers
"""


def offers_display_query(spark: SparkSession, folder: str) -> DataFrame:
    """Display texts for every stored offer."""
    return display.offers_display(stored_offers(spark, folder))


DESTINATION_LABEL_LOOKUP_SQL = """
with lab as (
  select code, label from (
    select code, label, row_number() over (partition by code order by sky_id) as k
    from destination_catalog) where k = 1)
select o.id, o.destination,
       coalesce(lab.label, case when o.city is not null and o.city <> '' then o.city
                                else o.destination end) as label
from stored_offers o left join lab on lab.code = o.destination
"""


def destination_label_lookup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Display label of every stored offer from the destination catalog."""
    return display.destination_label_lookup(stored_offers(spark, folder),
                                            destination_catalog(spark, folder))


# ---------------------------------------------------------------- freshness

OBSERVATION_FRESHNESS_SQL = """
with ref as (select max(updated_at) as r from stored_offers)
select destination, count(*) as offers, max(updated_at) as last_update,
       cast(round((epoch(max(ref.r)) - epoch(max(updated_at))) / 3600.0, 2) as double)
         as hours_since,
       count(*) filter (where (epoch(ref.r) - epoch(updated_at)) / 3600.0 > 72) as stale,
       cast(count(*) filter (where (epoch(ref.r) - epoch(updated_at)) / 3600.0 > 72) as double)
         / count(*) as stale_share
from stored_offers cross join ref
group by destination
"""


def observation_freshness_query(spark: SparkSession, folder: str) -> DataFrame:
    """How recently each destination's stored offers were refreshed."""
    return stats.observation_freshness(stored_offers(spark, folder))


ROUTE_PRICE_PERCENTILES_SQL = """
select destination, trip_type, count(*) as n, quantile_cont(cast(price as double), 0.1) as p10,
       quantile_cont(cast(price as double), 0.5) as p50, quantile_cont(cast(price as double), 0.9) as p90
from stored_offers where price is not null group by destination, trip_type
"""


def route_price_percentiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Price percentiles per destination and trip type, for a range chart that outliers don't distort."""
    return stats.route_price_percentiles(stored_offers(spark, folder))
