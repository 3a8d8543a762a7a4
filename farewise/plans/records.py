"""Record pipeline queries: cleaning, rejects, funnel, roll-up, history and upsert.

Jobs that persist write under a fresh folder of the shared checkpoint root
and return the table as read back from storage, so the returned DataFrame's
lineage is the written files, not the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.functions import dates, numbers
from farewise.operators import booking, cleaning, history, rollup, upsert
from farewise.session import new_work_dir
from farewise.sources import store, versions
from farewise.sources.tables import offer_records, stored_offers

# ------------------------------------------------------------------ SQL text

_NUM = numbers.NUMBER_TEXT.replace("'", "''")
_DATE = dates.DATE_TEXT
_TIME = dates.TIME_TEXT


def _dec(col: str) -> str:
    return (f"case when regexp_matches({col}, '{_NUM}') then "
            f"try_cast(regexp_replace({col}, '[\\s_]', '', 'g') as decimal(38,18)) end")


def _dbl(col: str) -> str:
    return (f"case when regexp_matches({col}, '{_NUM}') then "
            f"try_cast(regexp_replace({col}, '[\\s_]', '', 'g') as double) end")


def _count(col: str) -> str:
    return f"coalesce(greatest(try_cast(trunc({_dbl(col)}) as integer), 0), 0)"


def _date_prefix(col: str) -> str:
    head = f"substr({col}, 1, 10)"
    return (f"case when regexp_matches({head}, '{_DATE}') then "
            f"cast(try_strptime({head}, '%Y-%m-%d') as date) end")


def _missing_date(col: str) -> str:
    return f"({col} is null or {col} in ('', 'None', 'nan'))"


def _bad_time(col: str) -> str:
    return f"({col} is not null and {col} <> '' and not regexp_matches({col}, '{_TIME}'))"


def _too_long() -> str:
    parts = [f"coalesce(length({name}) > {width}, false)"
             for name, width in cleaning.WIDTH_LIMITS]
    return " or ".join(parts)


CLASSIFIED_SQL = f"""
classified0 as (
  select record_id, run_id, landed_at, offer_key,
         upper(trim(origin)) as origin, upper(trim(destination)) as destination, origin_city,
         coalesce(trim(city), '') as city, coalesce(trim(country), '') as country,
         coalesce(trim(continent), '') as continent,
         depart_date as raw_depart, arrive_date as raw_arrive,
         case when not {_missing_date('depart_date')} then {_date_prefix('depart_date')} end
           as depart_date,
         case when not {_missing_date('arrive_date')} then {_date_prefix('arrive_date')} end
           as arrive_date,
         depart_time, arrive_time,
         {_count('duration_min')} as duration_min,
         cast(round({_dec('price')}, 2) as decimal(10,2)) as price,
         cast(round({_dec('price')} * 620, 0) as integer) as price_local,
         currency, coalesce(trim(carrier), '') as carrier, coalesce(trim(cabin), '') as cabin,
         {_count('stops')} as stops, coalesce(trim(stopovers), '') as stopovers,
         case when coalesce(contains(lower(trip_type), 'ret'), false) then 'return'
              else 'oneway' end as trip_type,
         collected_date as raw_cd, collected_time as raw_ct,
         case when collected_date is null or collected_date = '' then cast(landed_at as date)
              else {_date_prefix('collected_date')} end as collected_date,
         case when collected_time is null or collected_time = ''
              then strftime(landed_at, '%H:%M:%S') else collected_time end as collected_time,
         source,
         coalesce({_dbl('price')} > 0 and {_dec('price')} <= 50000, false) as price_ok,
         (destination is not null and destination <> '') as dest_ok
  from offer_records),
classified1 as (
  select *,
    case when not (price_ok and dest_ok) then null
         when origin is null then 'origin_null'
         when {_too_long()} then 'too_long'
         when (not {_missing_date('raw_depart')} and {_date_prefix('raw_depart')} is null)
           or (not {_missing_date('raw_arrive')} and {_date_prefix('raw_arrive')} is null)
           then 'bad_date'
         when not regexp_matches(depart_time, '{_TIME}') or not regexp_matches(arrive_time, '{_TIME}') then 'bad_time'
         when (raw_cd is not null and raw_cd <> '' and {_date_prefix('raw_cd')} is null)
           or {_bad_time('raw_ct')} then 'bad_collected'
    end as reason
  from classified0),
classified as (
  select distinct *,
    case when not price_ok then 'bad_price' when not dest_ok then 'no_destination'
         when reason is not null then 'rejected' else 'accepted' end as status
  from classified1),
accepted as (select * from classified where status = 'accepted')
"""

_CLEAN_COLS = ", ".join(cleaning.CLEAN_COLUMNS)

CLEAN_OFFER_RECORDS_SQL = f"with {CLASSIFIED_SQL} select {_CLEAN_COLS} from accepted"

REJECTED_OFFER_RECORDS_SQL = f"""with {CLASSIFIED_SQL}
select record_id, run_id, reason, destination, price from classified where status = 'rejected'
"""

CLEAN_FUNNEL_SQL = f"""with {CLASSIFIED_SQL},
raw as (select run_id, count(*) as rows_in, count(distinct record_id) as landed
        from offer_records group by run_id)
select raw.run_id, raw.landed, raw.rows_in - raw.landed as duplicates,
       count(*) filter (where status = 'bad_price') as bad_price,
       count(*) filter (where status = 'no_destination') as no_destination,
       count(*) filter (where status = 'rejected') as rejected,
       count(*) filter (where status = 'accepted') as accepted
from raw join classified c on c.run_id = raw.run_id
group by raw.run_id, raw.landed, raw.rows_in
"""

_ROLLUP_BODY = f"""
roll as (
  select destination,
         arg_min(city, (landed_at, record_id)) as city,
         arg_min(country, (landed_at, record_id)) as country,
         arg_min(continent, (landed_at, record_id)) as continent,
         min(price) as price_min,
         cast(cast((2 * sum(cast(price * 100 as bigint)) + count(*)) // (2 * count(*))
              as decimal(18,0)) * 0.01 as decimal(10,2)) as price_mean,
         max(price) as price_max, count(*) as n,
         arg_max(collected_date, (landed_at, record_id)) as last_date
  from accepted group by destination)
"""

DESTINATION_ROLLUP_SQL = f"with {CLASSIFIED_SQL}, {_ROLLUP_BODY} select * from roll"

LIST_DESTINATIONS_SQL = f"""with {CLASSIFIED_SQL}, {_ROLLUP_BODY}
select cast(row_number() over (order by n desc, destination asc) as int) as rank,
       destination, city, country, continent, price_min, price_mean, price_max, n,
       strftime(last_date, '%Y-%m-%d') as last_date
from roll order by rank
"""

OFFER_OBSERVATION_HISTORY_SQL = f"""with {CLASSIFIED_SQL}
select offer_key, count(*) as observations, count(distinct run_id) as runs,
       min(collected_date) as first_collected, max(collected_date) as last_collected,
       min(price) as price_min, max(price) as price_max,
       arg_max(price, (landed_at, record_id)) as last_price
from accepted where offer_key is not null group by offer_key
"""

_KEEP = ["origin", "destination", "origin_city", "city", "country", "continent", "depart_ts",
         "arrive_ts", "currency", "trip_type", "source", "created_at"]
_REFRESH = ["price", "price_local", "carrier", "cabin", "stops", "stopovers", "duration_min",
            "depart_time", "arrive_time", "collected_date", "collected_time", "updated_at"]

UPSERT_OFFERS_SQL = f"""with {CLASSIFIED_SQL},
ev as (
  select id, offer_key, {', '.join(_KEEP + _REFRESH)}, 0 as src,
         cast(null as timestamptz) as landed, cast(null as bigint) as rid
  from stored_offers
  union all
  select cast(null as bigint), offer_key, origin, destination, origin_city, city, country,
         continent, cast(depart_date as timestamptz), cast(arrive_date as timestamptz),
         currency, trip_type, source, landed_at,
         price, price_local, carrier, cabin, stops, stopovers, duration_min, depart_time,
         arrive_time, collected_date, collected_time, landed_at, 1, landed_at, record_id
  from accepted),
k as (
  select *, row_number() over (partition by offer_key order by src, landed, rid) as fk,
            row_number() over (partition by offer_key order by src desc, landed desc, rid desc)
              as lk
  from ev where offer_key is not null),
merged as (
  select f.id, f.offer_key, {', '.join('f.' + c for c in _KEEP)},
         {', '.join('l.' + c for c in _REFRESH)}, f.landed as flanded, f.rid as frid
  from (select * from k where fk = 1) f join (select * from k where lk = 1) l
    on f.offer_key = l.offer_key),
fresh as (
  select * from merged where id is null
  union all
  select null, offer_key, {', '.join(_KEEP + _REFRESH)}, landed, rid
  from ev where offer_key is null and src = 1),
numbered as (
  select * replace ((select max(id) from stored_offers)
                    + row_number() over (order by flanded, frid) as id)
  from fresh),
whole as (
  select * exclude (flanded, frid) from merged where id is not null
  union all select * exclude (flanded, frid) from numbered
  union all select id, offer_key, {', '.join(_KEEP + _REFRESH)}
            from stored_offers where offer_key is null)
select {', '.join(c for c in upsert.STORED_COLUMNS if c != 'origin_city')} from whole
"""

# ------------------------------------------------------------------ queries


def clean_offer_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the landed records, append accepted ones to the observation table
    (partitioned by collection date), write rejects with their reason, and
    return the accepted offers as stored.

    Records are classified once; both writes read the persisted result.
    """
    work = new_work_dir(spark, "clean")
    classified = cleaning.classify_records(
        cleaning.distinct_records(offer_records(spark, folder))).persist()
    try:
        accepted = classified.filter(F.col("status") == cleaning.STATUS_ACCEPTED).select(
            *cleaning.CLEAN_COLUMNS, "origin_city")
        rejected = classified.filter(F.col("status") == cleaning.STATUS_REJECTED).select(
            "record_id", "run_id", "reason", "destination", "price")
        observed = store.append_observations(accepted, f"{work}/observations")
        store.write_side_table(rejected, f"{work}/rejected")
    finally:
        classified.unpersist()
    return observed.select(*cleaning.CLEAN_COLUMNS)


def rejected_offer_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Records the stored table would refuse, with the first failing check."""
    return cleaning.rejected_records(offer_records(spark, folder))


def clean_funnel_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: landed records, copies, and removals per cleaning rule."""
    return cleaning.clean_funnel(offer_records(spark, folder))


def destination_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build the roll-up state (with sum and count so batches merge), write it
    as a table version, and return the roll-up rows read back from it."""
    state = rollup.rollup_state(cleaning.accepted_offers(offer_records(spark, folder)))
    root = new_work_dir(spark, "destination_rollup")
    path = versions.commit_version(state, root)
    return rollup.rollup_view(spark.read.parquet(path))


def list_destinations_query(spark: SparkSession, folder: str) -> DataFrame:
    """The destination roll-up as listed on the dashboard, most observed first."""
    cleaned = cleaning.accepted_offers(offer_records(spark, folder))
    return rollup.list_destinations(rollup.destination_rollup(cleaned))


def offer_observation_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """History per offer key, derived from the append-only observation table."""
    work = new_work_dir(spark, "history")
    observed = store.append_observations(
        cleaning.accepted_offers(offer_records(spark, folder)), f"{work}/observations")
    return rollup.offer_history(observed)


#: Columns the upsert returns: the stored table without the origin's city name.
UPSERT_OUTPUT_COLUMNS = [c for c in upsert.STORED_COLUMNS if c != "origin_city"]


def upsert_offers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the landed batch, merge it into the stored table, commit the new
    table version (all columns), and return it."""
    stored = stored_offers(spark, folder)
    cleaned = cleaning.accepted_offers(offer_records(spark, folder), keep_origin_city=True)
    cleaned = cleaned.persist()
    try:
        table = upsert.upsert_offers(stored, cleaned)
        root = new_work_dir(spark, "stored_offers")
        path = versions.commit_version(table, root)
    finally:
        cleaned.unpersist()
    return spark.read.parquet(path).select(*UPSERT_OUTPUT_COLUMNS)


FARE_DROPS_SQL = f"""with {CLASSIFIED_SQL},
daily as (select destination, depart_date, trip_type, collected_date, min(price) as price_min
          from accepted group by destination, depart_date, trip_type, collected_date),
r as (select *,
        row_number() over w as k,
        lead(collected_date) over w as previous_date,
        lead(price_min) over w as previous_price
      from daily
      window w as (partition by destination, depart_date, trip_type
                   order by collected_date desc))
select destination, depart_date, trip_type, previous_date, previous_price,
       collected_date as latest_date, price_min as latest_price,
       cast(previous_price - price_min as decimal(10,2)) as drop,
       cast(round((previous_price - price_min) / previous_price * 100, 2) as double) as drop_pct
from r where k = 1 and previous_price - price_min > 0
"""


def fare_drops_query(spark: SparkSession, folder: str) -> DataFrame:
    """Routes whose lowest accepted fare fell since their previous collection day."""
    return rollup.fare_drops(cleaning.accepted_offers(offer_records(spark, folder)))


LOWEST_FARE_HISTORY_SQL = f"""
with accepted as ({CLEAN_OFFER_RECORDS_SQL}),
daily as (
  select origin, destination, depart_date, trip_type, collected_date, min(price) as price
  from accepted where depart_date is not null group by all),
marked as (
  select *, coalesce(price <> lag(price) over t, true) as starts from daily
  window t as (partition by origin, destination, depart_date, trip_type order by collected_date)),
numbered as (
  select *, count(*) filter (starts) over (partition by origin, destination, depart_date, trip_type
                                           order by collected_date) as period from marked),
periods as (
  select origin, destination, depart_date, trip_type, period, min(collected_date) as valid_from,
         min(price) as price, count(*) as days from numbered group by all)
select origin, destination, depart_date, trip_type, valid_from, cast(lead(valid_from) over t - 1 as date) as valid_to,
       price, days, cast(price - lag(price) over t as decimal(11,2)) as change
from periods window t as (partition by origin, destination, depart_date, trip_type order by period)
"""


def lowest_fare_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of unchanged lowest fare of every trip, from all accepted observations."""
    return history.lowest_fare_history(cleaning.accepted_offers(offer_records(spark, folder)))


def fare_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    """Expected prices of the newest observations, for buy-or-wait advice."""
    return history.fare_forecast(cleaning.accepted_offers(offer_records(spark, folder)))


def booking_curve_query(spark: SparkSession, folder: str) -> DataFrame:
    """How fares move as departure comes closer, per origin and trip type."""
    return booking.booking_curve(cleaning.accepted_offers(offer_records(spark, folder)))


UNUSUAL_FARES_SQL = f"""
with accepted as ({CLEAN_OFFER_RECORDS_SQL}),
usual as (
  select r.record_id, quantile_cont(cast(p.price * 100 as double), 0.5) / 100 as usual, count(*) as seen
  from accepted r join accepted p on p.origin = r.origin and p.destination = r.destination and p.trip_type = r.trip_type
   and p.collected_date between r.collected_date - {booking.USUAL_DAYS} and r.collected_date - 1
  group by r.record_id)
select record_id, origin, destination, trip_type, depart_date, collected_date, price, cast(usual as decimal(11,3)) as usual, seen
from accepted join usual using (record_id)
where price <= {booking.LOW_FACTOR} * cast(usual as decimal(11,3))
"""


def unusual_fares_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fares of at most half of what their route cost in the four weeks before."""
    return booking.unusual_fares(store.write_side_table(
        cleaning.accepted_offers(offer_records(spark, folder)), new_work_dir(spark, "accepted")))
