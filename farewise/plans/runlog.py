"""Run-log queries: the stored view, dashboard reads, item counts, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.operators import cleaning, responses, runs
from farewise.plans.records import CLASSIFIED_SQL
from farewise.sources.tables import (crawl_output, offer_records, quote_responses, run_log,
                                     search_responses)

RUN_LOG_VIEW_SQL = """
with src as (
  select r.log_id as rid, s.*,
         row_number() over (partition by r.log_id order by s.ended desc, s.log_id desc) as k
  from run_log r join run_log s
    on s.task_id = r.task_id and s.ended is not null and s.started >= r.started)
select r.log_id, r.task_id, r.started,
       case when s.rid is null then r.ended else s.ended end as ended,
       case when s.rid is null then r.status else s.status end as status,
       case when s.rid is null then r.collected else s.collected end as collected,
       r.inserted,
       case when s.rid is null then r.errors else s.errors end as errors,
       case when s.rid is null then r.message else substr(s.message, 1, 500) end as message
from run_log r left join (select * from src where k = 1) s on s.rid = r.log_id
"""


def run_log_view_query(spark: SparkSession, folder: str) -> DataFrame:
    """The run log with each attempt showing the latest later close."""
    return runs.run_log_view(run_log(spark, folder))


RECENT_RUNS_SQL = """
select cast(row_number() over (order by started desc nulls last, log_id desc) as int) as rank,
       log_id, task_id, started, ended, status, collected, message
from run_log order by started desc nulls last, log_id desc limit 10
"""


def recent_runs_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recently started run-log rows."""
    return runs.recent_runs(run_log(spark, folder))


LAST_RUN_BANNER_SQL = """
with l as (select started, status, collected from run_log
           order by started desc, log_id desc limit 1)
select (select started from l) as started, coalesce((select status from l), 'none') as status,
       cast(coalesce((select collected from l), 0) as int) as collected
"""


def last_run_banner_query(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run for the dashboard banner, or a placeholder."""
    return runs.last_run_banner(run_log(spark, folder))


_ITEMS_SQL = """coalesce(try_cast(coalesce(
    nullif(regexp_extract({c}, 'item_scraped_count[''"]?\\s*[:=]\\s*(\\d+)', 1), ''),
    nullif(regexp_extract({c}, 'Scraped (\\d+) items', 1), '')) as bigint), 0)"""

RUN_ITEM_COUNTS_SQL = f"""
select output_id, task_id, attempt, {_ITEMS_SQL.format(c='output')} as items from crawl_output
"""


def run_item_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Collected-item counts read from the crawler output."""
    return runs.run_item_counts(crawl_output(spark, folder))


RUN_RECONCILIATION_SQL = f"""with {CLASSIFIED_SQL},
ids as (select task_id as run_id from run_log union select task_id from crawl_output
        union select run_id from search_responses union select run_id from quote_responses
        union select run_id from offer_records),
lg as (select task_id as run_id, count(*) as attempts,
              arg_max(status, (started, log_id)) as status,
              arg_max(collected, (started, log_id)) as logged
       from run_log group by task_id),
co as (select task_id as run_id,
              arg_max({_ITEMS_SQL.format(c='output')}, (attempt, output_id)) as parsed
       from crawl_output group by task_id),
rs as (select run_id, count(*) as responses,
              count(*) filter (where body is null or regexp_matches(body, '^\\s*$')
                                 or not json_valid(body))
                as bad_responses
       from (select run_id, body from search_responses
             union all select run_id, body from quote_responses) group by run_id),
rc as (select run_id, count(distinct record_id) as records,
              count(distinct record_id) filter (where status = 'accepted') as accepted
       from classified group by run_id)
select ids.run_id, coalesce(lg.attempts, 0) as attempts, lg.status, lg.logged, co.parsed,
       coalesce(rs.responses, 0) as responses, coalesce(rs.bad_responses, 0) as bad_responses,
       coalesce(rc.records, 0) as records, coalesce(rc.accepted, 0) as accepted
from ids left join lg using (run_id) left join co using (run_id) left join rs using (run_id)
     left join rc using (run_id)
"""


def run_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: logged counts beside responses, records and accepted records."""
    tagged = responses.tagged_responses(search_responses(spark, folder),
                                        quote_responses(spark, folder))
    tagged = tagged.withColumn("reason", responses.body_problem(F.col("body"))).drop("body")
    classified = cleaning.classify_records(
        cleaning.distinct_records(offer_records(spark, folder)))
    return runs.run_reconciliation(run_log(spark, folder), crawl_output(spark, folder), tagged,
                                   classified)


CLOSE_OPEN_RUNS_SQL = r"""
with o as (
  select r.log_id, c.*,
         cast(coalesce(nullif(regexp_extract(output, 'item_scraped_count[''"]?\s*[:=]\s*(\d+)', 1), ''),
                       nullif(regexp_extract(output, 'Scraped (\d+) items', 1), ''), '0') as int) as items,
         row_number() over (partition by r.log_id order by captured_at desc, output_id desc) as k
  from run_log r join crawl_output c on c.task_id = r.task_id and c.captured_at >= r.started
  where r.status = 'running'),
x as (
  select r.*, o.captured_at, o.exit_code, o.items, o.output,
         r.status = 'running' and o.log_id is not null as done,
         r.status = 'running' and o.log_id is null
           and r.started + interval 600 second < (select max(captured_at) from crawl_output) as late
  from run_log r left join o on o.log_id = r.log_id and o.k = 1)
select log_id, task_id, started,
       case when done then captured_at when late then started + interval 600 second else ended end as ended,
       case when done and exit_code = 0 then 'success' when done then 'error' when late then 'timeout' else status end as status,
       case when done and exit_code = 0 then items when done or late then 0 else collected end as collected,
       inserted,
       case when done and exit_code = 0 then 0 when done or late then 1 else errors end as errors,
       case when done and exit_code = 0 then 'crawl finished: ' || items || ' offers collected and stored'
            when done then coalesce(nullif(right(output, 500), ''), 'unknown error')
            when late then 'timed out after 10 min' else message end as message
from x
"""


def close_open_runs_query(spark: SparkSession, folder: str) -> DataFrame:
    """The run log with runs left open closed from the crawler's captured output."""
    return runs.close_open_runs(run_log(spark, folder), crawl_output(spark, folder))
