"""Run-log queries against their SQL statements, plus hand-made run rows."""

from __future__ import annotations

import datetime as dt

import pytest

from farewise.operators import runs
from farewise.plans import runlog as q
from farewise.sources.tables import crawl_output, run_log
from tests.conftest import assert_same_rows, spark_rows

CASES = [
    ("close_open_runs", q.close_open_runs_query, q.CLOSE_OPEN_RUNS_SQL, False),
    ("run_log_view", q.run_log_view_query, q.RUN_LOG_VIEW_SQL, False),
    ("recent_runs", q.recent_runs_query, q.RECENT_RUNS_SQL, True),
    ("last_run_banner", q.last_run_banner_query, q.LAST_RUN_BANNER_SQL, False),
    ("run_item_counts", q.run_item_counts_query, q.RUN_ITEM_COUNTS_SQL, False),
    ("run_reconciliation", q.run_reconciliation_query, q.RUN_RECONCILIATION_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, query, sql, ordered):
    assert_same_rows(query(spark, sf001), duck001, sql, ordered=ordered)


RUN_SCHEMA = ("log_id long, task_id string, started timestamp, ended timestamp, status string, "
              "collected int, inserted int, errors int, message string")


def _t(h):
    return dt.datetime(2026, 3, 1, h, 0)


def test_retried_run_rows_show_latest_close(spark):
    rows = [
        (1, "t1", _t(6), _t(7), "error", 0, 0, 1, "boom"),
        (2, "t1", _t(8), None, "running", 0, 0, 0, None),
        (3, "t1", _t(9), _t(10), "success", 40, 0, 0, "x" * 600),
        (4, "t2", _t(6), None, "running", 0, 0, 0, None),
    ]
    view = {r.log_id: r for r in runs.run_log_view(spark.createDataFrame(rows, RUN_SCHEMA)).collect()}
    assert view[1].status == "success" and view[1].collected == 40 and len(view[1].message) == 500
    assert view[2].status == "success" and view[2].started == _t(8)
    assert view[3].ended == _t(10)
    assert view[4].status == "running" and view[4].ended is None


def test_banner_placeholder_on_empty_log(spark):
    empty = spark.createDataFrame([], RUN_SCHEMA)
    row = runs.last_run_banner(empty).collect()
    assert len(row) == 1 and row[0].status == "none" and row[0].collected == 0
    assert row[0].started is None


def test_item_counts_from_text(spark):
    # Made-up crawler output lines for the test.
    texts = [(1, "t", 1, "'item_scraped_count': 12,\nScraped 9 items"),
             (2, "t", 1, "INFO Scraped 7 items (at 3 items/min)"),
             (3, "t", 1, 'stats "item_scraped_count" = 5'),
             (4, "t", 1, None), (5, "t", 1, "ITEM_SCRAPED_COUNT: 3")]
    df = spark.createDataFrame(texts, "output_id long, task_id string, attempt int, output string")
    got = {r.output_id: r.items for r in runs.run_item_counts(df).collect()}
    assert got == {1: 12, 2: 7, 3: 5, 4: 0, 5: 0}


def test_closing_runs_twice_changes_nothing(spark, sf001):
    outputs = crawl_output(spark, sf001)
    once = runs.close_open_runs(run_log(spark, sf001), outputs)
    assert spark_rows(runs.close_open_runs(once, outputs)) == spark_rows(once)
