"""Physical-plan properties the queries rely on at scale."""

from __future__ import annotations

from farewise.operators import cleaning, runs
from farewise.plans import dashboards, ingest
from farewise.sources import tables as T


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_pushes_the_id_filter_into_the_scan(spark, sf001):
    plan = plan_text(dashboards.offer_by_id_query(spark, sf001))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id," in plan


def test_equality_filters_reach_the_scan_and_columns_are_pruned(spark, sf001):
    plan = plan_text(dashboards.fare_evolution_query(spark, sf001))
    assert "EqualTo(trip_type,return)" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "carrier" not in scan and "stopovers" not in scan


def test_offer_page_is_a_top_k_not_a_full_sort(spark, sf001):
    plan = plan_text(dashboards.list_offers_query(spark, sf001))
    assert "TakeOrderedAndProject(limit=200, offset=100" in plan


def test_catalog_labels_are_broadcast(spark, sf001):
    plan = plan_text(dashboards.destination_label_lookup_query(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_copies_collapse_with_a_map_side_combine(spark, sf001):
    df = cleaning.accepted_offers(T.offer_records(spark, sf001))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    partial = [line for line in plan.split("\n") if "HashAggregate" in line]
    assert len(partial) >= 2   # a partial aggregate before the exchange and a final one after


def test_run_log_view_has_no_window_over_raw_rows(spark, sf001):
    plan = runs.run_log_view(T.run_log(spark, sf001))._jdf.queryExecution().optimizedPlan()
    windows = [line for line in plan.toString().split("\n") if "Window [" in line]
    assert windows
    for line in windows:
        # a slice of one range partition, or the per-partition summaries of a key
        assert "_pid" in line.split("], [")[1] or "max(_part" in line, line


def test_response_counts_parse_each_body_once(spark, sf001):
    plan = plan_text(ingest.response_offer_counts_query(spark, sf001))
    assert plan.count("parseJson(") == 2   # one per response table


def test_flattening_parses_each_body_once(spark, sf001):
    df = ingest.itinerary_details_query(spark, sf001)
    plan = plan_text(df)
    assert plan.count("parseJson(") == 1


def test_heatmap_scans_the_offers_once(spark, sf001):
    assert plan_text(dashboards.fare_heatmap_query(spark, sf001)).count("FileScan parquet") == 1
