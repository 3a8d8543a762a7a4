"""Record pipeline queries against their SQL statements."""

from __future__ import annotations

import pytest

from farewise.operators import cleaning, history
from farewise.plans import records as r
from farewise.sources.tables import offer_records
from tests.conftest import assert_same_rows, data_root

CASES = [
    ("clean_offer_records", r.clean_offer_records_query, r.CLEAN_OFFER_RECORDS_SQL, False),
    ("rejected_offer_records", r.rejected_offer_records_query, r.REJECTED_OFFER_RECORDS_SQL, False),
    ("clean_funnel", r.clean_funnel_query, r.CLEAN_FUNNEL_SQL, False),
    ("destination_rollup", r.destination_rollup_query, r.DESTINATION_ROLLUP_SQL, False),
    ("list_destinations", r.list_destinations_query, r.LIST_DESTINATIONS_SQL, True),
    ("offer_observation_history", r.offer_observation_history_query,
     r.OFFER_OBSERVATION_HISTORY_SQL, False),
    ("upsert_offers", r.upsert_offers_query, r.UPSERT_OFFERS_SQL, False),
    ("fare_drops", r.fare_drops_query, r.FARE_DROPS_SQL, False),
    ("lowest_fare_history", r.lowest_fare_history_query, r.LOWEST_FARE_HISTORY_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, query, sql, ordered):
    assert_same_rows(query(spark, sf001), duck001, sql, ordered=ordered)


def test_forecast_is_better_than_the_mean_of_past_prices(spark, sf001):
    """The newest fifth is forecast, with a smaller error than the mean price of its place and trip type."""
    accepted = sorted(cleaning.accepted_offers(offer_records(spark, sf001)).collect(), key=lambda x: (x.landed_at, x.record_id))
    past, newest = accepted[:-(len(accepted) // 5)], accepted[-(len(accepted) // 5):]
    found = {x.record_id: x.predicted for x in r.fare_forecast_query(spark, sf001).collect()}
    assert set(found) == {x.record_id for x in newest} and all(0 < p < float("inf") for p in found.values())
    groups = {}
    for x in past:
        groups.setdefault((x.destination, x.trip_type), []).append(float(x.price))
    overall = sum(float(x.price) for x in past) / len(past)
    means = {k: sum(v) / len(v) for k, v in groups.items()}
    error = sum(min(abs(found[x.record_id] - float(x.price)), 1000) for x in newest)
    baseline = sum(min(abs(means.get((x.destination, x.trip_type), overall) - float(x.price)), 1000) for x in newest)
    assert error <= 0.6 * baseline


def test_forecast_without_history(spark):
    empty = cleaning.accepted_offers(spark.createDataFrame([], r.offer_records(spark, data_root() + "/sf0.001").schema))
    assert history.fare_forecast(empty).count() == 0
