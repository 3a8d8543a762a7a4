"""Dashboard queries over the stored offer table against their SQL statements."""

from __future__ import annotations

import pytest

from farewise.plans import dashboards as d
from tests.conftest import assert_same_rows

CASES = [
    ("route_price_percentiles", d.route_price_percentiles_query, d.ROUTE_PRICE_PERCENTILES_SQL, False),
    ("best_fares", d.best_fares_query, d.BEST_FARES_SQL, True),
    ("best_fares_ranked", d.best_fares_ranked_query, d.BEST_FARES_RANKED_SQL, True),
    ("destination_cards", d.destination_cards_query, d.DESTINATION_CARDS_SQL, True),
    ("fare_range_top10", d.fare_range_top10_query, d.FARE_RANGE_TOP10_SQL, True),
    ("view_best_fares", d.view_best_fares_query, d.VIEW_BEST_FARES_SQL, False),
    ("selection_summary", d.selection_summary_query, d.SELECTION_SUMMARY_SQL, False),
    ("multi_fare_evolution", d.multi_fare_evolution_query, d.MULTI_FARE_EVOLUTION_SQL, False),
    ("fare_evolution", d.fare_evolution_query, d.FARE_EVOLUTION_SQL, True),
    ("view_fare_evolution", d.view_fare_evolution_query, d.VIEW_FARE_EVOLUTION_SQL, False),
    ("stats_overview", d.stats_overview_query, d.STATS_OVERVIEW_SQL, False),
    ("kpi_cards", d.kpi_cards_query, d.KPI_CARDS_SQL, False),
    ("approx_stats_overview", d.approx_stats_overview_query, d.APPROX_STATS_OVERVIEW_SQL, False),
    ("approx_continent_map", d.approx_continent_map_query, d.APPROX_CONTINENT_MAP_SQL, False),
    ("stats_by_continent", d.stats_by_continent_query, d.STATS_BY_CONTINENT_SQL, True),
    ("continent_map", d.continent_map_query, d.CONTINENT_MAP_SQL, False),
    ("continent_share", d.continent_share_query, d.CONTINENT_SHARE_SQL, False),
    ("stats_by_destination", d.stats_by_destination_query, d.STATS_BY_DESTINATION_SQL, True),
    ("top_destinations_bar", d.top_destinations_bar_query, d.TOP_DESTINATIONS_BAR_SQL, True),
    ("stats_by_carrier", d.stats_by_carrier_query, d.STATS_BY_CARRIER_SQL, True),
    ("view_carrier_stats", d.view_carrier_stats_query, d.VIEW_CARRIER_STATS_SQL, False),
    ("stats_by_stops", d.stats_by_stops_query, d.STATS_BY_STOPS_SQL, True),
    ("stops_labels", d.stops_labels_query, d.STOPS_LABELS_SQL, True),
    ("collection_evolution", d.collection_evolution_query, d.COLLECTION_EVOLUTION_SQL, True),
    ("collection_timeline", d.collection_timeline_query, d.COLLECTION_TIMELINE_SQL, True),
    ("list_offers", d.list_offers_query, d.LIST_OFFERS_SQL, True),
    ("list_offers_pagination", d.list_offers_pagination_query, d.LIST_OFFERS_PAGINATION_SQL, False),
    ("offer_by_id", d.offer_by_id_query, d.OFFER_BY_ID_SQL, False),
    ("search_offers", d.search_offers_query, d.SEARCH_OFFERS_SQL, True),
    ("price_duration_scatter", d.price_duration_scatter_query, d.PRICE_DURATION_SCATTER_SQL, False),
    ("fare_heatmap", d.fare_heatmap_query, d.FARE_HEATMAP_SQL, True),
    ("fare_heatmap_full", d.fare_heatmap_full_query, d.FARE_HEATMAP_FULL_SQL, True),
    ("offers_display", d.offers_display_query, d.OFFERS_DISPLAY_SQL, False),
    ("destination_label_lookup", d.destination_label_lookup_query,
     d.DESTINATION_LABEL_LOOKUP_SQL, False),
    ("observation_freshness", d.observation_freshness_query, d.OBSERVATION_FRESHNESS_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, query, sql, ordered):
    assert_same_rows(query(spark, sf001), duck001, sql, ordered=ordered)
