"""Runnable jobs: one function per published result, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``. Each job builds only
the layers it needs (see ``Layers``). Reports are lazy DataFrames; the caller
decides whether to write, count or collect them. Jobs named like a layer replace the
warehouse's table of that name and return it as stored, and those that reject rows
also store these, for the people who correct them. Business parameters (as-of
dates, horizons, sources) take their documented defaults here; call the
operators directly to vary them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import (
    capacity,
    demand,
    dimensions,
    guests,
    kpis,
    market,
    pace,
    pricing,
    production,
    reports,
    rooms,
    staging,
)
from innsight.plans.layers import DEFAULT_AS_OF_DATE, Layers
from innsight.plans.refresh import warehouse_root
from innsight.sources.store import TableStore

CAPACITY_PERIOD = ("2025-01-01", "2025-12-31")


def _layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers(spark, data_dir)


def _published(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Replace the warehouse's table ``name`` in full and return it as stored."""
    store = TableStore(spark, warehouse_root(spark))
    store.publish(rows, name)
    return store.read(name)


def _stored_layer(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Rebuild one layer and replace the warehouse's table of that name."""
    return _published(spark, getattr(_layers(spark, data_dir), name), name)


# Staging and export audits
def export_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).export_lines_typed


def load_pms_export(spark: SparkSession, data_dir: str) -> DataFrame:
    from innsight.plans.incremental import load_pms_export as run

    return run(spark, data_dir)


def ingest_staged_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    from innsight.plans.incremental import ingest_staged_reservations as run

    return run(spark, data_dir)


def stg_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "stg_reservations")


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined lines, which also become the warehouse's table of that name."""
    return _published(spark, staging.export_quarantine(_layers(spark, data_dir).input("pms_export_lines")), "export_quarantine")


def duplicate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.duplicate_export_files(_layers(spark, data_dir).input("pms_export_lines"))


def export_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return staging.export_data_quality(layers.input("pms_export_lines"), layers.load_pms_export)


def reservation_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.reservation_id_collisions(_layers(spark, data_dir).stg_reservations)


def export_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.export_total_reconciliation(_layers(spark, data_dir).load_pms_export)


# Facts and pace
def fact_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "fact_reservations")


def fact_room_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "fact_room_nights")


def fact_otb_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "fact_otb_snapshots")


def pickup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "pickup_daily")


def pickup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).pickup_summary


def booking_curve_days_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return pace.booking_curve_days_out(_layers(spark, data_dir).otb_segments)


def pickup_last_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return pace.pickup_last_days(_layers(spark, data_dir).otb_segments, DEFAULT_AS_OF_DATE, 7)


def pickup_by_channel_last_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return pace.pickup_by_channel(_layers(spark, data_dir).fact_room_nights, DEFAULT_AS_OF_DATE, 7)


def cancellation_pace_by_stay_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return pace.cancellation_pace(_layers(spark, data_dir).reservation_versions)


def forward_otb_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return pace.forward_otb_occupancy(layers.otb_segments, layers.ingest_inventory_daily, DEFAULT_AS_OF_DATE, 90)


def forecast_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return pace.forecast_occupancy(layers.otb_segments, layers.ingest_inventory_daily, DEFAULT_AS_OF_DATE, 90)


def pace_vs_same_time_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return pace.pace_vs_same_time_last_year(_layers(spark, data_dir).otb_segments)


# Market
def ingest_competitor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "ingest_competitor_rates")


def market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "market_daily")


def market_daily_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return market.market_daily_by_room_type(layers.ingest_competitor_rates, layers.input("room_type_map"), layers.input("board_map"))


def latest_competitor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).latest_competitor_rates


def market_daily_latest_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_daily_latest_shop(_layers(spark, data_dir).latest_competitor_rates)


def rate_parity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return market.rate_parity_daily(layers.input("published_rates"), layers.latest_competitor_rates)


def rate_position_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return market.rate_position_daily(layers.daily_performance, layers.latest_competitor_rates)


def market_price_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return market.market_price_at_booking(layers.fact_room_nights, layers.ingest_competitor_rates)


def competitor_price_index_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.competitor_price_index_monthly(_layers(spark, data_dir).ingest_competitor_rates)


def rate_shop_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.rate_shop_coverage(_layers(spark, data_dir).input("competitor_rates"))


def approx_market_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.approx_market_price_quantiles(_layers(spark, data_dir).ingest_competitor_rates)


# Capacity and KPIs
def ingest_inventory_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid capacity days; the others replace the warehouse's table ``inventory_key_violations``."""
    layers = _layers(spark, data_dir)
    _published(spark, capacity.inventory_key_violations(layers.input("inventory_daily")), "inventory_key_violations")
    return layers.ingest_inventory_daily


def build_inventory_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity of 2025, rebuilt, published in full and checked against the delivered feed."""
    layers = _layers(spark, data_dir)
    outages = capacity.outages_per_day(layers.input("room_outages"), *CAPACITY_PERIOD)
    built = capacity.build_inventory_daily(layers.build_dim_hotel, *CAPACITY_PERIOD, outages)
    return _published(spark, capacity.checked_inventory(built, layers.ingest_inventory_daily), "built_inventory_daily")


def inventory_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.inventory_key_violations(_layers(spark, data_dir).input("inventory_daily"))


def inventory_outage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.inventory_outage_summary(_layers(spark, data_dir).ingest_inventory_daily)


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "daily_performance")


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "executive_summary")


def monthly_hotel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_hotel_kpis(_layers(spark, data_dir).daily_performance)


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.weekday_performance(_layers(spark, data_dir).daily_performance)


def portfolio_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.portfolio_daily_kpis(_layers(spark, data_dir).daily_performance)


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return kpis.region_performance(layers.daily_performance, layers.build_dim_hotel)


def kpis_by_level_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return kpis.kpis_by_level_monthly(layers.daily_performance, layers.build_dim_hotel)


def rolling_7day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.rolling_7day_kpis(_layers(spark, data_dir).daily_performance)


def hotel_revenue_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.hotel_revenue_ytd(_layers(spark, data_dir).daily_performance)


def overbooked_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.overbooked_days(_layers(spark, data_dir).daily_performance)


def closed_days_with_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.closed_days_with_bookings(_layers(spark, data_dir).daily_performance)


def top_revpar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_revpar_days(_layers(spark, data_dir).daily_performance, 10)


# Dimensions
def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).dim_date


def build_dim_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel dimension; rejected rows replace the warehouse's table ``hotel_master_violations``."""
    layers = _layers(spark, data_dir)
    _published(spark, dimensions.hotel_master_violations(layers.input("hotel_master")), "hotel_master_violations")
    return layers.build_dim_hotel


def hotel_master_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.hotel_master_violations(_layers(spark, data_dir).input("hotel_master"))


def dim_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "dim_market")


def dim_rate_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "dim_rate_plan")


# Pricing
def pricing_market_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "pricing_market_rules")


def pricing_demand_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "pricing_demand_score")


def pricing_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_layer(spark, data_dir, "pricing_dashboard")


def pricing_engine_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return pricing.pricing_engine_comparison(layers.pricing_market_rules, layers.pricing_demand_score)


# Reports
def report_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).report_reservations


def report_adr(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_adr(_layers(spark, data_dir).report_reservations)


def report_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_occupancy(_layers(spark, data_dir).report_reservations)


def report_revpar(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_revpar(_layers(spark, data_dir).report_reservations)


def report_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_lead_time(_layers(spark, data_dir).report_reservations)


def report_booking_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_booking_window(_layers(spark, data_dir).report_reservations)


def report_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_pickup(_layers(spark, data_dir).report_reservations)


def report_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return reports.report_revenue_by_channel(layers.report_reservations, layers.input("channel_map"))


def report_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return reports.report_revenue_by_segment(layers.report_reservations, layers.input("segment_map"))


# Production and booking behaviour
def channel_production_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.channel_production_monthly(_layers(spark, data_dir).fact_room_nights)


def segment_production_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.segment_production_monthly(_layers(spark, data_dir).fact_room_nights)


def rate_plan_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.rate_plan_production(_layers(spark, data_dir).fact_room_nights)


def room_type_production(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    lines = staging.current_export_lines(layers.export_lines_typed).where("row_type = 'ROOM'")
    live = layers.fact_reservations.where(
        (layers.fact_reservations.source_system == layers.export_source) & (layers.fact_reservations.is_cancelled == 0)
    ).select("hotel_id", "reservation_id")
    return production.room_type_production(lines.join(live, ["hotel_id", "reservation_id"], "left_semi"))


def guest_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.guest_country_mix(_layers(spark, data_dir).fact_reservations)


def length_of_stay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.length_of_stay_distribution(_layers(spark, data_dir).fact_reservations)


def cancellation_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.cancellation_rate_by_channel(_layers(spark, data_dir).fact_reservations)


def lead_time_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.lead_time_by_channel(_layers(spark, data_dir).fact_reservations)


def arrivals_departures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.arrivals_departures_daily(_layers(spark, data_dir).fact_reservations)


def guests_in_house_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.guests_in_house_daily(_layers(spark, data_dir).fact_room_nights)


def double_booked_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.double_booked_guests(_layers(spark, data_dir).fact_reservations)


def no_show_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.no_show_report(_layers(spark, data_dir).fact_reservations)


def outstanding_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.outstanding_balances(_layers(spark, data_dir).fact_reservations, DEFAULT_AS_OF_DATE)


def bookings_by_day_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.bookings_by_day_and_channel(_layers(spark, data_dir).fact_reservations)


def top_channels_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.top_channels_by_revenue(_layers(spark, data_dir).fact_reservations, 3)


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.approx_lead_time_percentiles(_layers(spark, data_dir).fact_reservations)


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.approx_distinct_guests(_layers(spark, data_dir).fact_reservations)


# Guests
def distinct_guests_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests of the last 7, 30 and 365 days, from the summaries that become the warehouse's table ``guest_summaries``."""
    summaries = _published(spark, guests.guests_per_arrival_day(_layers(spark, data_dir).fact_reservations), "guest_summaries")
    return guests.distinct_guests(summaries)


def match_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return guests.match_guests(_layers(spark, data_dir).input("web_bookings"))


def returning_guests_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _layers(spark, data_dir).input("web_bookings")
    return guests.returning_guests_monthly(events, guests.match_guests(events))


# Demand and rooms
def unconstrained_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.unconstrained_demand(_layers(spark, data_dir).daily_performance)


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return demand.price_response(layers.input("published_rates"), layers.fact_room_nights)


def unusual_pickup_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.unusual_pickup_days(_layers(spark, data_dir).otb_segments)


def assign_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return rooms.assign_rooms(layers.fact_reservations, layers.build_dim_hotel, layers.input("room_outages"))


# Stateful upkeep
def nightly_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from innsight.plans.refresh import nightly_full_refresh as run

    return run(spark, data_dir)


def upsert_staging_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    from innsight.plans.incremental import upsert_staging_increment as run

    return run(spark, data_dir)


def append_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    from innsight.plans.incremental import append_export_files as run

    return run(spark, data_dir)


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    from innsight.plans.month_end import month_end_close as run

    return run(spark, data_dir)


def incremental_room_nights_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    from innsight.plans.incremental import incremental_room_nights_merge as run

    return run(spark, data_dir)


# Streaming upkeep
def stream_export_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    from innsight.streaming.staging import stream_export_to_staging as run

    return run(spark, data_dir)


def stream_competitor_rates_market(spark: SparkSession, data_dir: str) -> DataFrame:
    from innsight.streaming.market import stream_competitor_rates_market as run

    return run(spark, data_dir)


def stream_otb_as_exported(spark: SparkSession, data_dir: str) -> DataFrame:
    from innsight.streaming.booking_history import stream_otb_as_exported as run

    return run(spark, data_dir)


def stream_booking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from innsight.streaming.alerts import stream_booking_alerts as run

    return run(spark, data_dir)
