"""A hand-worked example from export lines to the pricing dashboard.

One made-up hotel, all dates in March 2025. Expected figures were worked out
by hand with exact decimals and half-up rounding.
"""

import datetime as dt
from decimal import Decimal

import pytest

from builders import empty, export_rows, inventory_rows, rate_rows
from innsight.operators import reports
from innsight.plans.layers import Layers

D = Decimal


def line(code, status, created, date_from, date_to, nights, agency, row_type, price, type_code, adults):
    return {"code": code, "status": status, "created": created, "date_from": date_from, "date_to": date_to,
            "nights": nights, "agency": agency, "row_type": row_type, "price": price, "type_code": type_code,
            "adults": adults}


@pytest.fixture(scope="module")
def layers(spark):
    a = ("A", "Confermata", "07/03/2025", "10/03/2025", "13/03/2025", "3")
    exports = export_rows(spark, [
        line(*a, "Booking.com", "ROOM", "200,00", "TWN", "2"),
        line(*a, "Booking.com", "ROOM", "200,00", "DBL", "1"),
        line(*a, "", "CITY_TAX_ROOM", "18,00", "", "3"),
        line(*a, "Booking.com", "TOTAL", "418,00", "", "3"),
        line("B", "ok", "09/03/2025", "10/03/2025", "11/03/2025", "1", "Expedia", "ROOM", "90,50", "SGL", "1"),
        line("C", "Annullata", "01/03/2025", "10/03/2025", "12/03/2025", "2", "", "ROOM", "180,00", "DBL", "2"),
        line("D", "opzione", "12/03/2025", "11/03/2025", "13/03/2025", "2", "", "ROOM", "150,00", "DBL", "2"),
        line("", "ok", "01/03/2025", "10/03/2025", "11/03/2025", "1", "", "ROOM", "99,00", "DBL", "2"),
    ])
    rates = rate_rows(spark, [
        ("2025-03-01", "2025-03-10", 1, "Uno", 80), ("2025-03-01", "2025-03-10", 1, "  Uno  ", 90),
        ("2025-03-01", "2025-03-10", 1, "Due", 100), ("2025-03-01", "2025-03-10", 1, " ", 70),
        ("2025-03-01", "2025-03-10", 1, "Tre", None), ("2025-03-01", "2025-03-11", 1, "Uno", 60),
    ])
    channel_map = spark.createDataFrame(
        [("Direct", "Direct", "Direct"), ("Expedia", "Expedia", "OTA")], "agency_label string, channel_name string, channel_group string"
    )
    inputs = {
        "pms_export_lines": exports,
        "staged_reservations": empty(spark, "staged_reservations"),
        "competitor_rates": rates,
        "inventory_daily": inventory_rows(spark, 1, dt.date(2025, 3, 10), [4, 4, 3, 4, 0]),
        "channel_map": channel_map,
        "segment_map": empty(spark, "segment_map"),
    }
    return Layers(spark, inputs=inputs, as_of=dt.datetime(2025, 3, 6, 12, tzinfo=dt.timezone.utc))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_reservations(layers):
    fact = by_key(layers.fact_reservations, "reservation_id")
    assert set(fact) == {"A", "B", "C", "D"}
    a = fact["A"]
    assert (a.reservation_status, a.channel_raw, a.rooms_booked, a.room_revenue, a.lead_time) == (
        "Confirmed", "Direct", 2, D("400.00"), 3)
    assert (a.guest_count, a.city_tax_amount, a.total_amount, a.room_type_code_list) == (3, D("18.00"), D("418.00"), "DBL,TWN")
    assert (fact["B"].reservation_status, fact["B"].channel_raw, fact["B"].lead_time) == ("Confirmed", "Expedia", 1)
    assert (fact["C"].reservation_status, fact["C"].is_cancelled, fact["C"].lead_time) == ("Cancelled", 1, 9)
    assert (fact["D"].reservation_status, fact["D"].lead_time) == ("Option", None)


def test_room_nights(layers):
    rows = layers.fact_room_nights.collect()
    per = {}
    for r in rows:
        per.setdefault(r.reservation_id, []).append(r)
    assert {k: len(v) for k, v in per.items()} == {"A": 3, "B": 1, "C": 2, "D": 2}
    assert {(r.night_revenue_total, r.night_revenue_per_unit) for r in per["A"]} == {(D("133.33"), D("66.67"))}
    assert {r.night_revenue_total for r in per["C"]} == {D("90.00")}
    assert sum(r.is_arrival_night for r in rows) == 4 and sum(r.is_last_night for r in rows) == 4


def test_on_the_books(layers):
    otb = layers.fact_otb_snapshots.collect()
    assert len(otb) == 15
    got = {(r.stay_date.day, r.snapshot_date.day): (r.rooms_otb, r.revenue_otb, r.adr_otb) for r in otb}
    assert got[(10, 7)] == got[(10, 8)] == (2, D("133.33"), D("66.67"))
    assert got[(10, 9)] == got[(10, 10)] == (3, D("223.83"), D("74.61"))
    assert all(got[(11, s)] == (2, D("133.33"), D("66.67")) for s in range(7, 12))
    assert got[(12, 12)] == (3, D("208.33"), D("69.44"))
    pickup = {(r.stay_date.day, r.snapshot_date.day): r.pickup_rooms for r in layers.pickup_daily.collect()}
    assert pickup[(10, 7)] == 2 and pickup[(10, 9)] == 1 and pickup[(10, 8)] == 0 and pickup[(12, 12)] == 1


def test_daily_kpis_and_prices(layers):
    daily = by_key(layers.daily_performance, "stay_date")

    def day(n):
        return dt.date(2025, 3, n)

    assert [daily[day(n)].room_nights_sold for n in range(10, 15)] == [3, 3, 3, 0, 0]
    assert [daily[day(n)].room_revenue for n in range(10, 15)] == [D("223.83"), D("208.33"), D("208.33"), 0, 0]
    assert [daily[day(n)].adr for n in range(10, 15)] == [D("74.61"), D("69.44"), D("69.44"), 0, 0]
    assert [daily[day(n)].occupancy_pct for n in range(10, 15)] == [D("75.00"), D("75.00"), D("100.00"), 0, 0]
    assert [daily[day(n)].revpar for n in range(10, 15)] == [D("55.96"), D("52.08"), D("69.44"), 0, 0]

    market = by_key(layers.market_daily, "stay_date")
    assert (market[day(10)].market_avg_price, market[day(10)].competitors_count) == (D("90.00"), 2)
    assert (market[day(11)].market_avg_price, market[day(11)].competitors_count) == (D("60.00"), 1)

    rules = by_key(layers.pricing_market_rules, "stay_date")
    assert [rules[day(n)].occ_adjusted_price for n in range(10, 15)] == [D("82.071"), D("76.384"), D("76.384"), 0, 0]
    assert [rules[day(n)].suggested_price for n in range(10, 15)] == [D("85.8015"), D("72.912"), D("69.44"), 0, 0]

    score = by_key(layers.pricing_demand_score, "stay_date")
    assert [score[day(n)].pickup_rooms for n in range(10, 15)] == [3, 2, 3, 0, 0]
    assert [score[day(n)].days_to_arrival for n in range(10, 15)] == [3, 4, 5, 6, 7]
    assert [(score[day(n)].occ_score, score[day(n)].pickup_score, score[day(n)].lead_time_score) for n in range(10, 15)] == [
        (1, 2, 2), (1, 1, 1), (2, 2, 1), (-2, 0, -1), (-2, 0, -1)]
    assert [score[day(n)].suggested_price for n in range(10, 15)] == [D("85.80"), D("76.38"), D("79.86"), 0, 0]
    assert [score[day(n)].confidence_level for n in range(10, 15)] == ["High", "Medium", "High", "Low", "Low"]

    dash = by_key(layers.pricing_dashboard, "stay_date")
    assert [dash[day(n)].price_delta for n in range(10, 15)] == [D("11.19"), D("6.94"), D("10.42"), 0, 0]
    assert [dash[day(n)].price_delta_pct for n in range(10, 15)] == [D("15.00"), D("9.99"), D("15.01"), 0, 0]
    assert dash[day(10)].day_name_it == "Lunedi" and dash[day(10)].month_name_it == "Marzo"


def test_executive_summary(layers):
    row = layers.executive_summary.first()
    assert (row.days_in_scope, row.total_room_nights_sold, row.total_room_revenue, row.adr) == (5, 9, D("640.49"), D("71.17"))
    assert (row.avg_occupancy_pct, row.avg_revpar) == (D("50.00"), D("35.50"))


def test_reports(layers):
    res = layers.report_reservations
    assert reports.report_adr(res).first().adr == pytest.approx(122.625)
    assert reports.report_revpar(res).first().revpar == pytest.approx(122.625)
    assert reports.report_occupancy(res).first().occupancy == pytest.approx(0.75)
    assert reports.report_lead_time(res).first().avg_lead_time == pytest.approx(2.0)
    assert [tuple(r) for r in reports.report_booking_window(res).collect()] == [(1, 1), (3, 1)]
    assert [tuple(r) for r in reports.report_pickup(res).collect()] == [
        (dt.date(2025, 3, 7), 2, D("400.00")), (dt.date(2025, 3, 9), 1, D("90.50"))]
    by_channel = reports.report_revenue_by_channel(res, layers.input("channel_map")).collect()
    assert [tuple(r) for r in by_channel] == [("Direct", D("400.00")), ("Expedia", D("90.50"))]
    assert reports.report_revenue_by_segment(res, layers.input("segment_map")).count() == 0
