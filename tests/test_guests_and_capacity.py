"""Double bookings, outages, parity and forecast, with results worked out by hand from a few made-up rows."""

import datetime as dt
from decimal import Decimal

from builders import inventory_rows
from innsight.operators import capacity, market, pace, production


def day(month, number):
    return dt.date(2025, month, number)


def test_double_booked_guests(spark):
    stays = [
        ("b", " Ann Example", 1, 4, "Confirmed"), ("a", "ANN EXAMPLE", 1, 2, "Option"), ("c", "ann example ", 3, 6, "Confirmed"),
        ("d", "Ann Example", 6, 8, "Confirmed"),  # arrives as the others leave
        ("e", "Ann Example", 7, 9, "Cancelled"), ("f", "Bo Sample", 1, 9, "Confirmed"), ("g", " ", 1, 9, "Confirmed"),
        ("h", " ", 1, 9, "Confirmed"), ("i", None, 1, 9, "Confirmed"), ("j", "Cy Test", 5, 5, "Confirmed"), ("k", "Cy Test", 4, 6, "Confirmed"),
        ("l", "Di Long", 1, 20, "Option"), ("l", "Di Long", 2, 3, "Option"), ("m", "Di Long", 10, 11, "Option"),
    ]
    fact = spark.createDataFrame(
        [(1, i, name, day(3, a), day(3, b), status, 1, Decimal(10)) for i, name, a, b, status in stays],
        "hotel_id long, reservation_id string, guest_name string, checkin_date date, checkout_date date, reservation_status string, "
        "rooms_booked int, room_revenue decimal(18,2)",
    )
    assert {tuple(r) for r in production.double_booked_guests(fact).collect()} == {
        (1, "ann example", day(3, 1), day(3, 6), 3, 3, Decimal(30), "a,b,c"),
        (1, "di long", day(3, 1), day(3, 20), 3, 3, Decimal(30), "l,l,m"),
    }


def test_outages_count_each_room_once_a_day(spark):
    feed = spark.createDataFrame([
        (1, 1, 101, " Blocked", day(1, 2), day(1, 3)), (2, 1, 101, "blocked", day(1, 3), day(1, 3)), (3, 1, 102, "BLOCKED", day(1, 3), None),
        (4, 1, 103, "closed", dt.date(2024, 12, 1), day(1, 1)), (5, 1, 104, "closed", day(1, 3), day(1, 2)), (6, 1, 105, "party", day(1, 1), None),
    ], "outage_id long, hotel_id long, room_number int, reason string, first_day date, last_day date")
    found = capacity.outages_per_day(feed, "2025-01-01", "2025-01-04").select("inventory_date", "blocked_units", "closed_units")
    assert {tuple(r) for r in found.collect()} == {(day(1, 1), 0, 1), (day(1, 2), 1, 0), (day(1, 3), 2, 0), (day(1, 4), 1, 0)}


def test_equal_prices_do_not_undercut(spark):
    own = spark.createDataFrame([
        (1, day(5, 1), dt.datetime(2025, 1, 1), Decimal("80")), (1, day(5, 1), dt.datetime(2025, 1, 2), Decimal("99.995")),
        (1, day(5, 2), dt.datetime(2025, 1, 1), Decimal("80")), (1, day(5, 2), dt.datetime(2025, 1, 2), None),
    ], "hotel_id long, stay_date date, published_at timestamp, price_amount decimal(18,6)")
    latest = spark.createDataFrame(
        [(1, day(5, d), name, day(4, 1), Decimal(price), 1) for d, name, price in [(1, "A", 100), (1, "B", 99), (2, "A", 50), (3, "A", 50)]],
        "hotel_id long, stay_date date, competitor_name string, shopper_date date, price_amount decimal(18,2), observations_on_date long",
    )
    found = market.rate_parity_daily(own, latest).select("competitor_name", "own_price", "price_gap", "is_undercut").collect()
    assert {tuple(r) for r in found} == {("A", Decimal(100), Decimal(0), 0), ("B", Decimal(100), Decimal(-1), 1)}


def test_forecast_adds_the_usual_late_pickup(spark):
    # Two past Sundays, 1 and 8 June: 3 rooms booked 2 days before the first, 4 rooms 10 days before the second.
    nights = spark.createDataFrame([
        (1, "PMS", day(6, 1), day(5, 30), 3), (1, "PMS", day(6, 8), day(5, 29), 4), (1, "PMS", day(6, 22), day(6, 1), 5),
    ], "hotel_id long, source_system string, stay_date date, booking_date date, rooms_booked int").selectExpr(
        "*", "0 AS is_cancelled", "CAST(0 AS decimal(18,2)) AS night_revenue_total")
    inventory = inventory_rows(spark, 1, day(6, 1), [10] * 30)
    found = pace.forecast_occupancy(pace.otb_segments(nights), inventory, "2025-06-15", 15)
    rows = {r.stay_date.day: tuple(r)[3:] for r in found.collect()}
    assert len(rows) == 15
    assert rows[15] == (0, 2, Decimal(0), Decimal(0), Decimal(0))  # nothing can still be picked up
    assert rows[22] == (5, 2, Decimal("1.5"), Decimal("6.5"), Decimal(65))
    assert rows[29] == (0, 2, Decimal("3.5"), Decimal("3.5"), Decimal(35))
