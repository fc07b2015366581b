"""Unconstrained demand, price response, unusual days and prices at booking on small hand-made inputs."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import UTC, inventory_rows, rate_rows
from innsight.operators import demand, facts, kpis, market

DAY = dt.date(2025, 3, 1)


def likelihood(mean, deviation, shown, at_least):
    inside = -((shown - mean) ** 2).sum() / (2 * deviation**2) - len(shown) * math.log(deviation)
    return inside + sum(math.log(math.erfc((c - mean) / deviation / math.sqrt(2)) / 2) for c in at_least)


def climb(shown, at_least):
    """The most likely mean and deviation, by trying ever smaller steps in all directions."""
    best, step = (shown.mean(), shown.std()), shown.std()
    while step > 1e-7:
        tries = [(best[0] + a * step, best[1] + b * step) for a in (-1, 0, 1) for b in (-1, 0, 1)]
        following = max((t for t in tries if t[1] > 0), key=lambda t: likelihood(*t, shown, at_least))
        step = step / 2 if following == best else step
        best = following
    return best


@pytest.mark.parametrize("seed", range(12))
def test_censored_fit_equals_a_plain_search(seed):
    rng = np.random.default_rng(seed)
    wanted = rng.normal(50, 12, 28).round()
    limit = max([35, 45, 55, 65][seed % 4], np.unique(wanted)[2])  # at least two days with rooms left
    shown, at_least = wanted[wanted < limit], np.full((wanted >= limit).sum(), float(limit))
    found = demand.censored_normal(shown, at_least)
    assert found == pytest.approx(climb(shown, at_least), rel=1e-4)


def daily_rows(spark, hotel_id, available, sold):
    rows = [(hotel_id, DAY + dt.timedelta(days=i), a, s) for i, (a, s) in enumerate(zip(available, sold))]
    return spark.createDataFrame(rows, "hotel_id long, stay_date date, available_units int, room_nights_sold long")


def test_planted_demand_is_recovered(spark):
    rng = np.random.default_rng(5)
    wanted = {hotel: rng.normal(80, 15, 31).round().clip(1) for hotel in range(40)}
    rows = [daily_rows(spark, hotel, [90] * 31, np.minimum(w, 90).astype(int).tolist()) for hotel, w in wanted.items()]
    table = rows[0]
    for more in rows[1:]:
        table = table.union(more)
    found = demand.unconstrained_demand(table).collect()
    assert all(r.demand >= r.room_nights_sold and (r.is_sold_out or r.demand == r.room_nights_sold) for r in found)
    planted = np.mean([w.mean() for w in wanted.values()])
    sold = np.mean([r.room_nights_sold for r in found])
    assert abs(np.mean([r.demand for r in found]) - planted) < 0.02 * planted < planted - sold


def test_months_without_enough_open_days_keep_their_sales(spark):
    full = daily_rows(spark, 1, [5, 5, 5, 0], [5, 7, 3, 2]).union(daily_rows(spark, 2, [5, 5, 5], [3, 3, 5]))
    found = demand.unconstrained_demand(full).orderBy("hotel_id", "stay_date").collect()
    assert [(r.is_sold_out, r.demand) for r in found] == [(1, 5), (1, 7), (0, 3), (0, 3), (0, 3), (1, 5)]


def test_price_response_equals_least_squares_with_a_level_for_each_stay_date(spark):
    rng = np.random.default_rng(3)
    published, nights, rows = [], [], []
    for number in range(6):
        stay = DAY + dt.timedelta(days=number)
        start, price = 20 + number, 0.0
        for left in range(start, -1, -1):
            day = stay - dt.timedelta(days=left)
            if left in (start, 12, 5):
                price = float(rng.integers(60, 200))
                at = dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
                published += [(1, stay, at, Decimal(1)), (1, stay, at + dt.timedelta(hours=9), Decimal(price))] * 2
            rooms = int(rng.integers(0, 5))
            nights += [(1, stay, day, rooms, 0), (1, stay, day, 50, 1)]
            rows.append((number, math.log(price), math.log(1 + left), rooms))
    published += [(1, DAY, dt.datetime(2025, 3, 9, tzinfo=UTC), Decimal(500)), (2, DAY, dt.datetime(2025, 2, 1, tzinfo=UTC), Decimal(80)),
                  (3, DAY, dt.datetime(2025, 2, 1, tzinfo=UTC), None)]
    found = demand.price_response(
        spark.createDataFrame(published, "hotel_id long, stay_date date, published_at timestamp, price_amount decimal(18,6)"),
        spark.createDataFrame(nights, "hotel_id long, stay_date date, booking_date date, rooms_booked int, is_cancelled int"),
    )
    rows = np.array(rows)
    variables = np.column_stack([rows[:, 1:3], rows[:, :1] == np.arange(6)])
    effect = np.linalg.lstsq(variables, rows[:, 3], rcond=None)[0][0]
    by_hotel = {r.hotel_id: tuple(r)[1:] for r in found.collect()}
    assert by_hotel[1] == pytest.approx((len(rows), rows[:, 3].mean(), effect, effect / rows[:, 3].mean()))
    assert by_hotel[2] == (29, 0, None, None) and set(by_hotel) == {1, 2}


def test_a_planted_jump_is_unusual_and_a_steady_hotel_is_not(spark):
    days = [(hotel, "a", DAY + dt.timedelta(days=400), DAY + dt.timedelta(days=i), DAY + dt.timedelta(days=i), 3 + (60 if (hotel, i) == (1, 100) else 0))
            for hotel in (1, 2) for i in range(120)]
    segments = spark.createDataFrame(days, "hotel_id long, source_system string, stay_date date, booking_date date, segment_end date, add_rooms long")
    found = demand.unusual_pickup_days(segments)
    assert [(r.hotel_id, r.day) for r in found.where("is_unusual = 1").collect()] == [(1, DAY + dt.timedelta(days=100))]
    assert found.count() == 2 * (120 - 84)


def test_only_prices_known_at_booking_count(spark):
    rates = facts.fact_competitor_rates(rate_rows(spark, [
        ("2025-02-01", "2025-03-01", 1, "A", 100), ("2025-02-01", "2025-03-01", 1, "A", 90), ("2025-02-10", "2025-03-01", 1, "A", 120),
        ("2025-02-05", "2025-03-01", 1, "B", "50.01"), ("2025-02-20", "2025-03-01", 1, "C", 10), ("2025-02-01", "2025-03-02", 1, "D", 1),
    ]))
    booked = {"r1": 1, "r2": 5, "r3": 12, "r4": 28}
    rows = [(1, "s", r, DAY, dt.date(2025, 2, d), Decimal(80), 0) for r, d in booked.items()]
    rows += [(1, "s", "r0", DAY, dt.date(2025, 1, 31), Decimal(80), 0), (1, "s", "r5", DAY, None, Decimal(80), 0), (1, "s", "r6", DAY, DAY, Decimal(80), 1)]
    nights = spark.createDataFrame(rows, "hotel_id long, source_system string, reservation_id string, stay_date date, booking_date date, "
                                   "night_revenue_per_unit decimal(18,2), is_cancelled int")
    found = {r.reservation_id: (r.competitors_count, r.last_shop_date and r.last_shop_date.day, r.market_price, r.price_gap)
             for r in market.market_price_at_booking(nights, rates).collect()}
    assert found == {
        "r0": (0, None, None, None),
        "r1": (1, 1, Decimal("90.00"), Decimal("-10.00")),
        "r2": (2, 5, Decimal("70.01"), Decimal("9.99")),  # 140.01 / 2, half a cent up
        "r3": (2, 10, Decimal("85.01"), Decimal("-5.01")),
        "r4": (3, 20, Decimal("60.00"), Decimal("20.00")),
    }


def test_every_level_has_the_same_totals(spark):
    nights = spark.createDataFrame([], "hotel_id long, source_system string, reservation_id string, stay_date date, is_cancelled int, "
                                   "rooms_booked int, night_revenue_total decimal(18,2)")
    capacity = [inventory_rows(spark, hotel, DAY, [hotel * 10] * 2) for hotel in (1, 2, 3, 4)]
    daily = kpis.daily_performance(capacity[0].union(capacity[1]).union(capacity[2]).union(capacity[3]), nights)
    daily = daily.withColumn("room_nights_sold", F.col("hotel_id")).withColumn("room_revenue", F.lit(Decimal("10.00")))
    hotels = spark.createDataFrame([(1, "IT", "North"), (2, "IT", None), (3, "IT", "North")], "hotel_id long, country string, region string")
    found = kpis.kpis_by_level_monthly(daily, hotels).collect()
    rows = {(r.level, r.country, r.region, r.hotel_id): (r.hotels, r.available_units_sum, r.room_nights_sold, r.room_revenue, r.adr) for r in found}
    assert len(found) == len(rows) == 4 + 3 + 2 + 1
    assert rows["portfolio", None, None, None] == (4, 200, 20, Decimal("80.00"), Decimal("4.00"))
    assert rows["country", "IT", None, None] == (3, 120, 12, Decimal("60.00"), Decimal("5.00"))
    assert rows["country", None, None, None] == rows["region", None, None, None] == (1, 80, 8, Decimal("20.00"), Decimal("2.50"))
    assert rows["region", "IT", "North", None] == (2, 80, 8, Decimal("40.00"), Decimal("5.00"))
    assert rows["region", "IT", None, None] == rows["hotel", "IT", None, 2] == (1, 40, 4, Decimal("20.00"), Decimal("5.00"))
