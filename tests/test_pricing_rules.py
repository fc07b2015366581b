"""Both sides of every pricing threshold, with direct inputs."""

import datetime as dt
from decimal import Decimal

import pytest

from innsight.operators import pricing

D = Decimal
DAY = dt.date(2025, 6, 20)


def instant_days_before(days: int) -> dt.datetime:
    """An instant from which the stay day's midnight is ``days`` whole days away, plus half a day."""
    offset = days + 1 if days >= 0 else days
    return dt.datetime.combine(DAY - dt.timedelta(days=offset), dt.time(12), tzinfo=dt.timezone.utc)


def daily(spark, rows):
    """(occupancy_pct, adr) rows for one made-up hotel on one day each."""
    data = [(DAY + dt.timedelta(days=i), 1, "Hotel", D(str(adr)), D(str(occ)), D("0"), 0, D("0"))
            for i, (occ, adr) in enumerate(rows)]
    return spark.createDataFrame(
        data,
        "stay_date date, hotel_id bigint, hotel_name string, adr decimal(18,2), occupancy_pct decimal(18,2), "
        "revpar decimal(18,2), room_nights_sold bigint, room_revenue decimal(18,2)",
    )


@pytest.mark.parametrize(
    "occ,market,factor,adjust,confidence",
    [
        # ADR 100 above a market mean of 80
        (39.99, 80, "0.85", "0.90", "Low"), (40, 80, "0.95", "1", "Medium"), (70, 80, "0.95", "1", "Medium"),
        (70.01, 80, "1.05", "1.10", "High"),
        # ADR 100 below a market mean of 120
        (39.99, 120, "1.05", "0.90", "Low"), (40, 120, "1.05", "1", "Medium"), (70, 120, "1.05", "1", "Medium"),
        (70.01, 120, "1.15", "1.10", "High"),
        # equal to the market, and no market
        (50, 100, "1", "1", "Medium"),
        (75, None, "1", "1.10", "High"),
    ],
)
def test_market_rules(spark, occ, market, factor, adjust, confidence):
    d = daily(spark, [(occ, 100)])
    m = spark.createDataFrame(
        [] if market is None else [(DAY, 1, D(str(market)), D("1"), D("999"))],
        "stay_date date, hotel_id bigint, market_avg_price decimal(18,2), market_min_price decimal(18,2), "
        "market_max_price decimal(18,2)",
    )
    r = pricing.pricing_market_rules(d, m).first()
    assert r.suggested_price == D("100") * D(factor)
    assert r.occ_adjusted_price == D("100") * D(adjust)
    assert r.confidence_level == confidence


def test_market_rule_explanations_are_distinct(spark):
    d = daily(spark, [(80, 100), (80, 200), (30, 200), (30, 50), (50, 100)])
    m = spark.createDataFrame(
        [(DAY + dt.timedelta(days=i), 1, D("150"), D("1"), D("9")) for i in range(5)],
        "stay_date date, hotel_id bigint, market_avg_price decimal(18,2), market_min_price decimal(18,2), "
        "market_max_price decimal(18,2)",
    )
    texts = [r.explanation for r in pricing.pricing_market_rules(d, m).orderBy("stay_date").collect()]
    msgs = pricing.MARKET_RULE_MESSAGES
    assert texts == [msgs["high_below_market"], msgs["high"], msgs["low_above_market"], msgs["low"], msgs["stable"]]


@pytest.mark.parametrize(
    "occ,expected",
    [(85, 2), (84.99, 1), (70, 1), (69.99, 0), (55, 0), (54.99, -1), (40, -1), (39.99, -2)],
)
def test_occupancy_score(spark, occ, expected):
    d = daily(spark, [(occ, 100)])
    p = spark.createDataFrame([], "hotel_id bigint, stay_date date, pickup_rooms_last_snapshot bigint, "
                                  "pickup_revenue_last_snapshot decimal(18,2)")
    r = pricing.pricing_demand_score(d, p, as_of="2025-01-01T12:00:00").first()
    assert r.occ_score == expected and r.lead_time_score == 0


@pytest.mark.parametrize("pickup,expected", [(-1, -1), (0, 0), (1, 1), (2, 1), (3, 2)])
def test_pickup_score(spark, pickup, expected):
    d = daily(spark, [(60, 100)])
    p = spark.createDataFrame([(1, DAY, pickup, D("0"))], "hotel_id bigint, stay_date date, "
                              "pickup_rooms_last_snapshot bigint, pickup_revenue_last_snapshot decimal(18,2)")
    assert pricing.pricing_demand_score(d, p, as_of="2025-01-01T12:00:00").first().pickup_score == expected


@pytest.mark.parametrize(
    "days,occ,expected",
    [(-1, 70, 2), (3, 70, 2), (4, 70, 1), (7, 60, 1), (8, 60, 0), (3, 39.99, -2), (4, 39.99, -1),
     (7, 49.99, -1), (7, 50, 0), (3, 60, 1)],
)
def test_lead_time_score(spark, days, occ, expected):
    d = daily(spark, [(occ, 100)])
    p = spark.createDataFrame([], "hotel_id bigint, stay_date date, pickup_rooms_last_snapshot bigint, "
                                  "pickup_revenue_last_snapshot decimal(18,2)")
    r = pricing.pricing_demand_score(d, p, as_of=instant_days_before(days)).first()
    assert r.days_to_arrival == days and r.lead_time_score == expected


@pytest.mark.parametrize(
    "occ,pickup,days,total,price,confidence",
    [
        (85, 3, 30, 4, "115.00", "High"), (85, 1, 30, 3, "110.00", "Medium"), (70, 1, 30, 2, "107.00", "Medium"),
        (70, 0, 30, 1, "103.00", "Medium"), (60, 0, 30, 0, "100.00", "Low"), (50, 0, 30, -1, "97.00", "Low"),
        (30, 0, 30, -2, "93.00", "Low"), (30, -1, 30, -3, "88.00", "Low"), (30, -1, 2, -5, "88.00", "Low"),
    ],
)
def test_score_to_price(spark, occ, pickup, days, total, price, confidence):
    d = daily(spark, [(occ, 100)])
    p = spark.createDataFrame([(1, DAY, pickup, D("0"))], "hotel_id bigint, stay_date date, "
                              "pickup_rooms_last_snapshot bigint, pickup_revenue_last_snapshot decimal(18,2)")
    r = pricing.pricing_demand_score(d, p, as_of=instant_days_before(days)).first()
    assert (r.total_score, r.suggested_price, r.confidence_level) == (total, D(price), confidence)
