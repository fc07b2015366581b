"""Rule-based price suggestions and the pricing dashboard.

Two pricers share the daily KPIs:

* market rules: occupancy band and ADR position against the competitor mean;
* demand score: additive occupancy, pickup and lead-time scores.

Both multiply the achieved ADR, so an unsold day is priced at 0. Their texts
come from replaceable message tables; the wording is ours, one message per
decision branch.

Every input is keyed on ``(hotel_id, stay_date)`` and every join is on those
keys, so after the first exchange the joins line up without reshuffling. The
calendar joins by date alone.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.dates import as_utc_epoch_seconds, days_from_instant
from innsight.functions.money import MONEY, ratio_or_zero, round_money

PRICE4 = "decimal(18,4)"

# Market-rule multipliers of the ADR per occupancy band (low < 40 <= mid <= 70 < high).
OCC_ADJUST = {"low": "0.90", "mid": "1", "high": "1.10"}
ABOVE_MARKET = {"low": "0.85", "mid": "0.95", "high": "1.05"}
BELOW_MARKET = {"low": "1.05", "mid": "1.05", "high": "1.15"}
BAND_CONFIDENCE = {"low": "Low", "mid": "Medium", "high": "High"}

MARKET_RULE_MESSAGES = {
    "high_below_market": "High demand and priced under the market: raise the rate.",
    "high": "High demand: there is room to raise the rate.",
    "low_above_market": "Low demand and priced over the market: lower the rate.",
    "low": "Low demand: consider lowering the rate.",
    "stable": "Steady demand: hold the rate or adjust slightly.",
}

# Demand-score multiplier and confidence per total score (>= 4 and <= -3 saturate).
SCORE_MULTIPLIER = {4: "1.15", 3: "1.10", 2: "1.07", 1: "1.03", 0: "1", -1: "0.97", -2: "0.93", -3: "0.88"}
SCORE_MESSAGES = {
    "strong": "Strong demand and pickup: raise the rate firmly.",
    "positive": "Positive demand signals: raise the rate moderately.",
    "slight": "Slightly favourable demand: a small increase is possible.",
    "balanced": "Balanced demand: hold the rate.",
    "cautious": "Softer demand: consider a small reduction.",
    "weak": "Weak demand or a short window with low occupancy: reduce the rate.",
}
DEFAULT_AS_OF = "2025-06-15T12:00:00+00:00"


def _dec(v: str) -> F.Column:
    d = Decimal(v)
    scale = max(-d.as_tuple().exponent, 0)
    return F.lit(d).cast(f"decimal({max(len(d.as_tuple().digits), scale + 1)},{scale})")


def _band(occ: F.Column) -> F.Column:
    return F.when(occ < 40, "low").when(occ <= 70, "mid").otherwise("high")


def _by_band(band: F.Column, table: dict, as_decimal: bool = True) -> F.Column:
    value = _dec if as_decimal else F.lit
    return F.when(band == "low", value(table["low"])).when(band == "mid", value(table["mid"])).otherwise(
        value(table["high"])
    )


def price_by_occupancy(adr: F.Column, occ: F.Column) -> tuple[F.Column, F.Column]:
    """Occupancy-adjusted price (exact product) and the band's confidence label."""
    band = _band(occ)
    return (adr * _by_band(band, OCC_ADJUST)).cast(PRICE4), _by_band(band, BAND_CONFIDENCE, as_decimal=False)


def price_by_market(adr: F.Column, occ: F.Column, market_avg: F.Column, messages: dict | None = None) -> tuple[F.Column, F.Column]:
    """Suggested price from the occupancy band and the ADR's side of the market mean, with its explanation."""
    msg = {**MARKET_RULE_MESSAGES, **(messages or {})}
    band = _band(occ)
    above, below = adr > market_avg, adr < market_avg
    factor = F.when(above, _by_band(band, ABOVE_MARKET)).when(below, _by_band(band, BELOW_MARKET)).otherwise(_dec("1"))
    explanation = (
        F.when((occ > 70) & below, F.lit(msg["high_below_market"]))
        .when(occ > 70, F.lit(msg["high"]))
        .when((occ < 40) & above, F.lit(msg["low_above_market"]))
        .when(occ < 40, F.lit(msg["low"]))
        .otherwise(F.lit(msg["stable"]))
    )
    return (adr * factor).cast(PRICE4), explanation


def price_by_score(adr: F.Column, total: F.Column, messages: dict | None = None) -> tuple[F.Column, F.Column, F.Column]:
    """Suggested price (rounded to cents), confidence and explanation for a total demand score."""
    msg = {**SCORE_MESSAGES, **(messages or {})}
    factor = F.when(total >= 4, _dec(SCORE_MULTIPLIER[4]))
    for k in (3, 2, 1, 0, -1, -2):
        factor = factor.when(total == k, _dec(SCORE_MULTIPLIER[k]))
    factor = factor.otherwise(_dec(SCORE_MULTIPLIER[-3]))
    confidence = F.when(total >= 4, "High").when(total >= 1, "Medium").otherwise("Low")
    explanation = (
        F.when(total >= 4, msg["strong"])
        .when(total >= 2, msg["positive"])
        .when(total == 1, msg["slight"])
        .when(total == 0, msg["balanced"])
        .when(total >= -2, msg["cautious"])
        .otherwise(msg["weak"])
    )
    return round_money(adr * factor), confidence, explanation


def price_delta(suggested: F.Column, adr: F.Column) -> tuple[F.Column, F.Column]:
    """Change against the current ADR, absolute and in percent (0 unless the ADR is positive), rounded to cents."""
    delta = suggested - adr
    pct = F.when(adr > 0, ratio_or_zero(delta * 100, adr, num_scale=2, den_scale=2)).otherwise(F.lit(0).cast(MONEY))
    return round_money(delta), pct


def pricing_market_rules(daily: DataFrame, market: DataFrame, messages: dict | None = None) -> DataFrame:
    """Price suggestion from the occupancy band and the ADR's position against the market mean.

    Prices are exact products of the ADR (not rounded). With no market, or an
    ADR equal to the market mean, the suggestion is the ADR itself.
    """
    m = market.select("hotel_id", "stay_date", "market_avg_price", "market_min_price", "market_max_price")
    df = daily.select("stay_date", "hotel_id", "occupancy_pct", "adr").join(m, ["hotel_id", "stay_date"], "left")
    occ, adr = F.col("occupancy_pct"), F.col("adr")
    adjusted, confidence = price_by_occupancy(adr, occ)
    suggested, explanation = price_by_market(adr, occ, F.col("market_avg_price"), messages)
    return df.select(
        "stay_date", "hotel_id", "occupancy_pct",
        adr.alias("current_adr"), adr.alias("base_price"),
        "market_avg_price", "market_min_price", "market_max_price",
        adjusted.alias("occ_adjusted_price"),
        suggested.alias("suggested_price"),
        confidence.alias("confidence_level"),
        explanation.alias("explanation"),
    )


def score_demand(occ: F.Column, pickup: F.Column, days: F.Column) -> dict[str, F.Column]:
    """The four demand scores; the first matching rule of each wins, else 0."""
    occ_score = F.when(occ >= 85, 2).when(occ >= 70, 1).when(occ < 40, -2).when(occ < 55, -1).otherwise(0)
    pickup_score = F.when(pickup >= 3, 2).when(pickup > 0, 1).when(pickup < 0, -1).otherwise(0)
    lead_score = (
        F.when((days <= 3) & (occ >= 70), 2)
        .when((days <= 7) & (occ >= 60), 1)
        .when((days <= 3) & (occ < 40), -2)
        .when((days <= 7) & (occ < 50), -1)
        .otherwise(0)
    )
    return {
        "occ_score": occ_score.cast("int"),
        "market_score": F.lit(0).cast("int"),
        "pickup_score": pickup_score.cast("int"),
        "lead_time_score": lead_score.cast("int"),
    }


def pricing_demand_score(
    daily: DataFrame,
    pickup: DataFrame,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    messages: dict | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Price suggestion from an additive occupancy, pickup and lead-time score.

    ``days_to_arrival`` counts whole days from ``as_of`` (UTC) to the stay
    date's midnight, truncated toward zero. The market inputs are not used by
    this pricer and stay NULL. ``carry`` names further daily columns to pass
    through unchanged, after the price columns.
    """
    carry = list(carry or [])
    as_of_s = as_utc_epoch_seconds(as_of)
    p = pickup.select(
        "hotel_id", "stay_date",
        F.col("pickup_rooms_last_snapshot").alias("_pr"), F.col("pickup_revenue_last_snapshot").alias("_pv"),
    )
    kept = ["stay_date", "hotel_id", "hotel_name", "adr", "occupancy_pct", "revpar", "room_nights_sold", "room_revenue"]
    base = daily.select(*kept, *[F.col(c).alias(f"_carry_{c}") for c in carry]).join(p, ["hotel_id", "stay_date"], "left")
    pickup_rooms = F.coalesce("_pr", F.lit(0)).cast("long")
    days = days_from_instant(as_of_s, "stay_date")
    scores = score_demand(F.col("occupancy_pct"), pickup_rooms, days)
    staged = base.select(
        "*",
        pickup_rooms.alias("pickup_rooms"),
        F.coalesce("_pv", F.lit(0)).cast(MONEY).alias("pickup_revenue"),
        days.alias("days_to_arrival"),
        *[c.alias(n) for n, c in scores.items()],
    )
    total = F.col("occ_score") + F.col("market_score") + F.col("pickup_score") + F.col("lead_time_score")
    staged = staged.withColumn("total_score", total.cast("int"))
    suggested, confidence, explanation = price_by_score(F.col("adr"), F.col("total_score"), messages)
    null_money = F.lit(None).cast(MONEY)
    return staged.select(
        "stay_date", "hotel_id", "hotel_name",
        F.col("adr").alias("current_adr"),
        "occupancy_pct", "revpar", "room_nights_sold", "room_revenue",
        null_money.alias("market_avg_price"), null_money.alias("market_min_price"), null_money.alias("market_max_price"),
        "pickup_rooms", "pickup_revenue", "days_to_arrival",
        "occ_score", "market_score", "pickup_score", "lead_time_score", "total_score",
        suggested.alias("suggested_price"),
        confidence.alias("confidence_level"),
        explanation.alias("explanation"),
        *[F.col(f"_carry_{c}").alias(c) for c in carry],
    )


INVENTORY_FIELDS = ["total_units", "ooo_units", "blocked_units", "closed_units", "maintenance_units",
                    "available_units", "is_open"]


def pricing_dashboard(
    daily: DataFrame, pickup: DataFrame, calendar: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Wide dashboard row per hotel and day: calendar names, capacity, KPIs, price and price change.

    Every price comes from one daily KPI row, which already has the capacity
    and KPI columns; the pricer passes them through, so only the pickup and the
    calendar are joined.
    """
    cal = calendar.select(
        F.col("full_date").alias("stay_date"), "day_name_it", "month_name_it", "week_num", "is_weekend"
    )
    df = pricing_demand_score(daily, pickup, as_of, carry=INVENTORY_FIELDS).join(cal, "stay_date", "left")
    delta, delta_pct = price_delta(F.col("suggested_price"), F.col("current_adr"))
    return df.select(
        "stay_date", "hotel_id", "hotel_name", "day_name_it", "month_name_it", "week_num", "is_weekend",
        *INVENTORY_FIELDS, "room_nights_sold", "room_revenue", F.col("current_adr").alias("adr"), "occupancy_pct",
        "revpar", "pickup_rooms", "pickup_revenue", "days_to_arrival", "current_adr", "suggested_price",
        delta.alias("price_delta"),
        delta_pct.alias("price_delta_pct"),
        "confidence_level", "total_score", "explanation",
    )


def pricing_engine_comparison(market_rules: DataFrame, demand_score: DataFrame) -> DataFrame:
    """Both pricers' suggestions side by side, their difference and whether they agree in direction."""
    a = market_rules.select("hotel_id", "stay_date", "current_adr", F.col("suggested_price").alias("market_rule_price"))
    b = demand_score.select("hotel_id", "stay_date", F.col("suggested_price").alias("demand_score_price"))
    df = a.join(b, ["hotel_id", "stay_date"])
    adr = F.col("current_adr")
    sa, sb = F.signum(F.col("market_rule_price") - adr), F.signum(F.col("demand_score_price") - adr)
    return df.select(
        "hotel_id", "stay_date", "current_adr", "market_rule_price", "demand_score_price",
        round_money(F.col("demand_score_price") - F.col("market_rule_price")).alias("difference"),
        F.coalesce((sa == sb).cast("int"), F.lit(0)).alias("same_direction"),
    )
