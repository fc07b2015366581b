"""Demand behind the sales: what a full hotel turned away, how bookings answer to price, and unusual days."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import month_start, utc_day

_ROOT = math.sqrt(2)


def _hazard(z: np.ndarray) -> np.ndarray:
    """Density of the standard normal distribution over its upper tail; its asymptote where the tail is too thin to compute."""
    tail = np.array([math.erfc(x / _ROOT) / 2 for x in z])
    density = np.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return np.where(z > 25, z + 1 / np.maximum(z, 1), density / np.maximum(tail, 1e-300))


def censored_normal(shown: np.ndarray, at_least: np.ndarray) -> tuple[float, float]:
    """Mean and deviation most likely to give the values ``shown``, and others of which only lower bounds are known.

    In terms of 1/deviation and mean/deviation the likelihood has a single peak,
    which Newton's method climbs. ``shown`` needs two different values.
    """
    middle, spread = float(shown.mean()), float(shown.std())
    shown, at_least = (shown - middle) / spread, (at_least - middle) / spread

    def likelihood(inverse: float, position: float) -> float:
        if inverse <= 0:
            return -math.inf
        z = inverse * at_least - position
        tails = np.array([math.erfc(x / _ROOT) / 2 for x in z])
        logs = np.where(z > 25, -z * z / 2 - np.log(np.maximum(z, 1) * math.sqrt(2 * math.pi)), np.log(np.maximum(tails, 1e-300)))
        return len(shown) * math.log(inverse) - ((inverse * shown - position) ** 2).sum() / 2 + logs.sum()

    inverse, position = 1.0, 0.0
    value = likelihood(inverse, position)
    for _ in range(200):
        residual, z = inverse * shown - position, inverse * at_least - position
        hazard = _hazard(z)
        bend = hazard * (hazard - z)
        slope = np.array([len(shown) / inverse - (residual * shown).sum() - (hazard * at_least).sum(), residual.sum() + hazard.sum()])
        curve = np.array([
            [len(shown) / inverse**2 + (shown**2).sum() + (bend * at_least**2).sum(), -shown.sum() - (bend * at_least).sum()],
            [-shown.sum() - (bend * at_least).sum(), len(shown) + bend.sum()],
        ])
        step = np.linalg.solve(curve, slope)
        size = 1.0
        while size > 1e-9 and (following := likelihood(inverse + size * step[0], position + size * step[1])) < value:
            size /= 2
        if size <= 1e-9:
            break
        inverse, position = inverse + size * step[0], position + size * step[1]
        if abs(size * step).max() < 1e-10:
            break
        value = following
    return middle + spread * position / inverse, spread / inverse


def _estimate(days: pd.DataFrame) -> pd.DataFrame:
    """Demand of one hotel's month, a few dozen days at most."""
    sold, full = days["room_nights_sold"].to_numpy(float), days["is_sold_out"].to_numpy() == 1
    demand = sold.copy()
    if full.any() and len(np.unique(sold[~full])) > 1:
        mean, deviation = censored_normal(sold[~full], sold[full])
        demand[full] = np.maximum(mean + deviation * _hazard((sold[full] - mean) / deviation), sold[full])
    return days.assign(demand=demand)[["hotel_id", "stay_date", "available_units", "room_nights_sold", "is_sold_out", "demand"]]


def unconstrained_demand(daily: DataFrame) -> DataFrame:
    """How many rooms each hotel could have sold on its sold-out days.

    A day with rooms left shows its demand; a sold-out day only shows that demand
    was at least what was sold. Demand of a hotel's month is taken as normally
    distributed, with the mean and deviation that make both kinds of days most
    likely. Where the open days do not show two different values, demand is what
    was sold.
    """
    days = daily.where("available_units > 0").select(
        "hotel_id", "stay_date", "available_units", F.col("room_nights_sold").cast("long").alias("room_nights_sold"),
        (F.col("room_nights_sold") >= F.col("available_units")).cast("int").alias("is_sold_out"),
        month_start("stay_date").alias("month"),
    )
    schema = "hotel_id long, stay_date date, available_units int, room_nights_sold long, is_sold_out int, demand double"
    return days.groupBy("hotel_id", "month").applyInPandas(_estimate, schema)


def price_response(published: DataFrame, nights: DataFrame) -> DataFrame:
    """How bookings of each hotel change with its own published price.

    For every day on which a stay date had a price, the rooms booked that day are
    explained by the logarithms of the price and of the days left, beside a level of
    its own for each stay date. What remains of each variable after its stay
    date's mean needs only sums of products, so a hotel's fit is one aggregate
    and the solution of two equations. The effect is NULL where prices hardly
    change or change only with the days left.
    """
    stay = ["hotel_id", "stay_date"]
    in_order = Window.partitionBy(*stay).orderBy("day")
    last = published.groupBy(*stay, utc_day("published_at").alias("day")).agg(F.max_by("price_amount", "published_at").alias("price"))
    until = F.least(F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), "stay_date"), "stay_date")
    priced = (
        last.withColumn("until", until)
        .where("price > 0 AND day <= until")
        .withColumn("price", F.ln(F.col("price").cast("double")))
        .select(*stay, "price", F.explode(F.sequence("day", "until")).alias("day"))
    )
    booked = nights.where("is_cancelled = 0 AND booking_date IS NOT NULL").groupBy(*stay, F.col("booking_date").alias("day"))
    days = priced.join(booked.agg(F.sum("rooms_booked").alias("rooms")), [*stay, "day"], "left")
    # Distances to the first price, so that one that never changes gives exactly 0.
    of_stay = Window.partitionBy(*stay)
    days = days.select(
        *stay,
        F.coalesce("rooms", F.lit(0)).cast("double").alias("y"),
        (F.col("price") - F.min("price").over(of_stay)).alias("x"),
        F.ln(1 + F.datediff("stay_date", "day")).alias("z"),
    )
    pairs = ["xx", "xz", "zz", "xy", "zy"]
    sums = days.groupBy(*stay).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(c) for c in "xyz"],
        *[F.sum(F.col(a) * F.col(b)).alias(a + b) for a, b in pairs],
    )
    within = [F.sum(F.col(a + b) - F.col(a) * F.col(b) / F.col("n")).alias(a + b) for a, b in pairs]
    fit = sums.groupBy("hotel_id").agg(F.sum("n").alias("days_observed"), F.sum("y").alias("rooms"), *within)
    determinant = F.col("xx") * F.col("zz") - F.col("xz") * F.col("xz")
    determined = (F.col("xx") > 1e-12) & (determinant > 1e-9 * F.col("xx") * F.col("zz"))
    effect = F.when(determined, (F.col("xy") * F.col("zz") - F.col("zy") * F.col("xz")) / determinant)
    mean_rooms = F.col("rooms") / F.col("days_observed")
    return fit.select(
        "hotel_id", "days_observed", mean_rooms.alias("mean_rooms"), effect.alias("price_effect"),
        F.when(mean_rooms != 0, effect / F.nullif(mean_rooms, F.lit(0.0))).alias("elasticity"),
    )


def unusual_pickup_days(segments: DataFrame, weeks: int = 12, deviations: float = 5) -> DataFrame:
    """Days on which a hotel took far more or fewer bookings than on the same weekday of the ``weeks`` before.

    Far means over ``deviations`` times the median distance from the median, which a
    single odd day cannot move. Only earlier days count, so a row never changes
    later. ``segments`` are the books (``pace.otb_segments``).
    """
    booked = segments.groupBy("hotel_id", F.col("booking_date").alias("day")).agg(F.sum("add_rooms").alias("rooms"))
    calendar = segments.groupBy("hotel_id").agg(F.min("booking_date").alias("first"), F.max("segment_end").alias("last"))
    days = calendar.select("hotel_id", "first", F.explode(F.sequence("first", "last")).alias("day"))
    days = days.join(booked, ["hotel_id", "day"], "left").withColumn("rooms", F.coalesce("rooms", F.lit(0)).cast("long"))
    same_weekday = Window.partitionBy("hotel_id", F.weekday("day")).orderBy("day").rowsBetween(-weeks, -1)

    def median(values: F.Column) -> F.Column:
        ordered = F.array_sort(values)
        return ((F.get(ordered, F.lit((weeks - 1) // 2)) + F.get(ordered, F.lit(weeks // 2))) / 2).cast("decimal(18,2)")

    usual = days.withColumn("before", F.collect_list("rooms").over(same_weekday)).where(F.size("before") == weeks)
    usual = usual.withColumn("median_rooms", median(F.col("before")))
    usual = usual.withColumn("deviation", median(F.transform("before", lambda x: F.abs(x - F.col("median_rooms")))))
    far = F.abs(F.col("rooms") - F.col("median_rooms")) > F.greatest("deviation", F.lit(1)) * deviations
    return usual.select("hotel_id", "day", F.col("rooms").alias("pickup_rooms"), "median_rooms", "deviation", far.cast("int").alias("is_unusual"))
