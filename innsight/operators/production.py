"""Production and booking-behaviour reports over reservations and room nights.

Grouping keys always include the hotel, so a very large hotel spreads over its
channels, months or days; map-side partial aggregation absorbs hot keys before
the shuffle. A reservation has one row per night, so reservations are counted by
a night that each has once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import month_start, parse_date
from innsight.functions.money import MONEY, mean, ratio_or_zero, round_money


def _live() -> F.Column:
    return F.col("is_cancelled") == 0


def _mix_production(nights: DataFrame, key: str) -> DataFrame:
    live = nights.where(_live()).withColumn("month", month_start("stay_date"))
    first_night = F.col("stay_date") == F.greatest("checkin_date", "month")  # one in each month of a stay
    agg = live.groupBy("hotel_id", "month", key).agg(
        F.sum("rooms_booked").cast("long").alias("room_nights"),
        F.sum("night_revenue_total").cast(MONEY).alias("room_revenue"),
        F.count_if(first_night).alias("reservations"),
    )
    w = Window.partitionBy("hotel_id", "month")
    with_total = agg.withColumn("_month_revenue", F.sum("room_revenue").over(w))
    return with_total.select(
        "hotel_id", "month", key, "room_nights", "room_revenue", "reservations",
        ratio_or_zero("room_revenue", "room_nights").alias("adr"),
        ratio_or_zero(F.col("room_revenue") * 100, "_month_revenue", num_scale=2, den_scale=2).alias(
            "revenue_share_pct"
        ),
    )


def channel_production_monthly(nights: DataFrame) -> DataFrame:
    """Room nights, revenue, ADR and revenue share per hotel, stay month and channel."""
    return _mix_production(nights, "channel_raw")


def segment_production_monthly(nights: DataFrame) -> DataFrame:
    """Room nights, revenue, ADR and revenue share per hotel, stay month and segment."""
    return _mix_production(nights, "segment_raw")


def rate_plan_production(nights: DataFrame) -> DataFrame:
    """Reservations, room nights, revenue and ADR per hotel and rate plan."""
    agg = nights.where(_live()).groupBy("hotel_id", "rate_plan").agg(
        F.sum("is_arrival_night").alias("reservations"),
        F.sum("rooms_booked").cast("long").alias("room_nights"),
        F.sum("night_revenue_total").cast(MONEY).alias("room_revenue"),
    )
    return agg.select("*", ratio_or_zero("room_revenue", "room_nights").alias("adr"))


def room_type_production(room_lines: DataFrame) -> DataFrame:
    """Rooms sold, room nights and revenue per hotel and room type from live ``ROOM`` export lines."""
    agg = room_lines.groupBy("hotel_id", "room_type_code").agg(
        F.count(F.lit(1)).alias("rooms_sold"),
        F.sum(F.coalesce("stay_nights", F.lit(0))).cast("long").alias("room_nights"),
        F.sum(F.coalesce("price_amount", F.lit(0))).alias("_rev"),
    )
    return agg.select(
        "hotel_id", "room_type_code", "rooms_sold", "room_nights",
        round_money("_rev").alias("room_revenue"),
        ratio_or_zero(round_money("_rev"), "room_nights").alias("avg_night_rate"),
    )


def guest_country_mix(fact: DataFrame) -> DataFrame:
    """Reservations, guests and revenue per hotel and guest country, with each country's share."""
    agg = fact.where(_live()).groupBy("hotel_id", "guest_country").agg(
        F.count(F.lit(1)).alias("reservations"),
        F.sum("guest_count").cast("long").alias("guests"),
        F.sum("room_revenue").cast(MONEY).alias("room_revenue"),
    )
    total = F.sum("reservations").over(Window.partitionBy("hotel_id"))
    return agg.select(
        "hotel_id", "guest_country", "reservations", "guests", "room_revenue",
        ratio_or_zero(F.col("reservations") * 100, total, num_scale=0).alias("share_pct"),
    )


def length_of_stay_distribution(fact: DataFrame) -> DataFrame:
    """Reservations, rooms and revenue per hotel and length of stay (zero and negative included)."""
    dated = fact.where(_live() & F.col("checkin_date").isNotNull() & F.col("checkout_date").isNotNull())
    return dated.groupBy("hotel_id", F.datediff("checkout_date", "checkin_date").cast("int").alias("los")).agg(
        F.count(F.lit(1)).alias("reservations"),
        F.sum("rooms_booked").cast("long").alias("rooms"),
        F.sum("room_revenue").cast(MONEY).alias("room_revenue"),
    )


def cancellation_rate_by_channel(fact: DataFrame) -> DataFrame:
    """Cancellation rate and lost room revenue per hotel and channel."""
    cancelled = F.col("is_cancelled") == 1
    agg = fact.groupBy("hotel_id", "channel_raw").agg(
        F.count(F.lit(1)).alias("reservations"),
        F.sum(F.when(cancelled, 1).otherwise(0)).cast("long").alias("cancelled"),
        F.coalesce(F.sum(F.when(cancelled, F.col("room_revenue"))), F.lit(0)).cast(MONEY).alias("lost_room_revenue"),
    )
    return agg.select(
        "hotel_id", "channel_raw", "reservations", "cancelled",
        ratio_or_zero(F.col("cancelled") * 100, "reservations", num_scale=0).alias("cancellation_rate_pct"),
        "lost_room_revenue",
    )


def lead_time_by_channel(fact: DataFrame) -> DataFrame:
    """Mean, shortest and longest lead time per hotel and channel over live reservations."""
    live = fact.where(_live() & F.col("lead_time").isNotNull())
    return live.groupBy("hotel_id", "channel_raw").agg(
        F.count(F.lit(1)).alias("reservations"),
        mean("lead_time", num_scale=0).alias("avg_lead_time"),
        F.min("lead_time").alias("min_lead_time"),
        F.max("lead_time").alias("max_lead_time"),
    )


def arrivals_departures_daily(fact: DataFrame) -> DataFrame:
    """Arrivals and departures per hotel and day, in reservations and rooms.

    Each stay emits two events (arrival, departure) with a fixed two-element
    generator, then one aggregate per (hotel, day).
    """
    stays = fact.where(
        _live() & F.col("checkin_date").isNotNull() & F.col("checkout_date").isNotNull()
        & (F.col("checkout_date") > F.col("checkin_date"))
    )
    events = stays.select(
        "hotel_id",
        "rooms_booked",
        F.explode(
            F.array(
                F.struct(F.col("checkin_date").alias("day"), F.lit(1).alias("arr")),
                F.struct(F.col("checkout_date").alias("day"), F.lit(0).alias("arr")),
            )
        ).alias("e"),
    )
    arr = F.col("e.arr") == 1
    return events.groupBy("hotel_id", F.col("e.day").alias("day")).agg(
        F.sum(F.when(arr, 1).otherwise(0)).cast("long").alias("arrivals"),
        F.sum(F.when(~arr, 1).otherwise(0)).cast("long").alias("departures"),
        F.sum(F.when(arr, F.col("rooms_booked")).otherwise(0)).cast("long").alias("arriving_rooms"),
        F.sum(F.when(~arr, F.col("rooms_booked")).otherwise(0)).cast("long").alias("departing_rooms"),
    )


def guests_in_house_daily(nights: DataFrame) -> DataFrame:
    """Reservations, occupied rooms and guests in house per hotel and night."""
    return nights.where(_live()).groupBy("hotel_id", "stay_date").agg(
        F.count(F.lit(1)).alias("reservations_in_house"),
        F.sum("rooms_booked").cast("long").alias("rooms_occupied"),
        F.sum("guest_count").cast("long").alias("guests"),
        F.sum("adults").cast("long").alias("adults"),
        F.sum("children").cast("long").alias("children"),
    )


def no_show_report(fact: DataFrame) -> DataFrame:
    """No-shows per hotel and arrival month with the room nights and revenue they represent."""
    ns = fact.where(F.col("reservation_status") == "No-show")
    return ns.groupBy("hotel_id", month_start("checkin_date").alias("month")).agg(
        F.count(F.lit(1)).alias("no_shows"),
        F.sum(F.col("rooms_booked").cast("long") * F.col("stay_nights")).cast("long").alias("room_nights_lost"),
        F.sum("room_revenue").cast(MONEY).alias("room_revenue_lost"),
        F.sum("paid_amount").cast(MONEY).alias("paid_amount"),
    )


def outstanding_balances(fact: DataFrame, as_of_date: dt.date | str) -> DataFrame:
    """Upcoming confirmed or optional reservations that still owe money."""
    a = F.lit(parse_date(as_of_date))
    due = fact.where(
        F.col("reservation_status").isin("Confirmed", "Option")
        & (F.col("checkin_date") >= a)
        & (F.col("total_amount") > F.col("paid_amount"))
    )
    return due.select(
        "hotel_id", "source_system", "reservation_id", "reservation_status", "checkin_date", "total_amount",
        "paid_amount",
        (F.col("total_amount") - F.col("paid_amount")).cast(MONEY).alias("balance_due"),
        F.datediff("checkin_date", a).cast("int").alias("days_to_arrival"),
    )


def bookings_by_day_and_channel(fact: DataFrame) -> DataFrame:
    """Daily booking production per hotel and channel, with how many were later cancelled."""
    return fact.where(F.col("booking_date").isNotNull()).groupBy("hotel_id", "booking_date", "channel_raw").agg(
        F.count(F.lit(1)).alias("new_reservations"),
        F.sum("rooms_booked").cast("long").alias("new_rooms"),
        F.sum("room_revenue").cast(MONEY).alias("new_room_revenue"),
        F.sum(F.when(F.col("is_cancelled") == 1, 1).otherwise(0)).cast("long").alias("cancelled_since"),
    )


def top_channels_by_revenue(fact: DataFrame, top_n: int = 3) -> DataFrame:
    """The ``top_n`` channels by live room revenue per hotel; ties by channel, NULL last."""
    agg = fact.where(_live()).groupBy("hotel_id", "channel_raw").agg(
        F.sum("room_revenue").cast(MONEY).alias("room_revenue"), F.count(F.lit(1)).alias("reservations")
    )
    w = Window.partitionBy("hotel_id").orderBy(F.desc("room_revenue"), F.asc_nulls_last("channel_raw"))
    ranked = agg.withColumn("channel_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("channel_rank") <= top_n).select(
        "hotel_id", "channel_rank", "channel_raw", "room_revenue", "reservations"
    )


def approx_lead_time_percentiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile lead time per hotel and channel.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot channel
    costs no more memory than a small one; rank error is at most 1/accuracy of
    the group.
    """
    live = fact.where(_live() & F.col("lead_time").isNotNull())
    agg = live.groupBy("hotel_id", "channel_raw").agg(
        F.count(F.lit(1)).alias("reservations"),
        F.percentile_approx("lead_time", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "hotel_id", "channel_raw", "reservations",
        F.col("q")[0].cast("int").alias("p50_lead_time"), F.col("q")[1].cast("int").alias("p90_lead_time"),
    )


def approx_distinct_guests(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct guest names per hotel and arrival month (HyperLogLog++).

    A relative standard deviation of 1% keeps a 5% error bound at five standard
    deviations, for about 12 KB of sketch per group.
    """
    return fact.groupBy("hotel_id", month_start("checkin_date").alias("month")).agg(
        F.count(F.lit(1)).alias("reservations"),
        F.approx_count_distinct("guest_name", rsd).alias("distinct_guests"),
    )


def double_booked_guests(fact: DataFrame) -> DataFrame:
    """Groups of live reservations in which one guest holds the same nights of a hotel more than once.

    Reservations that share a night are linked, directly or through others.
    Those with the same check-in always are, so they are added up first; the
    search for overlaps then sees at most one row per guest and day, however
    many bookings a placeholder name has.
    """
    guest = F.lower(F.trim("guest_name"))
    stays = fact.where(
        F.col("reservation_status").isin("Confirmed", "Option") & (F.col("checkout_date") > F.col("checkin_date")) & (guest != "")
    )
    per_day = stays.groupBy("hotel_id", guest.alias("guest_name"), "checkin_date").agg(
        F.max("checkout_date").alias("checkout_date"),
        F.sum("rooms_booked").alias("rooms_booked"),
        F.sum("room_revenue").alias("room_revenue"),
        F.collect_list("reservation_id").alias("ids"),
    )
    days = Window.partitionBy("hotel_id", "guest_name").orderBy("checkin_date")
    before = F.max("checkout_date").over(days.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("checkin_date") >= before, F.lit(True))
    groups = per_day.withColumn("starts", starts).withColumn("stay", F.count_if("starts").over(days))
    return groups.groupBy("hotel_id", "guest_name", "stay").agg(
        F.min("checkin_date").alias("first_checkin"),
        F.max("checkout_date").alias("last_checkout"),
        F.sum(F.size("ids")).alias("reservations"),
        F.sum("rooms_booked").cast("long").alias("rooms_booked"),
        F.sum("room_revenue").cast(MONEY).alias("room_revenue"),
        F.array_join(F.array_sort(F.flatten(F.collect_list("ids"))), ",").alias("reservation_ids"),
    ).where("reservations > 1").drop("stay")
