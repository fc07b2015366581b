"""Booking pace: on-the-books (OTB) snapshots, pickup and booking curves.

A live night (not cancelled, booked on or before the night) counts on every
snapshot day from its booking date through its stay date. Instead of
replaying each night onto every snapshot day, the nights are first totalled
per ``(hotel, source, stay date, booking date)``. A running sum over booking
date then gives the books after each booking day, and each such *segment*
holds unchanged until the day before the next booking day. Expanding the
segments produces exactly the output rows, never more.

Everything downstream reads the segments:

* ``fact_otb_snapshots`` and ``pickup_daily`` expand them (pickup is non-zero
  only on a segment's first day, so no lag window or self-join is needed);
* ``pickup_summary``, booking curves and as-of views evaluate them at a few
  chosen days without expanding at all.

Plan shape: one shuffle of the live nights by ``(hotel, source, stay date)``,
then a sort for the running-sum window on the same partitioning. A window
partition is one hotel's stay date, bounded by what can be sold that night.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import date_key, parse_date, utc_day
from innsight.functions.money import MONEY, per_unit, ratio_or_zero, round_money
from innsight.operators.facts import canonical_status, nights_of_versions

SEGMENT_KEYS = ["hotel_id", "source_system", "stay_date"]
DEFAULT_CURVE_DAYS = [0, 1, 3, 7, 14, 30, 60, 90]
DEFAULT_PACE_DAYS = [0, 7, 14, 30, 60, 90]
LAST_YEAR_SHIFT_DAYS = 364  # same weekday one year earlier


def live_nights(nights: DataFrame) -> DataFrame:
    """Nights that count on the books: not cancelled and booked on or before the night."""
    return nights.where(
        (F.col("is_cancelled") == 0)
        & F.col("booking_date").isNotNull()
        & (F.col("stay_date") >= F.col("booking_date"))
    )


def night_totals(nights: DataFrame) -> DataFrame:
    """Non-cancelled rooms and night revenue per (hotel, source, stay date, booking date).

    The one regrouping of the nights that both the on-the-books segments and
    the daily KPIs read: built once and shared, Spark runs the nights and their
    exchange once for both. Nights without a booking date, or booked after the
    night, keep their own groups (the daily KPIs count them, the books do not).
    Partitioned by ``(hotel, source, stay date)``, which the segments' window
    reuses.
    """
    sold = nights.where(F.col("is_cancelled") == 0).select(
        *SEGMENT_KEYS, "booking_date", "rooms_booked", "night_revenue_total"
    ).repartition(*SEGMENT_KEYS)
    return sold.groupBy(*SEGMENT_KEYS, "booking_date").agg(
        F.sum("rooms_booked").cast("long").alias("add_rooms"),
        F.sum("night_revenue_total").cast(MONEY).alias("add_revenue"),
    )


def otb_segments(nights: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Books per (hotel, source, stay date) after each booking day.

    Columns: the segment keys, ``booking_date`` (first day of the segment),
    ``segment_end`` (last day it holds), ``add_rooms`` / ``add_revenue`` booked
    that day, and the running ``rooms_otb`` / ``revenue_otb``. Every night
    counts once, whatever other hotels or sources reuse its reservation id.
    Pass ``totals`` (from ``night_totals``) to share that aggregate.
    """
    totals = night_totals(nights) if totals is None else totals
    per_day = totals.where(
        F.col("booking_date").isNotNull() & (F.col("stay_date") >= F.col("booking_date"))
    )
    w = Window.partitionBy(*SEGMENT_KEYS).orderBy("booking_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        *SEGMENT_KEYS,
        "booking_date",
        F.coalesce(F.date_sub(F.lead("booking_date").over(w), 1), F.col("stay_date")).alias("segment_end"),
        "add_rooms",
        "add_revenue",
        F.sum("add_rooms").over(running).cast("long").alias("rooms_otb"),
        F.sum("add_revenue").over(running).cast(MONEY).alias("revenue_otb"),
    )


def _expand(segments: DataFrame, *per_segment: F.Column) -> DataFrame:
    """One row per snapshot day of each segment.

    Values that are constant within a segment are computed once per segment,
    before the explode, so the per-row work is only the snapshot day itself.
    """
    seg = segments.select("*", *per_segment)
    return seg.select("*", F.explode(F.sequence("booking_date", "segment_end")).alias("snapshot_date"))


def fact_otb_snapshots(segments: DataFrame) -> DataFrame:
    """Rooms, revenue and ADR on the books for each stay date on every snapshot day."""
    rows = _expand(
        segments,
        date_key("stay_date").alias("_stay_key"),
        per_unit("revenue_otb", "rooms_otb").alias("_adr"),
    )
    return rows.select(
        "snapshot_date",
        date_key("snapshot_date").alias("snapshot_date_key"),
        "stay_date",
        F.col("_stay_key").alias("stay_date_key"),
        "hotel_id",
        "source_system",
        "rooms_otb",
        "revenue_otb",
        F.col("_adr").alias("adr_otb"),
    )


def pickup_daily(segments: DataFrame) -> DataFrame:
    """Day-over-day change of the books for every stay date and snapshot day.

    Yesterday is the same hotel, source and stay date one day earlier, 0 before
    the first booking. Within a segment nothing changes, so yesterday equals
    today except on the segment's first day.
    """
    rows = _expand(
        segments,
        date_key("stay_date").alias("_stay_key"),
        (F.col("rooms_otb") - F.col("add_rooms")).alias("_rooms_before"),
        (F.col("revenue_otb") - F.col("add_revenue")).cast(MONEY).alias("_revenue_before"),
    )
    first_day = F.col("snapshot_date") == F.col("booking_date")

    def changed(on_first_day: str, later: F.Column) -> F.Column:
        return F.when(first_day, F.col(on_first_day)).otherwise(later)

    return rows.select(
        "snapshot_date",
        date_key("snapshot_date").alias("snapshot_date_key"),
        "stay_date",
        F.col("_stay_key").alias("stay_date_key"),
        "hotel_id",
        "source_system",
        F.col("rooms_otb").alias("rooms_otb_today"),
        changed("_rooms_before", F.col("rooms_otb")).alias("rooms_otb_yesterday"),
        changed("add_rooms", F.lit(0).cast("long")).alias("pickup_rooms"),
        F.col("revenue_otb").alias("revenue_otb_today"),
        changed("_revenue_before", F.col("revenue_otb")).alias("revenue_otb_yesterday"),
        changed("add_revenue", F.lit(0).cast(MONEY)).alias("pickup_revenue"),
    )


def pickup_summary(segments: DataFrame) -> DataFrame:
    """Pickup summed over every snapshot and source, per hotel and stay date.

    The sum of daily pickups telescopes to the final books, so this equals the
    books on the stay date itself, totalled over sources (not recent pace).
    """
    return segments.groupBy("hotel_id", "stay_date").agg(
        F.sum("add_rooms").cast("long").alias("pickup_rooms_last_snapshot"),
        round_money(F.sum("add_revenue")).alias("pickup_revenue_last_snapshot"),
    )


def _holds_on(day: F.Column) -> F.Column:
    return (F.col("booking_date") <= day) & (day <= F.col("segment_end"))


def books_at_days_out(segments: DataFrame, days_out: list[int]) -> DataFrame:
    """Books per (hotel, stay date) as seen ``d`` days before arrival, for each ``d``.

    Sources are added up; a source contributes the segment holding on that day,
    or 0 before its first booking. One conditional sum per ``d`` in a single
    aggregate, then an unpivot, so nothing is replicated before the shuffle.
    """
    aggs = []
    for d in days_out:
        holds = _holds_on(F.date_sub("stay_date", d))
        aggs += [
            F.sum(F.when(holds, F.col("rooms_otb")).otherwise(0)).cast("long").alias(f"r{d}"),
            F.sum(F.when(holds, F.col("revenue_otb")).otherwise(F.lit(0).cast(MONEY))).cast(MONEY).alias(f"v{d}"),
        ]
    wide = segments.groupBy("hotel_id", "stay_date").agg(*aggs)
    long = F.explode(
        F.array(
            *[
                F.struct(F.lit(d).cast("int").alias("days_out"), F.col(f"r{d}").alias("rooms_otb"),
                         F.col(f"v{d}").alias("revenue_otb"))
                for d in days_out
            ]
        )
    )
    return wide.select("hotel_id", "stay_date", long.alias("p")).select(
        "hotel_id", "stay_date", "p.days_out", "p.rooms_otb", round_money("p.revenue_otb").alias("revenue_otb")
    )


def booking_curve_days_out(segments: DataFrame, days_out: list[int] | None = None) -> DataFrame:
    """Booking curve: books for each hotel and stay date at fixed days before arrival."""
    return books_at_days_out(segments, days_out or DEFAULT_CURVE_DAYS)


def books_as_of(segments: DataFrame, as_of_date: dt.date | str) -> DataFrame:
    """Books per (hotel, stay date >= as_of) as seen on ``as_of``, with a presence flag.

    ``has_books`` is false when no source had booked the stay date by then.
    """
    a = F.lit(parse_date(as_of_date))
    future = segments.where(F.col("stay_date") >= a)
    return future.groupBy("hotel_id", "stay_date").agg(
        F.sum(F.when(_holds_on(a), F.col("rooms_otb")).otherwise(0)).cast("long").alias("rooms_otb"),
        F.sum(F.when(_holds_on(a), F.col("revenue_otb")).otherwise(F.lit(0).cast(MONEY))).cast(MONEY).alias(
            "revenue_otb"
        ),
        F.max(F.col("booking_date") <= a).alias("has_books"),
    )


def pickup_last_days(segments: DataFrame, as_of_date: dt.date | str, window_days: int = 7) -> DataFrame:
    """Recent pace: pickup in the ``window_days`` up to ``as_of`` beside the books on ``as_of``.

    Pickup happens only on the first day of a segment, so the window sums the
    segments that start inside it. Stay dates before ``as_of`` or not yet
    booked by then are left out.
    """
    a = parse_date(as_of_date)
    start = a - dt.timedelta(days=window_days)
    lit_a, lit_start = F.lit(a), F.lit(start)
    future = segments.where(F.col("stay_date") >= lit_a)
    in_window = (F.col("booking_date") > lit_start) & (F.col("booking_date") <= lit_a)
    agg = future.groupBy("hotel_id", "stay_date").agg(
        F.sum(F.when(in_window, F.col("add_rooms")).otherwise(0)).cast("long").alias("pickup_rooms_7d"),
        F.sum(F.when(in_window, F.col("add_revenue")).otherwise(F.lit(0).cast(MONEY))).alias("_pv"),
        F.sum(F.when(_holds_on(lit_a), F.col("rooms_otb")).otherwise(0)).cast("long").alias("rooms_otb_as_of"),
        F.sum(F.when(_holds_on(lit_a), F.col("revenue_otb")).otherwise(F.lit(0).cast(MONEY))).alias("_ov"),
        F.max(F.col("booking_date") <= lit_a).alias("_has"),
    )
    return agg.where("_has").select(
        "hotel_id",
        "stay_date",
        "pickup_rooms_7d",
        round_money("_pv").alias("pickup_revenue_7d"),
        "rooms_otb_as_of",
        round_money("_ov").alias("revenue_otb_as_of"),
    )


def pickup_by_channel(nights: DataFrame, as_of_date: dt.date | str, window_days: int = 7) -> DataFrame:
    """Recent pace by sales channel: what each channel added in the ``window_days`` up to ``as_of_date``.

    One row per hotel, future stay date and channel (exactly as written) with a
    live night booked by then; a NULL channel is one of its own.
    """
    as_of = parse_date(as_of_date)
    booked = nights.where(
        (F.col("is_cancelled") == 0) & (F.col("stay_date") >= F.greatest("booking_date", F.lit(as_of))) & (F.col("booking_date") <= F.lit(as_of))
    )
    recent = F.col("booking_date") > F.lit(as_of - dt.timedelta(days=window_days))
    return booked.groupBy("hotel_id", "stay_date", "channel_raw").agg(
        F.sum(F.when(recent, F.col("rooms_booked")).otherwise(0)).cast("long").alias("pickup_rooms_7d"),
        F.sum(F.when(recent, F.col("night_revenue_total")).otherwise(0)).cast(MONEY).alias("pickup_revenue_7d"),
        F.sum("rooms_booked").cast("long").alias("rooms_otb_as_of"),
        F.sum("night_revenue_total").cast(MONEY).alias("revenue_otb_as_of"),
    )


def cancellation_pace(versions: DataFrame) -> DataFrame:
    """Cancelled nights, rooms and revenue per hotel and stay date by days before arrival.

    ``versions`` has every version of each reservation: the staging columns and
    ``version_ts``. What a cancellation loses are the nights of the version
    before it; a reservation first seen cancelled was never on the books.
    """
    order = Window.partitionBy("hotel_id", "source_system", "reservation_id").orderBy("version_ts")
    cancelled = canonical_status("reservation_status") == "Cancelled"
    lost = (
        versions.withColumn("cancelled", cancelled)
        .withColumn("next", F.lead(F.struct("cancelled", "version_ts")).over(order))
        .where(~F.col("cancelled") & F.col("next.cancelled"))
        .withColumn("version_ts", F.col("next.version_ts"))
    )
    days_out = F.datediff("stay_date", utc_day("version_ts"))
    return nights_of_versions(lost).groupBy("hotel_id", "stay_date", days_out.alias("days_out")).agg(
        F.count("*").alias("cancellations"),
        F.sum("rooms_booked").cast("long").alias("cancelled_rooms"),
        F.sum("night_revenue_total").cast(MONEY).alias("cancelled_revenue"),
    )


def forward_otb_occupancy(
    segments: DataFrame, inventory: DataFrame, as_of_date: dt.date | str, horizon_days: int = 90
) -> DataFrame:
    """Occupancy on the books over the next ``horizon_days`` against available capacity."""
    a = parse_date(as_of_date)
    end = a + dt.timedelta(days=horizon_days - 1)
    inv = inventory.where(F.col("inventory_date").between(F.lit(a), F.lit(end))).select(
        "hotel_id", F.col("inventory_date").alias("stay_date"), "available_units"
    )
    books = books_as_of(segments.where(F.col("stay_date") <= F.lit(end)), a).drop("has_books")
    joined = inv.join(books, ["hotel_id", "stay_date"], "left")
    rooms = F.coalesce("rooms_otb", F.lit(0)).cast("long")
    return joined.select(
        "hotel_id",
        "stay_date",
        "available_units",
        rooms.alias("rooms_otb"),
        round_money(F.coalesce("revenue_otb", F.lit(0))).alias("revenue_otb"),
        ratio_or_zero(rooms * 100, "available_units", num_scale=0).alias("otb_occupancy_pct"),
    )


def forecast_occupancy(
    segments: DataFrame, inventory: DataFrame, as_of_date: dt.date | str, horizon_days: int = 90
) -> DataFrame:
    """Expected final occupancy: rooms on the books plus the pickup usual from that far out.

    What is usual for a day ``d`` days ahead is the mean, over the hotel's open
    days before ``as_of_date`` on the same weekday, of the rooms booked in their
    last ``d`` days. A past booking adds to every ``d`` beyond its own lead time,
    one in seven by the weekday, so the past is read once and nothing is joined
    pair by pair.
    """
    as_of = F.lit(parse_date(as_of_date))
    reference = inventory.where((F.col("inventory_date") < as_of) & (F.col("is_open") == 1)).select(
        "hotel_id", F.col("inventory_date").alias("stay_date")
    )
    weekday_days = reference.groupBy("hotel_id", F.weekday("stay_date").alias("weekday")).agg(F.count("*").alias("reference_days"))
    least = F.datediff("stay_date", "booking_date") + 1
    first = least + F.pmod(F.datediff("stay_date", as_of) - least, F.lit(7))
    late = (
        segments.join(reference, ["hotel_id", "stay_date"], "left_semi")
        .where(first < horizon_days)
        .select("hotel_id", "add_rooms", F.explode(F.sequence(first, F.lit(horizon_days - 1), F.lit(7))).alias("days_ahead"))
        .groupBy("hotel_id", "days_ahead").agg(F.sum("add_rooms").alias("late_rooms"))
    )
    ahead = forward_otb_occupancy(segments, inventory, as_of_date, horizon_days).withColumns(
        {"days_ahead": F.datediff("stay_date", as_of), "weekday": F.weekday("stay_date")}
    )
    joined = ahead.join(weekday_days, ["hotel_id", "weekday"], "left").join(late, ["hotel_id", "days_ahead"], "left")
    rows = joined.fillna(0, ["reference_days", "late_rooms"]).withColumn(
        "expected_pickup", ratio_or_zero("late_rooms", "reference_days", num_scale=0)
    ).withColumn("forecast_rooms", (F.col("rooms_otb") + F.col("expected_pickup")).cast(MONEY))
    return rows.select(
        "hotel_id", "stay_date", "available_units", "rooms_otb", "reference_days", "expected_pickup", "forecast_rooms",
        ratio_or_zero(F.col("forecast_rooms") * 100, "available_units").alias("forecast_occupancy_pct"),
    )


def pace_vs_same_time_last_year(segments: DataFrame, days_out: list[int] | None = None) -> DataFrame:
    """Books per stay date against the same weekday a year earlier, at equal days before arrival.

    Each curve point is emitted twice, once for its own stay date and once,
    shifted 364 days, as last year's figure for the later stay date; one
    aggregate then lines them up. No join is needed.
    """
    curve = books_at_days_out(segments, days_out or DEFAULT_PACE_DAYS)
    zero_money = F.lit(0).cast(MONEY)
    this_year = curve.select(
        "hotel_id", "stay_date", "days_out", "rooms_otb", "revenue_otb",
        F.lit(0).cast("long").alias("ly_rooms_otb"), zero_money.alias("ly_revenue_otb"),
    )
    last_year = curve.select(
        "hotel_id",
        F.date_add("stay_date", LAST_YEAR_SHIFT_DAYS).alias("stay_date"),
        "days_out",
        F.lit(0).cast("long").alias("rooms_otb"),
        zero_money.alias("revenue_otb"),
        F.col("rooms_otb").alias("ly_rooms_otb"),
        F.col("revenue_otb").alias("ly_revenue_otb"),
    )
    both = this_year.unionByName(last_year).groupBy("hotel_id", "stay_date", "days_out").agg(
        F.sum("rooms_otb").cast("long").alias("rooms_otb"),
        F.sum("ly_rooms_otb").cast("long").alias("ly_rooms_otb"),
        F.sum("revenue_otb").alias("revenue_otb"),
        F.sum("ly_revenue_otb").alias("ly_revenue_otb"),
    )
    return both.where((F.col("rooms_otb") != 0) | (F.col("ly_rooms_otb") != 0)).select(
        "hotel_id",
        "stay_date",
        "days_out",
        "rooms_otb",
        "ly_rooms_otb",
        (F.col("rooms_otb") - F.col("ly_rooms_otb")).alias("rooms_diff"),
        round_money("revenue_otb").alias("revenue_otb"),
        round_money("ly_revenue_otb").alias("ly_revenue_otb"),
    )
