"""Standalone reservation reports over a narrow reservation table.

They count confirmed reservations only (exact status ``Confirmed``) and keep
the simplified definitions the reports have always used: report ADR ignores
the room count, report occupancy ignores capacity, and report RevPAR is the
ADR formula under another name. The real KPIs are in ``kpis``.

Global reports are one ungrouped aggregate (partial per task, one final row).
Lookups join by exact text and are small, fixed tables; they are broadcast only
when their measured size is under Spark's broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.money import MONEY

CONFIRMED = "Confirmed"


def report_reservations(fact: DataFrame) -> DataFrame:
    """Narrow reservation table the reports read, from the reservation fact."""
    return fact.select(
        "hotel_id", "source_system", "reservation_id",
        F.col("reservation_status").alias("status"),
        "booking_date",
        F.col("checkin_date").alias("arrival_date"),
        F.col("rooms_booked").alias("rooms"),
        F.col("stay_nights").alias("nights"),
        "room_revenue",
        F.col("channel_raw").alias("channel_id"),
        F.col("segment_raw").alias("segment_id"),
    )


def confirmed(reservations: DataFrame) -> DataFrame:
    return reservations.where(F.col("status") == CONFIRMED)


def _ratio_of_sums(reservations: DataFrame, num: str, den: str, name: str) -> DataFrame:
    agg = confirmed(reservations).agg(F.sum(num).alias("n"), F.sum(den).alias("d"))
    return agg.select(F.try_divide(F.col("n").cast("double"), F.col("d").cast("double")).alias(name))


def report_adr(reservations: DataFrame) -> DataFrame:
    """Confirmed room revenue per reservation night; NULL without confirmed nights."""
    return _ratio_of_sums(reservations, "room_revenue", "nights", "adr")


def report_occupancy(reservations: DataFrame) -> DataFrame:
    """Confirmed rooms per reservation night, capacity ignored."""
    return _ratio_of_sums(reservations, "rooms", "nights", "occupancy")


def report_revpar(reservations: DataFrame) -> DataFrame:
    """Simplified RevPAR: the report ADR formula."""
    return _ratio_of_sums(reservations, "room_revenue", "nights", "revpar")


def _window_days() -> F.Column:
    return F.datediff("arrival_date", "booking_date")


def report_lead_time(reservations: DataFrame) -> DataFrame:
    """Mean days from booking to arrival over confirmed reservations, negatives included."""
    return confirmed(reservations).agg(F.avg(_window_days().cast("double")).alias("avg_lead_time"))


def report_booking_window(reservations: DataFrame) -> DataFrame:
    """Confirmed reservations per exact booking window in days, ascending with NULL first."""
    return (
        confirmed(reservations)
        .groupBy(_window_days().cast("int").alias("booking_window_days"))
        .agg(F.count(F.lit(1)).alias("reservations_count"))
        .orderBy(F.asc_nulls_first("booking_window_days"))
    )


def report_pickup(reservations: DataFrame) -> DataFrame:
    """Confirmed rooms and revenue per booking date, ascending with NULL first."""
    return (
        confirmed(reservations)
        .groupBy("booking_date")
        .agg(
            F.sum("rooms").cast("long").alias("rooms_picked_up"),
            F.sum("room_revenue").cast(MONEY).alias("revenue_picked_up"),
        )
        .orderBy(F.asc_nulls_first("booking_date"))
    )


def _revenue_by(reservations: DataFrame, lookup: DataFrame, key: str, lookup_key: str, name: str) -> DataFrame:
    """Aggregate before the lookup join: revenue per code first, so only one row per code meets the lookup."""
    per_code = confirmed(reservations).groupBy(key).agg(F.sum("room_revenue").alias("_rev"))
    names = lookup.select(F.col(lookup_key).alias(key), name)
    return (
        per_code.join(names, key)
        .groupBy(name)
        .agg(F.sum("_rev").cast(MONEY).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc(name))
    )


def report_revenue_by_channel(reservations: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Confirmed room revenue per channel name, largest first; unmatched labels drop out."""
    return _revenue_by(reservations, channel_map, "channel_id", "agency_label", "channel_name")


def report_revenue_by_segment(reservations: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Confirmed room revenue per segment name, largest first; NULL or unmatched codes drop out."""
    return _revenue_by(reservations, segment_map, "segment_id", "segment_code", "segment_name")
