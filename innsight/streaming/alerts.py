"""Alerts for hours in which a hotel's website gains or loses unusually many rooms.

An event belongs to the hour in which the guest acted and counts if it arrives
before ``GRACE_HOURS`` after that hour's start; this rule looks at the event alone, so the
result does not depend on how arrivals are cut into micro-batches. Later events
go to a table of their own. Spark's state store keeps the events of recent
hours, each once, and a watermark drops hours that cannot change any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources.schemas import WEB_BOOKINGS
from innsight.sources.store import new_run_dir, path_exists
from innsight.streaming.sources import run_available, stream_table
from innsight.streaming.updates import UpdateLog

GRACE_HOURS = 3
# How far arrivals may be out of order.
DISORDER = "3 days"
KEYS = ["hotel_id", "hour_start"]


def with_hour(events: DataFrame) -> DataFrame:
    """Bookings and cancellations with the UTC hour in which the guest acted."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_at") / 3600) * 3600)
    return events.where("action IN ('booked', 'cancelled')").withColumn("hour_start", hour)


def in_time() -> F.Column:
    return F.unix_micros("received_at") < F.unix_micros("hour_start") + GRACE_HOURS * 3_600_000_000


def hourly_bookings(events: DataFrame, alert_rooms: int) -> DataFrame:
    """Bookings, cancellations and their rooms per hotel and hour, with an alert from ``alert_rooms`` on."""
    seen = events.groupBy(*KEYS).agg(F.collect_set(F.struct("event_id", "action", F.coalesce("rooms", F.lit(0)).alias("rooms"))).alias("events"))
    booked = F.filter("events", lambda e: e["action"] == "booked")
    cancelled = F.filter("events", lambda e: e["action"] == "cancelled")

    def rooms(of: F.Column) -> F.Column:
        return F.aggregate(of, F.lit(0).cast("long"), lambda total, e: total + e["rooms"])

    return seen.select(
        *KEYS,
        F.size(booked).cast("long").alias("bookings"),
        F.size(cancelled).cast("long").alias("cancellations"),
        rooms(booked).alias("rooms_booked"),
        rooms(cancelled).alias("rooms_cancelled"),
        (F.greatest(rooms(booked), rooms(cancelled)) >= alert_rooms).cast("int").alias("is_alert"),
    )


class BookingAlertStream:
    """Hourly bookings with their alerts, and the late events, kept under ``state_root``."""

    def __init__(self, spark: SparkSession, state_root: str, alert_rooms: int = 10):
        self.spark = spark
        self.hours = UpdateLog(spark, f"{state_root}/tables/booking_hours", KEYS)
        self.late_dir = f"{state_root}/tables/late_events"
        self.checkpoints = f"{state_root}/checkpoints"
        self.alert_rooms = alert_rooms

    def run(self, events_stream: DataFrame, timeout_s: float | None = None) -> None:
        events = with_hour(events_stream)
        counted = hourly_bookings(events.where(in_time()).withWatermark("hour_start", DISORDER), self.alert_rooms)
        run_available(counted.writeStream.outputMode("update").foreachBatch(self.hours.append), f"{self.checkpoints}/hours", timeout_s)
        late = events.where(~in_time()).writeStream.format("parquet").option("path", self.late_dir)
        run_available(late, f"{self.checkpoints}/late", timeout_s)

    def alerts(self) -> DataFrame:
        """The current row of each hotel and hour with bookings or cancellations."""
        nothing = hourly_bookings(with_hour(self.spark.createDataFrame([], WEB_BOOKINGS)), self.alert_rooms)
        return (self.hours.current() or nothing).select(*nothing.columns)

    def late_events(self) -> DataFrame:
        """Events that came too late to count, each once."""
        nothing = with_hour(self.spark.createDataFrame([], WEB_BOOKINGS))
        return self.spark.read.schema(nothing.schema).parquet(self.late_dir).distinct() if path_exists(self.spark, self.late_dir) else nothing


def stream_booking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly booking alerts from the website's events read as a stream, from a fresh state."""
    job = BookingAlertStream(spark, new_run_dir(spark, "booking-alerts"))
    job.run(stream_table(spark, data_dir, "web_bookings"))
    return job.alerts()
