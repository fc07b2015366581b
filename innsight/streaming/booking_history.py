"""True booking history captured from the export stream.

On-the-books snapshots rebuilt from today's reservations cannot show what was
known in the past: a cancelled booking simply vanishes from every snapshot.
This job reads the export files in the order they were written and records,
for each hotel, stay date and export day, how the rooms and revenue known for
that stay date changed. Cancellations and modifications appear as negative
changes.

How it works:

1. The stream's state holds every exported version of each reservation, as the
   lines of one export may arrive in several micro-batches. A micro-batch appends
   the versions that it touches to the history and rewrites nothing. A repeated
   file or a replayed batch appends equal rows, and the last row of a version counts.
2. A version adds its live nights (not cancelled) on its own export day and takes
   them away again on the day of the reservation's next version. Summing per
   (hotel, stay date, day) gives the change, whatever order the files came in.
3. A cumulative sum per (hotel, stay date) in day order gives what was known; days
   whose totals did not move are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions.dates import utc_day
from innsight.functions.money import MONEY
from innsight.operators import facts, staging
from innsight.sources.schemas import STAGING, STAGING_COLUMNS
from innsight.sources.store import new_run_dir
from innsight.streaming.sources import exported_versions, run_available, stream_table
from innsight.streaming.updates import UpdateLog

RES_KEYS = ["hotel_id", "reservation_id"]
HISTORY = "history"


class BookingHistoryStream:
    """History of booked rooms and revenue per stay date, kept under ``state_root``."""

    def __init__(self, spark: SparkSession, state_root: str, export_source: str = staging.DEFAULT_EXPORT_SOURCE):
        self.spark = spark
        self.versions = UpdateLog(spark, f"{state_root}/tables/{HISTORY}", [*RES_KEYS, "version_ts"])
        self.checkpoint = f"{state_root}/checkpoint"
        self.export_source = export_source

    def apply_batch(self, versions: DataFrame, epoch_id: int) -> None:
        rows = staging.latest_versions(versions.withColumn("export", F.col("version_ts")), self.export_source, True, ["export"])
        self.versions.append(rows.drop("export"), epoch_id)

    def history(self) -> DataFrame:
        """Booked rooms and revenue known per hotel, stay date and export day, where they changed."""
        versions = self.versions.current()
        if versions is None:
            versions = self.spark.createDataFrame([], STAGING).withColumn("version_ts", F.lit(None).cast("timestamp"))
        per_day = night_changes(versions)
        w = Window.partitionBy("hotel_id", "stay_date").orderBy("export_day").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        known = per_day.select(
            "*",
            F.sum("rooms_change").over(w).cast("long").alias("rooms_known"),
            F.sum("revenue_change").over(w).cast(MONEY).alias("revenue_known"),
        )
        return known.where((F.col("rooms_change") != 0) | (F.col("revenue_change") != 0)).select(
            "hotel_id", "stay_date", "export_day", "rooms_known", "revenue_known", "rooms_change", "revenue_change"
        )

    def run(self, lines_stream: DataFrame, timeout_s: float | None = None) -> None:
        writer = exported_versions(lines_stream).writeStream.outputMode("update").foreachBatch(self.apply_batch)
        run_available(writer, self.checkpoint, timeout_s)


def night_changes(versions: DataFrame) -> DataFrame:
    """How live rooms and revenue changed per hotel, stay date and export day, from every version of the reservations."""
    following = F.lead("version_ts").over(Window.partitionBy(*RES_KEYS).orderBy("version_ts"))
    timed = versions.withColumn("next_ts", following)
    replaced = timed.where("next_ts IS NOT NULL").withColumn("version_ts", F.col("next_ts"))

    def nights(of: DataFrame, sign: int) -> DataFrame:
        live = facts.nights_of_versions(of.select(*STAGING_COLUMNS, "version_ts")).where("is_cancelled = 0")
        return live.select(
            "hotel_id", "stay_date", utc_day("version_ts").alias("export_day"),
            (F.col("rooms_booked") * sign).alias("rooms"), (F.col("night_revenue_total") * sign).cast(MONEY).alias("revenue"),
        )

    return nights(timed, 1).union(nights(replaced, -1)).groupBy("hotel_id", "stay_date", "export_day").agg(
        F.sum("rooms").cast("long").alias("rooms_change"), F.sum("revenue").cast(MONEY).alias("revenue_change")
    )


def stream_otb_as_exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking history captured from the export files read as a stream, from a fresh state."""
    job = BookingHistoryStream(spark, new_run_dir(spark, "booking-history"))
    job.run(stream_table(spark, data_dir, "pms_export_lines"))
    return job.history()
