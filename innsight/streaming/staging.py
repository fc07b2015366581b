"""Staging kept current from streams of export files and second-PMS rows.

Each stream keeps what it needs to know of a reservation in Spark's state store:
its exported versions, whose lines may arrive in several micro-batches, or its
latest row. A micro-batch therefore touches only the reservations it carries, and
appends their rows to the stored table, where the latest version of a reservation
counts.

A late file cannot replace newer values, a file landed twice changes nothing,
and a micro-batch replayed after a restart gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import staging
from innsight.sources.schemas import STAGING, STAGING_COLUMNS
from innsight.sources.store import new_run_dir
from innsight.streaming.sources import exported_versions, run_available, stream_table
from innsight.streaming.updates import UpdateLog

KEYS = ["hotel_id", "source_system", "reservation_id"]


class StagingStream:
    """Staging maintained under ``state_root`` (a table and a checkpoint per input stream)."""

    def __init__(self, spark: SparkSession, state_root: str, export_source: str = staging.DEFAULT_EXPORT_SOURCE):
        self.spark = spark
        self.exported = UpdateLog(spark, f"{state_root}/tables/exported_reservations", KEYS, "version_ts")
        self.second = UpdateLog(spark, f"{state_root}/tables/second_reservations", KEYS)
        self.checkpoints = f"{state_root}/checkpoints"
        self.export_source = export_source

    def _export_batch(self, versions: DataFrame, epoch_id: int) -> None:
        self.exported.append(staging.latest_versions(versions, self.export_source, keep_version=True), epoch_id)

    def run_exports(self, lines_stream: DataFrame, timeout_s: float | None = None) -> None:
        writer = exported_versions(lines_stream).writeStream.outputMode("update").foreachBatch(self._export_batch)
        run_available(writer, f"{self.checkpoints}/export", timeout_s)

    def run_second(self, rows_stream: DataFrame, timeout_s: float | None = None) -> None:
        current = staging.current_staged_reservations(rows_stream)
        run_available(current.writeStream.outputMode("update").foreachBatch(self.second.append), f"{self.checkpoints}/second", timeout_s)

    def staging(self) -> DataFrame:
        """The staging table: the current row of each reservation of both systems."""
        parts = [part.current() or self.spark.createDataFrame([], STAGING) for part in (self.exported, self.second)]
        return staging.stg_reservations(*(part.select(*STAGING_COLUMNS) for part in parts))


def stream_export_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging maintained from the export and second-PMS files read as streams, from a fresh state."""
    job = StagingStream(spark, new_run_dir(spark, "staging-stream"))
    job.run_exports(stream_table(spark, data_dir, "pms_export_lines"))
    job.run_second(stream_table(spark, data_dir, "staged_reservations"))
    return job.staging()
