"""Streaming scans of landed input files.

A landing folder receives one Parquet file (or several) per delivery; the
stream picks up every file or folder whose name starts with the table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import staging
from innsight.sources.schemas import INPUT_SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``<name>*.parquet`` of ``landing_dir``, files or folders of files, with the table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir}/{name}*.parquet")


def exported_versions(lines: DataFrame) -> DataFrame:
    """The versions of reservations that a micro-batch of export lines touches, each with all of its lines so far.

    The state holds one aggregated row per version and is part of the stream's
    checkpoint, so a restart goes on with what the last complete micro-batch left.
    """
    return staging.export_versions(staging.typed_export_lines(lines.where("exported_at IS NOT NULL")))


def run_available(query_builder, checkpoint: str, timeout_s: float | None = None) -> None:
    """Start a streaming write with ``Trigger.AvailableNow`` and wait until it has drained its input.

    New streams keep their state in RocksDB, on disk, as it can outgrow the
    executors' memory; a restarted stream keeps the kind of store that it began with.
    """
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
