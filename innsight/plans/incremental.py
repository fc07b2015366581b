"""Incremental upkeep of staging and the room-night fact from daily batches.

A batch is everything that landed on one UTC day: the export lines whose
``exported_at`` and the second-PMS rows whose ``updated_at`` fall on it. Every
batch adds its version of each reservation it carries, and the nights of that
version; what is stored is never rewritten. The current tables are the latest
version of each reservation and that version's nights, after the last batch or
any earlier one.

Safety: a run writes versions and nights under its own id, then one ledger row per
day with a fingerprint of the files and changes that the day had. Only what the
ledger names is read, so a stop part-way leaves nothing behind that counts. A
rerun skips the days already there, but merges a day again when a late file or
change has given it another fingerprint. The fingerprints need only the columns that
name files and changes; the merge itself reads just the time ranges of its days.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.functions.dates import utc_day
from innsight.operators import facts, staging
from innsight.sources.readers import read_table
from innsight.sources.schemas import STAGING, STAGING_COLUMNS
from innsight.sources.store import TableStore, new_run_dir, path_exists

KEYS = ["hotel_id", "source_system", "reservation_id"]
VERSIONS = "staging_versions"
NIGHTS = "night_versions"
LEDGER = "applied_days"


def _empty_versions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], T.StructType(STAGING.fields + [T.StructField("version_ts", T.TimestampType(), True)]))


def within_days(timestamp: str, days: list[dt.date]) -> F.Column:
    """Whether a timestamp lies on one of the UTC ``days``, as one plain range for each run of days, which scans can use."""
    ranges: list[list[dt.date]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])

    def midnight(day: dt.date) -> F.Column:
        return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))

    inside = [(F.col(timestamp) >= midnight(first)) & (F.col(timestamp) < midnight(end)) for first, end in ranges]
    return reduce(lambda a, b: a | b, inside, F.lit(False))


class StagingIncrement:
    """Staging and room nights kept current under ``state_root``."""

    def __init__(self, spark: SparkSession, state_root: str, export_source: str = staging.DEFAULT_EXPORT_SOURCE):
        self.spark = spark
        self.root = state_root
        self.export_source = export_source

    def _read(self, name: str, until: dt.date | None) -> DataFrame | None:
        """The applied batches of a stored table, up to a day; None while there is none."""
        if not path_exists(self.spark, f"{self.root}/{LEDGER}"):
            return None
        ledger = self.spark.read.parquet(f"{self.root}/{LEDGER}").groupBy("batch_day").agg(F.max("run").alias("run"))
        ledger = ledger if until is None else ledger.where(F.col("batch_day") <= F.lit(until))
        return self.spark.read.parquet(f"{self.root}/{name}").join(ledger, ["batch_day", "run"], "left_semi")

    def _append(self, rows: DataFrame, name: str, run: str) -> None:
        rows = rows.withColumns({"batch_day": utc_day("version_ts"), "run": F.lit(run)})
        rows.write.mode("append").partitionBy("batch_day").parquet(f"{self.root}/{name}")

    def staging(self, until: dt.date | None = None) -> DataFrame:
        """The staging table after the last batch, or after that of day ``until``."""
        versions = self._read(VERSIONS, until)
        if versions is None:
            return _empty_versions(self.spark).select(*STAGING_COLUMNS)
        # One maximum of whole rows: a maximum for each column would carry the version along with every value.
        row = F.struct(*[c for c in STAGING_COLUMNS if c not in KEYS])
        latest = versions.groupBy(*KEYS).agg(F.max_by(row, "version_ts").alias("latest"))
        return latest.select(*KEYS, "latest.*").select(*STAGING_COLUMNS)

    def room_nights(self, until: dt.date | None = None) -> DataFrame:
        """The room nights after the last batch, or after that of day ``until``."""
        nights = self._read(NIGHTS, until)
        if nights is None:
            return facts.nights_of_versions(_empty_versions(self.spark)).drop("version_ts")
        latest = self._read(VERSIONS, until).groupBy(*KEYS).agg(F.max("version_ts").alias("version_ts"))
        return nights.join(latest, [*KEYS, "version_ts"], "left_semi").select(
            *[c for c in self.spark.read.parquet(f"{self.root}/{NIGHTS}").columns if c not in ("version_ts", "batch_day", "run")]
        )

    def applied_days(self) -> dict[dt.date, str]:
        """Days in the ledger and the fingerprint that each had when it was last merged."""
        if not path_exists(self.spark, f"{self.root}/{LEDGER}"):
            return {}
        last = self.spark.read.parquet(f"{self.root}/{LEDGER}").groupBy("batch_day").agg(F.max_by("fingerprint", "run").alias("fingerprint"))
        return {r.batch_day: r.fingerprint for r in last.collect()}

    @staticmethod
    def batch_days(lines: DataFrame, staged: DataFrame) -> dict[dt.date, str]:
        """Days that have a batch and a fingerprint of each (one small row per day reaches the Spark driver).

        The fingerprint depends on which export files and which changes of the
        second PMS a day has, but not on their order or on repeats.
        """
        files = lines.select(utc_day("exported_at").alias("d"), F.xxhash64("export_file").alias("item"))
        changes = staged.select(utc_day("updated_at").alias("d"), F.xxhash64(*KEYS, "updated_at").alias("item"))
        items = files.union(changes).where("d IS NOT NULL").distinct().groupBy("d")
        days = items.agg(F.concat_ws("-", F.count(F.lit(1)), F.bit_xor("item")).alias("fingerprint"))
        return {r.d: r.fingerprint for r in days.collect()}

    def apply(
        self, lines: DataFrame, staged: DataFrame, days: list[dt.date], with_nights: bool = True, fingerprints: dict[dt.date, str] | None = None
    ) -> None:
        """Add the batches of ``days``, each with the last version of every reservation in it."""
        run = f"{time.time_ns():020d}-{uuid.uuid4().hex}"  # the last run of a day counts
        lines, staged = lines.where(within_days("exported_at", days)), staged.where(within_days("updated_at", days))
        fingerprints = fingerprints or self.batch_days(lines, staged)
        typed = staging.typed_export_lines(lines).withColumn("batch_day", utc_day("exported_at"))
        exported = staging.collapse_export(typed, self.export_source, keep_version=True, extra_keys=["batch_day"])
        rows = staged.withColumn("batch_day", utc_day("updated_at"))
        second = staging.current_staged_reservations(rows, keep_version=True, extra_keys=["batch_day"])
        self._append(exported.unionByName(second).hint("rebalance", "batch_day"), VERSIONS, run)
        if with_nights:
            added = self.spark.read.parquet(f"{self.root}/{VERSIONS}").where(F.col("run") == run)
            # The versions were stored day by day, so their nights are written where they are read.
            self._append(facts.nights_of_versions(added.select(*STAGING_COLUMNS, "version_ts")), NIGHTS, run)
        ledger = self.spark.createDataFrame([(day, run, fingerprints.get(day)) for day in days], "batch_day date, run string, fingerprint string")
        ledger.coalesce(1).write.mode("append").parquet(f"{self.root}/{LEDGER}")

    def run(self, lines: DataFrame, staged: DataFrame, until: dt.date | None = None, with_nights: bool = True) -> list[dt.date]:
        """Apply every new or changed day, up to ``until`` if given, and return those days."""
        found, applied = self.batch_days(lines, staged), self.applied_days()
        pending = [day for day in sorted(found) if found[day] != applied.get(day) and (until is None or day <= until)]
        if pending:
            self.apply(lines, staged, pending, with_nights, found)
        return pending


def upsert_staging_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging built by merging the inputs' daily batches, from an empty state."""
    inc = StagingIncrement(spark, new_run_dir(spark, "staging-increment"))
    inc.run(read_table(spark, data_dir, "pms_export_lines"), read_table(spark, data_dir, "staged_reservations"), with_nights=False)
    return inc.staging()


def incremental_room_nights_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room nights kept current batch by batch, building only those of changed reservations."""
    inc = StagingIncrement(spark, new_run_dir(spark, "room-nights-increment"))
    inc.run(read_table(spark, data_dir, "pms_export_lines"), read_table(spark, data_dir, "staged_reservations"))
    return inc.room_nights()


class ExportFileLoader:
    """Append-only staging history of PMS export files, loading each file once.

    Each call takes the export lines of whatever files have landed, skips files
    already in the ledger of loaded files, collapses each new file's lines to
    staging rows and appends them. Stored rows are never rewritten, so a load
    costs the size of the new files. A stop between appending rows and recording
    the files only means that the same rows are appended again on the rerun;
    the history has each once.
    """

    HISTORY = "staging_history"
    LOADED = "loaded_files"

    def __init__(self, spark: SparkSession, state_root: str, source_system: str = staging.DEFAULT_EXPORT_SOURCE):
        self.spark = spark
        self.store = TableStore(spark, state_root)
        self.source_system = source_system

    def loaded_files(self) -> DataFrame:
        if not self.store.exists(self.LOADED):
            return self.spark.createDataFrame([], "export_file string")
        return self.store.read(self.LOADED)

    def load(self, lines: DataFrame) -> None:
        """Append the staging rows of files not loaded before, then record those files."""
        new_lines = lines.join(self.loaded_files(), "export_file", "left_anti")
        rows = staging.collapse_export(
            staging.typed_export_lines(new_lines).withColumn("file", F.col("export_file")),
            self.source_system, keep_version=True, extra_keys=["file"],
        )
        rows = rows.select(F.col("file").alias("export_file"), F.col("version_ts").alias("exported_at"), *STAGING_COLUMNS)
        self.store.append(rows, self.HISTORY)
        self.store.append(new_lines.select("export_file").distinct(), self.LOADED)

    def current(self) -> DataFrame:
        """The latest stored version of each reservation."""
        values = [F.max_by(c, "exported_at").alias(c) for c in STAGING_COLUMNS if c not in KEYS]
        return self.store.read(self.HISTORY).groupBy(*KEYS).agg(*values).select(*STAGING_COLUMNS)

    def history(self) -> DataFrame:
        """One row per export file and reservation in it."""
        return self.store.read(self.HISTORY).dropDuplicates(["export_file", "hotel_id", "reservation_id"])


def append_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging history after loading every landed export file, from an empty state."""
    loader = ExportFileLoader(spark, new_run_dir(spark, "export-history"))
    loader.load(read_table(spark, data_dir, "pms_export_lines"))
    return loader.history()


def load_pms_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each exported reservation, after appending every landed file to an empty staging history."""
    loader = ExportFileLoader(spark, new_run_dir(spark, "pms-export"))
    loader.load(read_table(spark, data_dir, "pms_export_lines"))
    return loader.current()


def ingest_staged_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each reservation of the second PMS, appended to an empty staging table."""
    store = TableStore(spark, new_run_dir(spark, "second-pms"))
    store.append(staging.current_staged_reservations(read_table(spark, data_dir, "staged_reservations")), "stg_reservations")
    return store.read("stg_reservations")
