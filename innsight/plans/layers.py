"""The layered model, built lazily from a folder of input tables.

``Layers`` reads each input once with its declared schema and exposes every
derived layer as a property that composes the operators. Nothing runs until a
result is written or collected, so a job that needs only the daily KPIs plans
only the scans and steps that feed them; Catalyst prunes the rest.

Layers read by several consumers within one job are not cached: the same
sub-plan appears more than once in the physical plan and Spark reuses its
exchanges. Jobs that publish many layers (the nightly refresh) write each one
and read it back instead, which also cuts lineage.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators import (
    capacity,
    dimensions,
    facts,
    kpis,
    market,
    pace,
    pricing,
    reports,
    staging,
)
from innsight.sources.readers import read_table

DEFAULT_AS_OF_DATE = dt.date(2025, 6, 15)
DEFAULT_AS_OF = dt.datetime(2025, 6, 15, 12, 0, 0, tzinfo=dt.timezone.utc)


class Layers:
    """Every model layer over one set of inputs.

    Inputs come from ``data_dir`` (``<name>.parquet`` per table) unless given
    explicitly in ``inputs``; a layer can be replaced too, e.g. by a stored
    table, through ``overrides``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        inputs: dict[str, DataFrame] | None = None,
        overrides: dict[str, DataFrame] | None = None,
        export_source: str = staging.DEFAULT_EXPORT_SOURCE,
        rate_source: str = facts.DEFAULT_RATE_SOURCE,
        as_of: dt.datetime = DEFAULT_AS_OF,
        calendar_start: str = dimensions.DEFAULT_CALENDAR_START,
        calendar_end: str = dimensions.DEFAULT_CALENDAR_END,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._inputs = dict(inputs or {})
        self._overrides = dict(overrides or {})
        self.export_source = export_source
        self.rate_source = rate_source
        self.as_of = as_of
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    def input(self, name: str) -> DataFrame:
        if name not in self._inputs:
            if self.data_dir is None:
                raise KeyError(f"no input named {name}")
            self._inputs[name] = read_table(self.spark, self.data_dir, name)
        return self._inputs[name]

    def _layer(self, name: str, build) -> DataFrame:
        return self._overrides[name] if name in self._overrides else build()

    # Staging
    @cached_property
    def export_lines_typed(self) -> DataFrame:
        return self._layer("export_lines_typed", lambda: staging.typed_export_lines(self.input("pms_export_lines")))

    @cached_property
    def load_pms_export(self) -> DataFrame:
        return self._layer(
            "load_pms_export", lambda: staging.collapse_export(self.export_lines_typed, self.export_source)
        )

    @cached_property
    def ingest_staged_reservations(self) -> DataFrame:
        return self._layer(
            "ingest_staged_reservations",
            lambda: staging.current_staged_reservations(self.input("staged_reservations")),
        )

    @cached_property
    def stg_reservations(self) -> DataFrame:
        return self._layer(
            "stg_reservations",
            lambda: staging.stg_reservations(self.load_pms_export, self.ingest_staged_reservations),
        )

    @cached_property
    def reservation_versions(self) -> DataFrame:
        """Every exported or updated version of each reservation, with its ``version_ts``."""
        lines = self.export_lines_typed.withColumn("version", F.col("exported_at"))
        rows = self.input("staged_reservations").withColumn("version", F.col("updated_at"))
        exported = staging.collapse_export(lines, self.export_source, keep_version=True, extra_keys=["version"])
        second = staging.current_staged_reservations(rows, keep_version=True, extra_keys=["version"])
        return exported.unionByName(second).drop("version")

    # Facts
    @cached_property
    def fact_reservations(self) -> DataFrame:
        return self._layer("fact_reservations", lambda: facts.fact_reservations(self.stg_reservations))

    @cached_property
    def fact_room_nights(self) -> DataFrame:
        return self._layer("fact_room_nights", lambda: facts.fact_room_nights(self.fact_reservations))

    @cached_property
    def night_totals(self) -> DataFrame:
        """Shared by the on-the-books segments and the daily KPIs, so Spark computes it once."""
        return self._layer("night_totals", lambda: pace.night_totals(self.fact_room_nights))

    @cached_property
    def otb_segments(self) -> DataFrame:
        return self._layer("otb_segments", lambda: pace.otb_segments(self.fact_room_nights, self.night_totals))

    @cached_property
    def fact_otb_snapshots(self) -> DataFrame:
        return self._layer("fact_otb_snapshots", lambda: pace.fact_otb_snapshots(self.otb_segments))

    @cached_property
    def pickup_daily(self) -> DataFrame:
        return self._layer("pickup_daily", lambda: pace.pickup_daily(self.otb_segments))

    @cached_property
    def pickup_summary(self) -> DataFrame:
        return self._layer("pickup_summary", lambda: pace.pickup_summary(self.otb_segments))

    # Market
    @cached_property
    def ingest_competitor_rates(self) -> DataFrame:
        return self._layer(
            "ingest_competitor_rates",
            lambda: facts.fact_competitor_rates(self.input("competitor_rates"), self.rate_source),
        )

    @cached_property
    def market_daily(self) -> DataFrame:
        return self._layer("market_daily", lambda: market.market_daily(self.ingest_competitor_rates))

    @cached_property
    def latest_competitor_rates(self) -> DataFrame:
        return self._layer(
            "latest_competitor_rates", lambda: market.latest_competitor_rates(self.ingest_competitor_rates)
        )

    # Capacity and KPIs
    @cached_property
    def ingest_inventory_daily(self) -> DataFrame:
        return self._layer("ingest_inventory_daily", lambda: capacity.valid_inventory(self.input("inventory_daily")))

    @cached_property
    def daily_performance(self) -> DataFrame:
        return self._layer(
            "daily_performance",
            lambda: kpis.daily_performance(
                self.ingest_inventory_daily,
                self.fact_room_nights,
                sold=kpis.sold_per_day_from_totals(self.night_totals),
            ),
        )

    @cached_property
    def executive_summary(self) -> DataFrame:
        return self._layer("executive_summary", lambda: kpis.executive_summary(self.daily_performance))

    # Dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._layer(
            "dim_date", lambda: dimensions.dim_date(self.spark, self.calendar_start, self.calendar_end)
        )

    @cached_property
    def build_dim_hotel(self) -> DataFrame:
        return self._layer("build_dim_hotel", lambda: dimensions.build_dim_hotel(self.input("hotel_master")))

    @cached_property
    def dim_market(self) -> DataFrame:
        return self._layer("dim_market", lambda: dimensions.dim_market(self.stg_reservations))

    @cached_property
    def dim_rate_plan(self) -> DataFrame:
        return self._layer("dim_rate_plan", lambda: dimensions.dim_rate_plan(self.stg_reservations))

    # Pricing
    @cached_property
    def pricing_market_rules(self) -> DataFrame:
        return self._layer(
            "pricing_market_rules",
            lambda: pricing.pricing_market_rules(self.daily_performance, self.market_daily),
        )

    @cached_property
    def pricing_demand_score(self) -> DataFrame:
        return self._layer(
            "pricing_demand_score",
            lambda: pricing.pricing_demand_score(self.daily_performance, self.pickup_summary, self.as_of),
        )

    @cached_property
    def pricing_dashboard(self) -> DataFrame:
        return self._layer(
            "pricing_dashboard",
            lambda: pricing.pricing_dashboard(self.daily_performance, self.pickup_summary, self.dim_date, self.as_of),
        )

    # Reports
    @cached_property
    def report_reservations(self) -> DataFrame:
        return self._layer("report_reservations", lambda: reports.report_reservations(self.fact_reservations))


# Layers the nightly refresh stores, in dependency order.
REFRESH_ORDER = [
    "stg_reservations",
    "fact_reservations",
    "fact_room_nights",
    "fact_otb_snapshots",
    "pickup_daily",
    "pickup_summary",
    "ingest_competitor_rates",
    "market_daily",
    "ingest_inventory_daily",
    "daily_performance",
    "executive_summary",
    "dim_date",
    "build_dim_hotel",
    "dim_market",
    "dim_rate_plan",
    "pricing_market_rules",
    "pricing_demand_score",
    "pricing_dashboard",
]
