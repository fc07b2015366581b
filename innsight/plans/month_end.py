"""Closes each hotel's ended months once and reports what later exports changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.dates import utc_day
from innsight.operators import closing
from innsight.plans.layers import Layers
from innsight.sources.store import TableStore, new_run_dir

CLOSED = "closed_months"
FIGURES = "month_figures"


def close_months(store: TableStore, layers: Layers) -> DataFrame:
    """Close the months that have ended since the last run and return every closed month.

    A month that is in the store stays as it is, whatever has arrived since.
    """
    moments = layers.input("pms_export_lines").select("exported_at").union(layers.input("staged_reservations").select("updated_at"))
    last_day = moments.agg(F.max(utc_day("exported_at"))).first()[0]
    store.publish(closing.month_figures(layers.reservation_versions, last_day), FIGURES)
    figures = store.read(FIGURES)
    closed = figures.select("hotel_id", "month", "closed_room_nights", "closed_revenue")
    if store.exists(CLOSED):
        closed = closed.join(store.read(CLOSED).select("month").distinct(), "month", "left_anti").select(*closed.columns)
    store.append(closed, CLOSED)
    return closing.with_late_changes(store.read(CLOSED), figures.select("hotel_id", "month", "current_room_nights", "current_revenue"))


def month_end_close(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Close the months of the inputs in the store under ``root``, or in a new one."""
    return close_months(TableStore(spark, root or new_run_dir(spark, "month-end")), Layers(spark, data_dir))
