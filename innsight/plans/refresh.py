"""Nightly full refresh: rebuild every layer table from the raw inputs.

Tables are built in dependency order. Each one is published atomically (see
``TableStore``) and then read back, so the next layer starts from stored files
rather than from the whole upstream lineage: a lost executor costs at most the
layer being written, and the plans stay short. A rerun, or a run after a
failure part-way, rebuilds every table from the inputs and publishes fresh
versions, so the stored tables end identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from innsight.plans.layers import REFRESH_ORDER, Layers
from innsight.sources.store import TableStore, shared_work_dir

DEFAULT_WAREHOUSE = "warehouse"


def warehouse_root(spark: SparkSession, warehouse: str | None = None) -> str:
    """The warehouse folder: the given one, or a fixed folder in the shared work folder."""
    return warehouse or f"{shared_work_dir(spark)}/{DEFAULT_WAREHOUSE}"


def refresh_all(spark: SparkSession, data_dir: str, warehouse: str | None = None, **layer_options) -> dict[str, int]:
    """Rebuild and publish every layer; returns the stored row count of each table."""
    store = TableStore(spark, warehouse_root(spark, warehouse))
    stored: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    segments = None
    try:
        for name in REFRESH_ORDER:
            layers = Layers(spark, data_dir, overrides=stored, **layer_options)
            if name == "fact_otb_snapshots":  # the first of three tables made from the same segments, which are built once
                segments = stored["otb_segments"] = layers.otb_segments.persist()
            store.publish(getattr(layers, name), name)
            stored[name] = store.read(name)
            counts[name] = stored[name].count()
    finally:
        if segments is not None:
            segments.unpersist()
    return counts


REFRESH_RESULT = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def nightly_full_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the full refresh and return one row per stored table with its row count."""
    counts = refresh_all(spark, data_dir, warehouse)
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], REFRESH_RESULT)
