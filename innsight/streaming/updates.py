"""Tables kept current by appending: a row replaces the earlier ones with its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources.store import path_exists

EPOCH = "epoch"


class UpdateLog:
    """Rows that a stream has changed, each with its micro-batch; nothing stored is rewritten.

    A micro-batch that is replayed after a restart appends the same rows again,
    which changes nothing for the reader. With a ``version`` column, a row replaces
    those of its own and of lower versions only.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], version: str | None = None):
        self.spark, self.path, self.keys = spark, path, keys
        self.order = F.struct(version, EPOCH) if version else F.col(EPOCH)

    def append(self, rows: DataFrame, epoch_id: int) -> None:
        rows.withColumn(EPOCH, F.lit(epoch_id).cast("long")).write.mode("append").parquet(self.path)

    def current(self) -> DataFrame | None:
        """The last row of each key; None while nothing has been written."""
        if not path_exists(self.spark, self.path):
            return None
        rows = self.spark.read.parquet(self.path)
        values = [c for c in rows.columns if c not in (*self.keys, EPOCH)]
        return rows.groupBy(*self.keys).agg(*(F.max_by(c, self.order).alias(c) for c in values))
