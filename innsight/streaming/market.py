"""Market statistics maintained from a stream of rate-shop observations.

Spark's state store keeps one aggregate per hotel, stay date and source: sum,
count and extremes of the prices, and the set of competitors, which is small.
Every micro-batch delivers the full statistics of the groups that it touched,
and they are appended to the stored table, where the last row of a group counts.
So a micro-batch costs its own size, a replayed one changes nothing, and a restart
goes on from the checkpoint. Repeated observations count, as in the batch job.

There is no watermark, because shops for a stay date may arrive long after the
others. State grows with the calendar and the number of hotels, not with the
observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.money import MONEY, mean
from innsight.operators.facts import DEFAULT_RATE_SOURCE, fact_competitor_rates
from innsight.operators.market import MARKET_KEYS, market_daily
from innsight.sources.schemas import COMPETITOR_RATES
from innsight.sources.store import new_run_dir
from innsight.streaming.sources import run_available, stream_table
from innsight.streaming.updates import UpdateLog


def running_market(rates: DataFrame) -> DataFrame:
    """The statistics of ``market_daily`` in a form that a stream can keep: it counts a set of competitors."""
    return rates.groupBy(*MARKET_KEYS).agg(
        mean("price_amount").alias("market_avg_price"),
        F.min("price_amount").cast(MONEY).alias("market_min_price"),
        F.max("price_amount").cast(MONEY).alias("market_max_price"),
        F.size(F.collect_set("competitor_name")).cast("long").alias("competitors_count"),
    )


class MarketStream:
    """Keeps ``market_daily`` current from a rate-shop stream; table and checkpoint under ``state_root``."""

    def __init__(self, spark: SparkSession, state_root: str, source_system: str = DEFAULT_RATE_SOURCE):
        self.spark = spark
        self.table = UpdateLog(spark, f"{state_root}/tables/market_daily", MARKET_KEYS)
        self.checkpoint = f"{state_root}/checkpoint"
        self.source_system = source_system

    def market(self) -> DataFrame:
        """The current market row of each hotel, stay date and source."""
        nothing = market_daily(fact_competitor_rates(self.spark.createDataFrame([], COMPETITOR_RATES), self.source_system))
        return (self.table.current() or nothing).select(*nothing.columns)

    def run(self, rates_stream: DataFrame, timeout_s: float | None = None) -> None:
        """Drain the available input through the stateful aggregate into the stored table."""
        running = running_market(fact_competitor_rates(rates_stream, self.source_system))
        run_available(running.writeStream.outputMode("update").foreachBatch(self.table.append), self.checkpoint, timeout_s)


def stream_competitor_rates_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market statistics maintained from the rate-shop files as a stream, from a fresh state."""
    job = MarketStream(spark, new_run_dir(spark, "market-stream"))
    job.run(stream_table(spark, data_dir, "competitor_rates"))
    return job.market()
