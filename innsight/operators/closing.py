"""Month-end closing: what each hotel's month looked like when it ended, and what changed since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import month_start, utc_day
from innsight.functions.money import MONEY
from innsight.operators.facts import nights_of_versions


def month_figures(versions: DataFrame, last_day: dt.date) -> DataFrame:
    """Room nights and revenue per hotel and ended month: at month end (``closed_``) and now (``current_``).

    ``versions`` has every version of each reservation: the staging columns and
    ``version_ts``. A month has ended when the next one began on or before
    ``last_day``, the last day that has data. A version's nights are added when
    it arrives and taken off when the next one replaces it, so one sum gives the
    state at any moment without rebuilding the tables for each month.
    """
    order = Window.partitionBy("hotel_id", "source_system", "reservation_id").orderBy("version_ts")
    replaced = versions.withColumn("version_ts", F.lead("version_ts").over(order)).where("version_ts IS NOT NULL")
    added = nights_of_versions(versions).withColumn("sign", F.lit(1))
    events = added.unionByName(nights_of_versions(replaced).withColumn("sign", F.lit(-1))).where("is_cancelled = 0")
    month = month_start("stay_date")
    next_month = F.add_months(month, 1)
    in_time = utc_day("version_ts") < next_month
    values = {"nights": F.col("sign"), "room_nights": F.col("sign") * F.col("rooms_booked"), "revenue": F.col("sign") * F.col("night_revenue_total")}
    sums = [
        F.sum(value if state == "current" else F.when(in_time, value).otherwise(0)).cast(MONEY if name == "revenue" else "long").alias(f"{state}_{name}")
        for state in ("closed", "current") for name, value in values.items()
    ]
    ended = events.where(next_month <= F.lit(last_day)).groupBy("hotel_id", month.alias("month")).agg(*sums)
    return ended.where("closed_nights > 0 OR current_nights > 0").drop("closed_nights", "current_nights")


def with_late_changes(closed: DataFrame, current: DataFrame) -> DataFrame:
    """Set the stored figures of closed months beside the current ones; 0 where a side has none."""
    both = closed.join(current, ["hotel_id", "month"], "full").select(
        "hotel_id", "month",
        *[F.coalesce(c, F.lit(0)).cast(MONEY if c.endswith("revenue") else "long").alias(c)
          for c in ("closed_room_nights", "closed_revenue", "current_room_nights", "current_revenue")],
    )
    return both.select(
        "*",
        (F.col("current_room_nights") - F.col("closed_room_nights")).alias("late_room_nights"),
        (F.col("current_revenue") - F.col("closed_revenue")).cast(MONEY).alias("late_revenue"),
    )
