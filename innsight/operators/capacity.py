"""Daily room capacity: key validation and outage reporting.

The capacity feed must hold one row per hotel and day. Identical repeats are
harmless and collapse; a day with two different rows is a key violation and
is quarantined whole rather than guessed at.

Validation is one hash aggregate on ``(hotel_id, inventory_date)``: distinct
rows are grouped with their count of distinct variants, so the kept rows and
the quarantined rows come from the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import date_key, month_start, parse_date
from innsight.functions.money import ratio_or_zero
from innsight.sources.schemas import INVENTORY_COLUMNS


def _distinct_rows(inventory: DataFrame) -> DataFrame:
    # Partition by the key once; the distinct and the per-key aggregate reuse it.
    return inventory.select(*INVENTORY_COLUMNS).repartition("hotel_id", "inventory_date").distinct()


def _variants(inventory: DataFrame) -> DataFrame:
    return _distinct_rows(inventory).groupBy("hotel_id", "inventory_date").agg(
        F.count(F.lit(1)).alias("rows_for_key"),
        F.max(F.struct(*INVENTORY_COLUMNS)).alias("row"),
    )


def valid_inventory(inventory: DataFrame) -> DataFrame:
    """One row per (hotel, day) whose rows agree; values are passed through unchanged."""
    return _variants(inventory).where(F.col("rows_for_key") == 1).select("row.*")


def inventory_key_violations(inventory: DataFrame) -> DataFrame:
    """Distinct rows of every (hotel, day) that carries conflicting values."""
    w = Window.partitionBy("hotel_id", "inventory_date")
    counted = _distinct_rows(inventory).select(*INVENTORY_COLUMNS, F.count(F.lit(1)).over(w).alias("rows_for_key"))
    return counted.where(F.col("rows_for_key") > 1)


def inventory_outage_summary(valid: DataFrame) -> DataFrame:
    """Unit-days lost to out-of-order, blocked, closed and maintenance rooms per hotel and month."""
    agg = valid.groupBy("hotel_id", month_start("inventory_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.when(F.col("is_open") == 1, 1).otherwise(0)).cast("long").alias("open_days"),
        *[
            F.sum(c).cast("long").alias(f"{c.replace('_units', '')}_unit_days")
            for c in ["total_units", "ooo_units", "blocked_units", "closed_units", "maintenance_units", "available_units"]
        ],
    )
    lost = (F.col("total_unit_days") - F.col("available_unit_days")) * 100
    return agg.select("*", ratio_or_zero(lost, "total_unit_days", num_scale=0).alias("lost_share_pct"))


# The outage feed's reasons and the capacity columns that count them.
OUTAGE_REASONS = {
    "out of order": "ooo_units", "blocked": "blocked_units", "closed": "closed_units", "maintenance": "maintenance_units",
}
OUTAGE_COLUMNS = list(OUTAGE_REASONS.values())


def outages_per_day(outages: DataFrame, start, end) -> DataFrame:
    """Rooms out of sale per hotel, day of ``[start, end]`` and reason, from a feed of outages.

    An outage without a last day goes on to ``end``. A room reported twice for a
    day and reason counts once; other reasons count nowhere.
    """
    reason = F.lower(F.trim("reason"))
    first = F.greatest("first_day", F.lit(parse_date(start)))
    last = F.least("last_day", F.lit(parse_date(end)))  # skips a NULL
    rooms = (
        outages.where(reason.isin(list(OUTAGE_REASONS)) & (first <= last) & F.coalesce(F.col("first_day") <= F.col("last_day"), F.lit(True)))
        .select("hotel_id", "room_number", reason.alias("reason"), F.explode(F.sequence(first, last)).alias("inventory_date"))
        .distinct()
    )
    return rooms.groupBy("hotel_id", "inventory_date").agg(
        *[F.count_if(F.col("reason") == name).cast("int").alias(column) for name, column in OUTAGE_REASONS.items()]
    )


def checked_inventory(built: DataFrame, delivered: DataFrame) -> DataFrame:
    """Add ``inventory_check``: whether the delivered row of the day is equal, different or missing."""
    compared = ["total_units", *OUTAGE_COLUMNS, "available_units", "is_open"]
    feed = delivered.select("hotel_id", "inventory_date", F.struct(*compared).alias("delivered"))
    check = F.when(F.col("delivered").isNull(), "missing").when(F.col("delivered") == F.struct(*compared), "equal")
    return built.join(feed, ["hotel_id", "inventory_date"], "left").select(
        *[built[c] for c in INVENTORY_COLUMNS], check.otherwise("different").alias("inventory_check")
    )


def build_inventory_daily(hotels: DataFrame, start, end, outages: DataFrame | None = None) -> DataFrame:
    """Daily capacity built from hotel unit counts and optional per-day outages.

    Each hotel row generates its own days in ``[start, end]`` (a bounded
    ``sequence`` per hotel, no cross join); outages, keyed by hotel and day,
    are left-joined and default to 0. Available units are the total minus all
    outages, never below 0, and a day is open when any unit is available.
    """
    days = hotels.select(
        "hotel_id",
        "hotel_name",
        F.col("total_units").cast("int").alias("total_units"),
        F.explode(F.sequence(F.lit(parse_date(start)), F.lit(parse_date(end)))).alias("inventory_date"),
    )
    if outages is not None:
        days = days.join(outages.select("hotel_id", "inventory_date", *OUTAGE_COLUMNS), ["hotel_id", "inventory_date"], "left")
    else:
        days = days.select("*", *[F.lit(None).cast("int").alias(c) for c in OUTAGE_COLUMNS])
    lost = sum((F.coalesce(F.col(c), F.lit(0)) for c in OUTAGE_COLUMNS), F.lit(0))
    available = F.greatest(F.coalesce("total_units", F.lit(0)) - lost, F.lit(0)).cast("int")
    return days.select(
        "inventory_date",
        date_key("inventory_date").alias("inventory_date_key"),
        "hotel_id",
        "hotel_name",
        "total_units",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in OUTAGE_COLUMNS],
        available.alias("available_units"),
        (available > 0).cast("int").alias("is_open"),
    )
