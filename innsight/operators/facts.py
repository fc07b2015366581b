"""Fact tables: conformed reservations, room nights and competitor rates.

None of these needs a shuffle: each is a projection, filter or ``explode`` of
its input, so they fuse into the stage that produced the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.dates import date_key
from innsight.functions.money import per_unit, round_money
from innsight.functions.parse import iso_prefix_date
from innsight.functions.text import default_label, is_blank
from innsight.sources.schemas import STAGING_COLUMNS

# Lower-cased, trimmed status spellings (English and Italian) and their canonical status.
STATUS_SYNONYMS = {
    "Cancelled": ["cancelled", "canceled", "annullata", "annullato"],
    "Confirmed": ["confirmed", "confermata", "ok"],
    "Option": ["option", "opzione"],
    "No-show": ["no show", "noshow", "no-show"],
}
OTHER_STATUS = "Other"
DEFAULT_RATE_SOURCE = "Expedia"


def canonical_status(c) -> F.Column:
    """Canonical reservation status; anything unrecognised, or NULL, is ``Other``."""
    s = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    expr = None
    for status, spellings in STATUS_SYNONYMS.items():
        cond = s.isin(spellings)
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr.otherwise(F.lit(OTHER_STATUS))


def fact_reservations(stg: DataFrame) -> DataFrame:
    """Conform staging rows: canonical status, date keys, zero-filled measures, lead time.

    Counts are zero-filled; money columns are zero-filled and rounded to cents;
    ``room_daily_price`` is left as staged. ``lead_time`` is the days from
    booking to check-in, NULL when negative or when a date is missing.
    """
    df = stg.where(~is_blank("reservation_id"))
    status = canonical_status("reservation_status")
    lead = F.datediff("checkin_date", "booking_date")
    count_cols = ["rooms_booked", "stay_nights", "adults", "teens", "children", "guest_count"]
    money_cols = ["room_revenue", "city_tax_amount", "extras_amount", "total_amount", "paid_amount"]
    out = []
    for c in STAGING_COLUMNS:
        if c == "reservation_status":
            out.append(status.alias(c))
        elif c in ("booking_date", "cancellation_date", "checkin_date", "checkout_date"):
            out += [F.col(c), date_key(c).alias(f"{c}_key")]
        elif c in count_cols:
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c))
        elif c in money_cols:
            out.append(round_money(F.coalesce(F.col(c), F.lit(0))).alias(c))
        else:
            out.append(F.col(c))
    out.append(F.when(lead >= 0, lead).cast("int").alias("lead_time"))
    out.append(F.when(status == "Cancelled", 1).otherwise(0).alias("is_cancelled"))
    return df.select(*out)


NIGHT_COLUMNS = [
    "hotel_id", "source_system", "reservation_id", "booking_date", "booking_date_key", "checkin_date",
    "checkout_date", "reservation_status", "channel_raw", "segment_raw", "rate_plan", "board_code",
    "policy_name", "adults", "teens", "children", "guest_count", "rooms_booked", "stay_nights",
    "room_revenue", "total_amount", "paid_amount", "is_cancelled",
]


def fact_room_nights(fact: DataFrame) -> DataFrame:
    """One row per reservation and night in ``[checkin, checkout)``; cancelled stays are kept, flagged.

    Night revenue is room revenue over the reported ``stay_nights`` (and over
    rooms for the per-unit figure), each rounded once to cents; remainders are
    not redistributed. Whole-stay amounts repeat on every night, so they must
    never be summed over nights. Stays without both dates or with check-out not
    after check-in produce no rows.
    """
    valid = fact.where(
        F.col("checkin_date").isNotNull()
        & F.col("checkout_date").isNotNull()
        & (F.col("checkout_date") > F.col("checkin_date"))
    )
    units = F.when(F.col("rooms_booked") > 0, F.greatest("stay_nights", F.lit(0)).cast("long") * F.col("rooms_booked"))
    # Equal on every night of a stay, so they are worked out once per stay.
    stays = valid.select(
        *NIGHT_COLUMNS,
        per_unit("room_revenue", "stay_nights").alias("night_revenue_total"),
        per_unit("room_revenue", units).alias("night_revenue_per_unit"),
    )
    nights = stays.select("*", F.explode(F.sequence("checkin_date", F.date_sub("checkout_date", 1))).alias("stay_date"))
    return nights.select(
        *NIGHT_COLUMNS,
        "stay_date",
        date_key("stay_date").alias("stay_date_key"),
        "night_revenue_total",
        "night_revenue_per_unit",
        (F.col("stay_date") == F.col("checkin_date")).cast("int").alias("is_arrival_night"),
        (F.col("stay_date") == F.date_sub("checkout_date", 1)).cast("int").alias("is_last_night"),
    )


def nights_of_versions(versions: DataFrame) -> DataFrame:
    """Room nights of several versions of each reservation, each with its ``version_ts``.

    ``versions`` has the staging columns and ``version_ts``. The facts are built
    row by row, so the version travels in front of the reservation id.
    """
    version = F.unix_micros("version_ts").cast("string")
    nights = fact_room_nights(fact_reservations(versions.withColumn("reservation_id", F.concat(version, F.lit("|"), "reservation_id"))))
    split = {
        "reservation_id": F.expr("substring(reservation_id, locate('|', reservation_id) + 1)"),
        "version_ts": F.timestamp_micros(F.substring_index("reservation_id", "|", 1).cast("long")),
    }
    return nights.withColumns(split)


def fact_competitor_rates(rates: DataFrame, source_system: str = DEFAULT_RATE_SOURCE) -> DataFrame:
    """Clean rate-shop observations into the rate fact.

    Keeps rows whose two date texts and price are present and whose competitor
    name is not blank; repeats are kept. Dates are typed from their first ten
    characters (so text that passes the filter but is not a date becomes NULL),
    labels are trimmed with ``Unknown`` or ``EUR`` for blanks, and prices are
    rounded to cents.
    """
    kept = rates.where(
        F.col("shopper_date").isNotNull()
        & F.col("stay_date").isNotNull()
        & F.col("price_amount").isNotNull()
        & ~is_blank("competitor_name")
    )
    shop = iso_prefix_date("shopper_date")
    stay = iso_prefix_date("stay_date")
    return kept.select(
        "hotel_id",
        F.lit(source_system).alias("source_system"),
        shop.alias("shopper_date"),
        date_key(shop).alias("shopper_date_key"),
        stay.alias("stay_date"),
        date_key(stay).alias("stay_date_key"),
        F.trim("competitor_name").alias("competitor_name"),
        default_label("room_type_raw", "Unknown").alias("room_type_raw"),
        default_label("board_raw", "Unknown").alias("board_raw"),
        default_label("cancellation_policy_raw", "Unknown").alias("cancellation_policy_raw"),
        round_money("price_amount").alias("price_amount"),
        default_label("currency_code", "EUR").alias("currency_code"),
        default_label("availability_status", "Unknown").alias("availability_status"),
    )
