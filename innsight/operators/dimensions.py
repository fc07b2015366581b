"""Dimensions: calendar, hotel master, market pairs and rate plans.

The calendar is generated from a day count (``spark.range``), so its size is
known before it is built; that bound is what makes it safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions.dates import (
    date_key,
    day_name_it,
    month_name_it,
    parse_date,
    week_of_year_monday,
    weekday_num,
)
from innsight.sources.schemas import HOTEL_MASTER

DEFAULT_CALENDAR_START = "2024-01-01"
DEFAULT_CALENDAR_END = "2030-12-31"
HOTEL_DEFAULTS = {"currency_code": "EUR", "is_active": 1}


def calendar_days(start: dt.date | str, end: dt.date | str) -> int:
    """Number of days in ``[start, end]``: the calendar's row count."""
    return (parse_date(end) - parse_date(start)).days + 1


def generate_date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day in ``[start, end]`` as ``full_date``."""
    first = parse_date(start)
    n = max(calendar_days(first, end), 0)
    return spark.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("full_date"))


def dim_date(
    spark: SparkSession, start: dt.date | str = DEFAULT_CALENDAR_START, end: dt.date | str = DEFAULT_CALENDAR_END
) -> DataFrame:
    """Calendar with keys, Italian names, ``%W`` week number, quarter and flags."""
    d = F.col("full_date")
    return generate_date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("int").alias("year_num"),
        F.month(d).cast("int").alias("month_num"),
        month_name_it(d).alias("month_name_it"),
        F.quarter(d).cast("int").alias("quarter_num"),
        week_of_year_monday(d).alias("week_num"),
        F.dayofmonth(d).cast("int").alias("day_num"),
        day_name_it(d).alias("day_name_it"),
        weekday_num(d).alias("day_of_week_num"),
        (F.weekday(d) >= 5).cast("int").alias("is_weekend"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
        (d == F.last_day(d)).cast("int").alias("is_month_end"),
    )


def _with_hotel_defaults(hotels: DataFrame) -> DataFrame:
    """Add the defaulted columns only when the input lacks them; present values are kept, NULL included."""
    cols = []
    for f in HOTEL_MASTER.fields:
        if f.name in hotels.columns:
            cols.append(F.col(f.name).cast(f.dataType))
        elif f.name in HOTEL_DEFAULTS:
            cols.append(F.lit(HOTEL_DEFAULTS[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return hotels.select(*cols)


def _classified_hotels(hotels: DataFrame) -> DataFrame:
    """Distinct master rows with the reason each would be rejected (NULL when accepted)."""
    distinct = _with_hotel_defaults(hotels).repartition("hotel_id").distinct()
    w = Window.partitionBy("hotel_id")
    counted = distinct.withColumn("_rows", F.count(F.lit(1)).over(w))
    reason = (
        F.when(F.col("_rows") > 1, F.lit("duplicate_id"))
        .when(F.col("hotel_name").isNull(), F.lit("missing_name"))
        .when(F.col("total_units").isNull(), F.lit("missing_units"))
    )
    return counted.withColumn("reason", reason).drop("_rows")


def build_dim_hotel(hotels: DataFrame) -> DataFrame:
    """Hotel dimension: one row per hotel id with a name and a unit count.

    Identical rows collapse; an id with conflicting rows, or whose row lacks a
    name or unit count, is left out (see ``hotel_master_violations``).
    """
    return _classified_hotels(hotels).where(F.col("reason").isNull()).drop("reason")


def hotel_master_violations(hotels: DataFrame) -> DataFrame:
    """Distinct hotel master rows rejected by the dimension, with the reason."""
    return _classified_hotels(hotels).where(F.col("reason").isNotNull())


def dim_market(stg: DataFrame) -> DataFrame:
    """Distinct (channel, segment) pairs as staged; NULL is a value."""
    return stg.select(F.col("channel_raw").alias("market_source"), F.col("segment_raw").alias("market_segment")).distinct()


def dim_rate_plan(stg: DataFrame) -> DataFrame:
    """Distinct rate plan codes as staged; NULL appears once."""
    return stg.select(F.col("rate_plan").alias("rate_plan_code")).distinct()
