"""Daily KPIs (room nights, revenue, ADR, occupancy, RevPAR) and their roll-ups.

Capacity drives the rows: every valid inventory day gets a KPI row, with zeros
when nothing was sold, and nights without a capacity row are not counted.

Plan shape: the nights are totalled per ``(hotel_id, stay_date)`` before the
join (map-side partial aggregation first), and the capacity side is keyed on
the same columns, so the join adds no exchange of its own. Roll-ups aggregate
the small daily table; ratios are always ratios of sums, rounded exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import month_start, weekday_num
from innsight.functions.money import MONEY, mean, ratio_or_zero, round_money

DAILY_KEYS = ["hotel_id", "stay_date"]


def nights_sold_per_day(nights: DataFrame) -> DataFrame:
    """Non-cancelled rooms and night revenue per hotel and stay date, all sources together."""
    return (
        nights.where(F.col("is_cancelled") == 0)
        .groupBy(*DAILY_KEYS)
        .agg(
            F.sum("rooms_booked").cast("long").alias("room_nights_sold"),
            F.sum("night_revenue_total").cast(MONEY).alias("room_revenue"),
        )
    )


def sold_per_day_from_totals(totals: DataFrame) -> DataFrame:
    """Rooms and revenue per hotel and day from finer night totals (``pace.night_totals``)."""
    return totals.groupBy(*DAILY_KEYS).agg(
        F.sum("add_rooms").cast("long").alias("room_nights_sold"),
        F.sum("add_revenue").cast(MONEY).alias("room_revenue"),
    )


def daily_performance(valid_inventory: DataFrame, nights: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """KPIs for every capacity day: rooms sold, revenue, ADR, occupancy and RevPAR.

    ADR is revenue over rooms sold; occupancy is 100 x rooms sold over available
    units and RevPAR revenue over available units, both 0 without capacity.
    Occupancy is not capped and the open flag is carried, not tested. ``sold``
    (rooms and revenue per hotel and day) may be given instead of computing it
    from ``nights``.
    """
    inv = valid_inventory.withColumnRenamed("inventory_date", "stay_date").withColumnRenamed(
        "inventory_date_key", "stay_date_key"
    )
    sold = nights_sold_per_day(nights) if sold is None else sold
    joined = inv.join(sold, DAILY_KEYS, "left")
    rooms = F.coalesce("room_nights_sold", F.lit(0)).cast("long")
    revenue = F.coalesce("room_revenue", F.lit(0)).cast(MONEY)
    return joined.select(
        "stay_date", "stay_date_key", "hotel_id", "hotel_name", "total_units", "ooo_units", "blocked_units",
        "closed_units", "maintenance_units", "available_units", "is_open",
        rooms.alias("room_nights_sold"),
        revenue.alias("room_revenue"),
        ratio_or_zero(revenue, rooms).alias("adr"),
        ratio_or_zero(rooms * 100, "available_units", num_scale=0).alias("occupancy_pct"),
        ratio_or_zero(revenue, "available_units").alias("revpar"),
    )


def executive_summary(daily: DataFrame) -> DataFrame:
    """One line per hotel: totals, weighted ADR, plain mean occupancy and RevPAR, period covered."""
    agg = daily.groupBy("hotel_id", "hotel_name").agg(
        F.count_distinct("stay_date").alias("days_in_scope"),
        F.sum("room_nights_sold").cast("long").alias("total_room_nights_sold"),
        F.sum("room_revenue").cast(MONEY).alias("total_room_revenue"),
        mean("occupancy_pct").alias("avg_occupancy_pct"),
        mean("revpar").alias("avg_revpar"),
        F.min("stay_date").alias("period_start"),
        F.max("stay_date").alias("period_end"),
    )
    return agg.select(
        "hotel_id", "hotel_name", "days_in_scope", "total_room_nights_sold",
        round_money("total_room_revenue").alias("total_room_revenue"),
        ratio_or_zero("total_room_revenue", "total_room_nights_sold").alias("adr"),
        "avg_occupancy_pct", "avg_revpar", "period_start", "period_end",
    )


def _kpi_sums(df: DataFrame, keys: list, extra: list | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(extra or []),
        F.sum("available_units").cast("long").alias("available_units_sum"),
        F.sum("room_nights_sold").cast("long").alias("room_nights_sold"),
        F.sum("room_revenue").cast(MONEY).alias("room_revenue"),
    )


def _kpi_ratios() -> list:
    return [
        ratio_or_zero("room_revenue", "room_nights_sold").alias("adr"),
        ratio_or_zero(F.col("room_nights_sold") * 100, "available_units_sum", num_scale=0).alias("occupancy_pct"),
        ratio_or_zero("room_revenue", "available_units_sum").alias("revpar"),
    ]


def monthly_hotel_kpis(daily: DataFrame) -> DataFrame:
    """Monthly occupancy, ADR and RevPAR per hotel, as ratios of monthly sums."""
    sums = _kpi_sums(daily, ["hotel_id", month_start("stay_date").alias("month")], [F.count(F.lit(1)).alias("days")])
    return sums.select("hotel_id", "month", "days", "available_units_sum", "room_nights_sold", "room_revenue",
                       *_kpi_ratios())


def weekday_performance(daily: DataFrame) -> DataFrame:
    """Occupancy, ADR and RevPAR per hotel and day of week (Monday = 1)."""
    sums = _kpi_sums(
        daily, ["hotel_id", weekday_num("stay_date").alias("day_of_week_num")], [F.count(F.lit(1)).alias("days")]
    )
    return sums.select("hotel_id", "day_of_week_num", "days", "available_units_sum", "room_nights_sold",
                       "room_revenue", *_kpi_ratios())


def portfolio_daily_kpis(daily: DataFrame) -> DataFrame:
    """Portfolio-wide daily KPIs; hotels weigh by their capacity and sales."""
    sums = _kpi_sums(daily, ["stay_date"], [F.count_distinct("hotel_id").alias("hotels")])
    return sums.select("stay_date", "hotels", "available_units_sum", "room_nights_sold", "room_revenue",
                       *_kpi_ratios())


def region_performance(daily: DataFrame, dim_hotel: DataFrame) -> DataFrame:
    """Monthly KPIs per hotel country and region; hotels missing from the dimension group under NULL.

    The hotel dimension is one row per hotel and is joined before the
    aggregate; Spark broadcasts it when its measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    hotels = dim_hotel.select("hotel_id", "country", "region")
    joined = daily.join(hotels, "hotel_id", "left")
    sums = _kpi_sums(
        joined, ["country", "region", month_start("stay_date").alias("month")],
        [F.count_distinct("hotel_id").alias("hotels")],
    )
    return sums.select("country", "region", "month", "hotels", "available_units_sum", "room_nights_sold",
                       "room_revenue", *_kpi_ratios())


def kpis_by_level_monthly(daily: DataFrame, dim_hotel: DataFrame) -> DataFrame:
    """Monthly KPIs of every hotel, region, country and the whole portfolio, in one table to drill down.

    Days are summed once, per hotel and month; grouping sets then add these few
    rows up at every level. Columns below a row's level are NULL, and so is a
    country or region that is not known, which forms a group of its own.
    """
    place = ["country", "region", "hotel_id"]
    hotels = _kpi_sums(
        daily.join(dim_hotel.select(*place), "hotel_id", "left"), [*place, month_start("stay_date").alias("month")]
    )
    levels = {"hotel": place, "region": place[:2], "country": place[:1], "portfolio": []}
    columns = [F.col(c) for c in [*place, "month"]]
    sums = hotels.groupingSets([[F.col(c) for c in [*kept, "month"]] for kept in levels.values()], *columns).agg(
        F.grouping_id().alias("left_out"),
        F.count(F.lit(1)).alias("hotels"),
        *[F.sum(c).cast("long").alias(c) for c in ("available_units_sum", "room_nights_sold")],
        F.sum("room_revenue").cast(MONEY).alias("room_revenue"),
    )
    # The grouping id has a bit for each column, the last one for the month: set where the column is summed over.
    level = F.element_at(F.create_map(*[F.lit(x) for n, name in enumerate(levels) for x in (2 * (2**n - 1), name)]), F.col("left_out").cast("int"))
    return sums.select(level.alias("level"), *place, "month", "hotels", "available_units_sum", "room_nights_sold",
                       "room_revenue", *_kpi_ratios())


def rolling_7day_kpis(daily: DataFrame) -> DataFrame:
    """Trailing seven-day KPIs per hotel and day; missing days are simply absent.

    A range frame over the day number (six days back to today) per hotel. The
    window partition is one hotel's calendar, a few thousand rows.
    """
    day = F.unix_date("stay_date")
    w = Window.partitionBy("hotel_id").orderBy(day).rangeBetween(-6, 0)
    df = daily.select(
        "hotel_id",
        "stay_date",
        F.count(F.lit(1)).over(w).alias("days_in_window"),
        F.sum("room_nights_sold").over(w).cast("long").alias("room_nights_7d"),
        F.sum("room_revenue").over(w).cast(MONEY).alias("room_revenue_7d"),
        F.sum("available_units").over(w).cast("long").alias("available_units_7d"),
    )
    return df.select(
        "hotel_id", "stay_date", "days_in_window", "room_nights_7d", "room_revenue_7d", "available_units_7d",
        ratio_or_zero(F.col("room_nights_7d") * 100, "available_units_7d", num_scale=0).alias("occupancy_pct_7d"),
        ratio_or_zero("room_revenue_7d", "room_nights_7d").alias("adr_7d"),
        ratio_or_zero("room_revenue_7d", "available_units_7d").alias("revpar_7d"),
    )


def hotel_revenue_ytd(daily: DataFrame) -> DataFrame:
    """Year-to-date sums and ratios per hotel and day (running sums within hotel and year)."""
    w = (
        Window.partitionBy("hotel_id", F.year("stay_date"))
        .orderBy("stay_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = daily.select(
        "hotel_id",
        "stay_date",
        F.sum("room_nights_sold").over(w).cast("long").alias("ytd_room_nights"),
        F.sum("room_revenue").over(w).cast(MONEY).alias("ytd_room_revenue"),
        F.sum("available_units").over(w).cast("long").alias("ytd_available_units"),
    )
    return df.select(
        "hotel_id", "stay_date", "ytd_room_nights", "ytd_room_revenue", "ytd_available_units",
        ratio_or_zero(F.col("ytd_room_nights") * 100, "ytd_available_units", num_scale=0).alias("ytd_occupancy_pct"),
        ratio_or_zero("ytd_room_revenue", "ytd_room_nights").alias("ytd_adr"),
    )


def overbooked_days(daily: DataFrame) -> DataFrame:
    """Hotel days with more room nights sold than units available."""
    return daily.where(F.col("room_nights_sold") > F.col("available_units")).select(
        "hotel_id", "stay_date", "available_units", "room_nights_sold",
        (F.col("room_nights_sold") - F.col("available_units")).cast("long").alias("overbooked_rooms"),
        "is_open",
    )


def closed_days_with_bookings(daily: DataFrame) -> DataFrame:
    """Days marked closed or without available units that still carry sold room nights."""
    return daily.where(
        (F.col("room_nights_sold") > 0) & ((F.col("is_open") == 0) | (F.col("available_units") <= 0))
    ).select("hotel_id", "stay_date", "is_open", "available_units", "closed_units", "room_nights_sold", "room_revenue")


def top_revpar_days(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` best days by RevPAR per hotel, earlier day first on ties.

    A ranking window per hotel; Spark's window-group limit keeps only the top
    rows of each partition while sorting.
    """
    w = Window.partitionBy("hotel_id").orderBy(F.desc("revpar"), F.asc("stay_date"))
    ranked = daily.select("hotel_id", "stay_date", "revpar", "occupancy_pct", "adr",
                          F.row_number().over(w).alias("day_rank"))
    return ranked.where(F.col("day_rank") <= top_n).select(
        "hotel_id", F.col("day_rank").cast("int"), "stay_date", "revpar", "occupancy_pct", "adr"
    )
