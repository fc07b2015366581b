"""Competitor market: statistics, latest prices, rate position and feed coverage.

A hotel's market is at most a handful of competitors shopped up to half a year
ahead, so every group here (hotel and stay date, or hotel and month) is small;
all aggregates are hash aggregates with map-side partial steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import month_start
from innsight.functions.money import MONEY, mean, ratio, round_money
from innsight.functions.parse import iso_prefix_date
from innsight.functions.text import blank_to_null

MARKET_KEYS = ["stay_date", "stay_date_key", "hotel_id", "source_system"]


def _price_statistics(rates: DataFrame, keys: list[str]) -> DataFrame:
    return rates.groupBy(*keys).agg(
        mean("price_amount").alias("market_avg_price"),
        F.min("price_amount").cast(MONEY).alias("market_min_price"),
        F.max("price_amount").cast(MONEY).alias("market_max_price"),
        F.count_distinct("competitor_name").alias("competitors_count"),
    )


def market_daily(rates: DataFrame) -> DataFrame:
    """Mean, lowest and highest competitor price and number of competitors per hotel and stay date.

    All shop dates, room types, boards, currencies and availability states are
    pooled, and repeated observations all count in the mean. Competitor names
    compare exactly.
    """
    return _price_statistics(rates, MARKET_KEYS)


def market_daily_by_room_type(rates: DataFrame, room_types: DataFrame, boards: DataFrame) -> DataFrame:
    """The statistics of ``market_daily`` for each room type and board, so that like meets like.

    Labels must equal those of the lookups exactly; prices under any other
    label stay in, as ``Unknown``.
    """
    coded = (
        rates.join(room_types, F.col("room_type_raw") == F.col("room_type_label"), "left")
        .join(boards, F.col("board_raw") == F.col("board_label"), "left")
        .fillna("Unknown", ["room_type_code", "board_code"])
    )
    keys = ["stay_date", "stay_date_key", "hotel_id", "source_system", "room_type_code", "board_code"]
    return _price_statistics(coded, keys)


def latest_competitor_rates(rates: DataFrame) -> DataFrame:
    """Each competitor's latest shop per hotel and stay date: its lowest price that day.

    Two aggregates: per shop day the lowest price and the number of
    observations, then per competitor the row of the latest shop day. The
    first is keyed on a superset of the second's keys, and both have map-side
    partial steps.
    """
    dated = rates.where(F.col("shopper_date").isNotNull() & F.col("stay_date").isNotNull())
    keys = ["hotel_id", "stay_date", "competitor_name"]
    per_day = dated.groupBy(*keys, "shopper_date").agg(
        F.min("price_amount").alias("price_amount"), F.count(F.lit(1)).alias("observations_on_date")
    )
    latest = per_day.groupBy(*keys).agg(
        F.max_by(F.struct("shopper_date", "price_amount", "observations_on_date"), "shopper_date").alias("l")
    )
    return latest.select(*keys, "l.shopper_date", F.col("l.price_amount").cast(MONEY).alias("price_amount"),
                         "l.observations_on_date")


def market_daily_latest_shop(latest: DataFrame) -> DataFrame:
    """Market statistics from each competitor's latest price only; each competitor weighs once."""
    return latest.groupBy("hotel_id", "stay_date").agg(
        mean("price_amount").alias("market_avg_price"),
        F.min("price_amount").alias("market_min_price"),
        F.max("price_amount").alias("market_max_price"),
        F.count(F.lit(1)).alias("competitors_count"),
    )


def rate_parity_daily(published: DataFrame, latest: DataFrame) -> DataFrame:
    """The hotel's own public price against each competitor's latest one, per stay date.

    The last published price counts; where it is NULL the night is off sale and
    has no row. A competitor at the same price does not undercut.
    """
    own = published.groupBy("hotel_id", "stay_date").agg(
        round_money(F.max_by("price_amount", "published_at")).alias("own_price")
    )
    gap = F.col("price_amount") - F.col("own_price")
    return own.where("own_price IS NOT NULL").join(latest, ["hotel_id", "stay_date"]).select(
        "hotel_id", "stay_date", "competitor_name", "shopper_date", "own_price",
        F.col("price_amount").alias("competitor_price"),
        gap.cast(MONEY).alias("price_gap"),
        (gap < 0).cast("int").alias("is_undercut"),
    )


def rate_position_daily(daily: DataFrame, latest: DataFrame) -> DataFrame:
    """Rank of the hotel's achieved ADR among its competitors' latest prices, per day.

    The competitor prices are aggregated per (hotel, day) against the ADR in a
    single join-then-aggregate; rank 1 means the hotel is the cheapest, and
    equal prices do not push it down.
    """
    sold = daily.where(F.col("adr") > 0).select("hotel_id", "stay_date", "adr")
    joined = sold.join(latest.select("hotel_id", "stay_date", "price_amount"), ["hotel_id", "stay_date"])
    agg = joined.groupBy("hotel_id", "stay_date", "adr").agg(
        F.count(F.lit(1)).alias("competitors"),
        F.sum(F.when(F.col("price_amount") < F.col("adr"), 1).otherwise(0)).cast("long").alias("cheaper_competitors"),
        F.sum("price_amount").alias("_sum"),
    )
    # price index = 100 * adr / (sum / n) = 100 * adr * n / sum
    return agg.select(
        "hotel_id", "stay_date", "adr", "competitors", "cheaper_competitors",
        (F.col("cheaper_competitors") + 1).cast("long").alias("price_rank"),
        ratio(F.col("adr") * F.col("competitors") * 100, "_sum", num_scale=2, den_scale=2).alias("price_index"),
    )


def competitor_price_index_monthly(rates: DataFrame) -> DataFrame:
    """Each competitor's mean price per hotel market and stay month, indexed to the market mean.

    Competitor sums are computed once; the market totals come from summing
    those per (hotel, month), then a join on the small per-month table.
    """
    dated = rates.where(F.col("stay_date").isNotNull()).withColumn("month", month_start("stay_date"))
    per_comp = dated.groupBy("hotel_id", "competitor_name", "month").agg(
        F.count(F.lit(1)).alias("observations"), F.sum("price_amount").alias("_sum")
    )
    per_market = per_comp.groupBy("hotel_id", "month").agg(
        F.sum("observations").alias("_mn"), F.sum("_sum").alias("_msum")
    )
    joined = per_comp.join(per_market, ["hotel_id", "month"])
    # index = 100 * (sum / n) / (msum / mn) = 100 * sum * mn / (n * msum)
    return joined.select(
        "hotel_id", "competitor_name", "month", "observations",
        ratio("_sum", "observations").alias("avg_price"),
        ratio("_msum", "_mn").alias("market_avg_price"),
        ratio(F.col("_sum") * F.col("_mn") * 100, F.col("observations") * F.col("_msum"), num_scale=2,
              den_scale=2).alias("price_index"),
    )


def rate_shop_coverage(raw_rates: DataFrame) -> DataFrame:
    """Usable rate-shop data per hotel and shop day, from every raw observation."""
    df = raw_rates.select(
        "hotel_id",
        iso_prefix_date("shopper_date").alias("shop_day"),
        "price_amount",
        blank_to_null("competitor_name").alias("competitor"),
        iso_prefix_date("stay_date").alias("stay_day"),
    )
    return df.groupBy("hotel_id", "shop_day").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("price_amount").alias("priced"),
        F.count_distinct("competitor").alias("competitors"),
        F.count_distinct("stay_day").alias("stay_dates"),
    )


def approx_market_price_quantiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of competitor prices per hotel market and stay month.

    ``percentile_approx`` keeps a bounded sketch per group, so the cost does
    not grow with the group; with the default accuracy the rank error is at
    most 1/10000 of the group.
    """
    dated = rates.where(F.col("stay_date").isNotNull())
    q = F.percentile_approx("price_amount", [0.25, 0.5, 0.75], accuracy)
    agg = dated.groupBy("hotel_id", month_start("stay_date").alias("month")).agg(
        F.count(F.lit(1)).alias("observations"), q.alias("q")
    )
    return agg.select(
        "hotel_id", "month", "observations",
        *[F.col("q")[i].cast(MONEY).alias(n) for i, n in enumerate(["p25_price", "p50_price", "p75_price"])],
    )


def market_price_at_booking(nights: DataFrame, rates: DataFrame) -> DataFrame:
    """Each sold night's price beside the mean of the competitor prices known on the day it was booked.

    Of each competitor, the lowest price of its last shop day up to the booking
    counts. A shop day changes the sum of the known prices by a difference to
    the competitor's previous shop, so running sums over the shops and the
    bookings of a stay date give what was known at each booking, without
    joining nights to earlier shops.
    """
    market = ["hotel_id", "stay_date"]
    shops = rates.groupBy(*market, "competitor_name", "shopper_date").agg(F.min("price_amount").alias("price"))
    previous = F.lag("price").over(Window.partitionBy(*market, "competitor_name").orderBy("shopper_date"))
    changes = shops.where("shopper_date IS NOT NULL").select(
        *market,
        F.col("shopper_date").alias("day"),
        F.lit(0).alias("is_night"),
        (F.col("price") - F.coalesce(previous, F.lit(0))).alias("price_change"),
        F.when(previous.isNull(), 1).otherwise(0).alias("new_competitor"),
    )
    sold = nights.where("is_cancelled = 0 AND booking_date IS NOT NULL").select(
        *market,
        F.col("booking_date").alias("day"),
        F.lit(1).alias("is_night"),
        "source_system",
        "reservation_id",
        F.col("night_revenue_per_unit").cast(MONEY).alias("own_price"),
    )
    so_far = Window.partitionBy(*market).orderBy("day", "is_night")
    known = changes.unionByName(sold, allowMissingColumns=True).select(
        "*",
        F.sum("price_change").over(so_far).alias("prices"),
        F.coalesce(F.sum("new_competitor").over(so_far), F.lit(0)).alias("competitors_count"),
        F.max(F.when(F.col("is_night") == 0, F.col("day"))).over(so_far).alias("last_shop_date"),
    )
    market_price = ratio("prices", "competitors_count")
    return known.where("is_night = 1").select(
        "hotel_id", "source_system", "reservation_id", "stay_date", F.col("day").alias("booking_date"), "own_price",
        "competitors_count", "last_shop_date", market_price.alias("market_price"),
        (F.col("own_price") - market_price).cast(MONEY).alias("price_gap"),
    )
