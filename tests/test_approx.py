"""Approximate aggregates stay within their stated error on large built groups."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from innsight.operators import market, production


def test_lead_time_percentiles_within_rank_tolerance(spark):
    # One hotel and channel with 200,000 made-up lead times, skewed toward short lead times.
    n = 200_000
    fact = spark.range(n).select(
        F.lit(1).cast("long").alias("hotel_id"), F.lit("Website").alias("channel_raw"),
        F.lit(0).alias("is_cancelled"), ((F.col("id") * 7919) % 1000 % ((F.col("id") % 400) + 1)).cast("int").alias("lead_time"),
    )
    row = production.approx_lead_time_percentiles(fact).first()
    values = sorted(r.lead_time for r in fact.select("lead_time").collect())
    tolerance = max(1, n // 100)
    for q, got in [(0.5, row.p50_lead_time), (0.9, row.p90_lead_time)]:
        exact_rank = next(i for i, v in enumerate(values, 1) if i >= q * n)
        lo, hi = values.index(got) + 1, n - values[::-1].index(got)
        assert lo - tolerance <= exact_rank <= hi + tolerance
    assert row.reservations == n


def test_distinct_guests_within_five_percent(spark):
    n = 50_000
    fact = spark.range(n).select(
        F.lit(1).cast("long").alias("hotel_id"), F.lit(dt.date(2025, 5, 3)).alias("checkin_date"),
        F.concat(F.lit("Guest "), (F.col("id") % 20_000).cast("string")).alias("guest_name"),
    )
    row = production.approx_distinct_guests(fact).first()
    assert row.reservations == n and abs(row.distinct_guests - 20_000) <= 1000


def test_price_quartiles_are_observed_values(spark):
    rates = spark.range(30_000).select(
        F.lit(1).cast("long").alias("hotel_id"), F.lit(dt.date(2025, 7, 1)).alias("stay_date"),
        ((F.col("id") % 997) + 50).cast("decimal(18,2)").alias("price_amount"),
    )
    row = market.approx_market_price_quantiles(rates).first()
    observed = {r[0] for r in rates.select("price_amount").distinct().collect()}
    assert {row.p25_price, row.p50_price, row.p75_price} <= observed
    assert row.p25_price <= row.p50_price <= row.p75_price and row.p50_price >= Decimal("500")


def _rank_ok(values, got, q):
    """True when ``got`` is a value of ``values`` whose rank is within tolerance of the exact q-quantile's rank."""
    values = sorted(values)
    n = len(values)
    tolerance = max(1, n // 100)
    exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
    if got not in values:
        return False
    lo, hi = values.index(got) + 1, n - values[::-1].index(got)
    return lo - tolerance <= exact_rank <= hi + tolerance


def test_approximate_queries_on_odd_rows(spark, odd_dir):
    from innsight.plans import jobs

    fact = jobs.fact_reservations(spark, odd_dir)
    live = fact.where("is_cancelled = 0 and lead_time is not null").select("hotel_id", "channel_raw", "lead_time")
    groups = {}
    for r in live.collect():
        groups.setdefault((r.hotel_id, r.channel_raw), []).append(r.lead_time)
    for r in jobs.approx_lead_time_percentiles(spark, odd_dir).collect():
        values = groups[(r.hotel_id, r.channel_raw)]
        assert r.reservations == len(values)
        assert _rank_ok(values, r.p50_lead_time, 0.5) and _rank_ok(values, r.p90_lead_time, 0.9)

    exact = {
        (r.hotel_id, r.month): r.n
        for r in fact.groupBy("hotel_id", F.trunc("checkin_date", "month").alias("month"))
        .agg(F.count_distinct("guest_name").alias("n")).collect()
    }
    for r in jobs.approx_distinct_guests(spark, odd_dir).collect():
        n = exact[(r.hotel_id, r.month)]
        assert abs(r.distinct_guests - n) <= (2 if n < 40 else 0.05 * n)

    rates = jobs.ingest_competitor_rates(spark, odd_dir).where("stay_date is not null")
    prices = {}
    for r in rates.select("hotel_id", F.trunc("stay_date", "month").alias("month"), "price_amount").collect():
        prices.setdefault((r.hotel_id, r.month), []).append(r.price_amount)
    for r in jobs.approx_market_price_quantiles(spark, odd_dir).collect():
        values = prices[(r.hotel_id, r.month)]
        assert r.observations == len(values)
        for q, got in [(0.25, r.p25_price), (0.5, r.p50_price), (0.75, r.p75_price)]:
            assert _rank_ok(values, got, q)
