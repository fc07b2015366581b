"""Shape of the physical plans: no Python in the hot path, and no needless exchanges or joins."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from innsight.functions.money import MONEY, per_unit
from innsight.operators import staging
from innsight.operators.facts import fact_room_nights
from innsight.plans import jobs
from innsight.plans.incremental import within_days
from innsight.plans.layers import Layers
from innsight.sources.readers import read_table

ALL_BATCH_JOBS = [
    "load_pms_export", "stg_reservations", "fact_room_nights", "fact_otb_snapshots", "pickup_daily",
    "daily_performance", "market_daily", "pricing_dashboard", "channel_production_monthly", "booking_curve_days_out",
    "rate_position_daily", "top_revpar_days", "report_revenue_by_channel", "approx_lead_time_percentiles",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def result(spark, data_dir, name):
    """The DataFrame of a job, for stored layers before they are written."""
    layers = Layers(spark, data_dir)
    return getattr(layers, name) if hasattr(Layers, name) else getattr(jobs, name)(spark, data_dir)


@pytest.mark.parametrize("name", ALL_BATCH_JOBS)
def test_no_python_in_plan(spark, small_dir, name):
    plan = plan_of(result(spark, small_dir, name))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_export_collapse_shuffles_once_by_reservation(spark, small_dir):
    plan = plan_of(result(spark, small_dir, "load_pms_export"))
    hashed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(hashed) == 1 and "hotel_id" in hashed[0] and "reservation_id" in hashed[0]


def test_on_the_books_has_no_join(spark, small_dir):
    plan = plan_of(result(spark, small_dir, "fact_otb_snapshots"))
    assert "Join" not in plan
    assert "Generate" in plan


def test_pickup_has_no_self_join(spark, small_dir):
    assert "Join" not in plan_of(result(spark, small_dir, "pickup_daily"))


def test_dashboard_joins_nothing_back(spark, small_dir):
    plan = plan_of(result(spark, small_dir, "pricing_dashboard"))
    assert len(re.findall(r"(?:Sort|Broadcast)\w*Join", plan)) == 3  # nights sold, pickup, calendar


def test_second_feed_is_pruned(spark, small_dir):
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan_of(result(spark, small_dir, "report_adr")))
    assert len(scans) == 2 and all(len(columns.split(",")) <= 16 for columns in scans)


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(result(spark, small_dir, "ingest_competitor_rates"))
    assert "PushedFilters: [IsNotNull(shopper_date), IsNotNull(stay_date), IsNotNull(price_amount)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(result(spark, small_dir, "market_daily"))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    columns = {c.split("#")[0] for c in scanned.split(",")}
    assert columns == {"shopper_date", "stay_date", "hotel_id", "competitor_name", "price_amount"}


def test_a_merge_reads_only_the_time_ranges_of_its_days(spark, small_dir):
    days = [dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 5, 9)]
    lines = read_table(spark, small_dir, "pms_export_lines").where(within_days("exported_at", days))
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan_of(staging.typed_export_lines(lines)))[1]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert pushed.count("GreaterThanOrEqual(exported_at,2025-0") == 2 and pushed.count("LessThan(exported_at,2025-0") == 2


def test_night_revenue_is_divided_once_per_stay(spark, small_dir):
    stays = spark.createDataFrame([], Layers(spark, small_dir).fact_reservations.schema)
    nights = fact_room_nights(stays).select("stay_date", "night_revenue_total", "night_revenue_per_unit")
    per_night, per_stay = nights._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")
    assert "CASE WHEN" not in per_night and "CASE WHEN" in per_stay


def test_amount_per_unit_is_exact(spark):
    cases = [("0.05", 2, "0.03"), ("-0.05", 2, "-0.03"), ("1.00", 3, "0.33"), ("10.01", 2, "5.01"), ("9999999999999999.99", 2**31 - 1, "4656612.88"), ("5.00", 0, "0.00"), ("5.00", -1, "0.00"), ("5.00", None, "0.00"), (None, 2, None)]
    rows = spark.createDataFrame([(a, n, e) for a, n, e in cases], "amount string, units long, expected string")
    found = rows.select(per_unit(F.col("amount").cast(MONEY), "units").cast("string").alias("found"), "expected").collect()
    assert [r.found for r in found] == [r.expected for r in found]
