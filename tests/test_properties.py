"""Laws the model must obey on real-shaped data, independent of any reference."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import compare
from innsight.plans import jobs
from innsight.plans.layers import Layers


@pytest.fixture(scope="module")
def layers(spark, small_dir):
    return Layers(spark, small_dir)


def test_nights_per_stay_equal_date_difference(layers):
    fact = layers.fact_reservations.where("checkout_date > checkin_date")
    counts = layers.fact_room_nights.groupBy("hotel_id", "source_system", "reservation_id").count()
    bad = fact.join(counts, ["hotel_id", "source_system", "reservation_id"], "left").where(
        F.coalesce("count", F.lit(0)) != F.datediff("checkout_date", "checkin_date")
    )
    assert bad.count() == 0


def test_on_the_books_gap_free_and_never_falling(layers):
    w = Window.partitionBy("hotel_id", "source_system", "stay_date").orderBy("snapshot_date")
    otb = layers.fact_otb_snapshots.select(
        "*", F.lag("snapshot_date").over(w).alias("prev_day"), F.lag("rooms_otb").over(w).alias("prev_rooms"),
        F.max("snapshot_date").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last"),
    )
    assert otb.where(F.datediff("snapshot_date", "prev_day") != 1).count() == 0
    assert otb.where(F.col("rooms_otb") < F.col("prev_rooms")).count() == 0
    assert otb.where(F.col("last") != F.col("stay_date")).count() == 0


def test_pickup_sums_to_last_snapshot(layers):
    sums = layers.pickup_daily.groupBy("hotel_id", "source_system", "stay_date").agg(
        F.sum("pickup_rooms").alias("p"), F.sum("pickup_revenue").alias("v")
    )
    last = layers.fact_otb_snapshots.where("snapshot_date = stay_date")
    bad = sums.join(last, ["hotel_id", "source_system", "stay_date"]).where(
        (F.col("p") != F.col("rooms_otb")) | (F.col("v") != F.col("revenue_otb"))
    )
    assert bad.count() == 0


def test_booking_curve_never_rises_with_days_out(spark, small_dir):
    curve = jobs.booking_curve_days_out(spark, small_dir)
    w = Window.partitionBy("hotel_id", "stay_date").orderBy("days_out")
    with_prev = curve.withColumn("prev", F.lag("rooms_otb").over(w))
    assert with_prev.where(F.col("rooms_otb") > F.col("prev")).count() == 0


def test_year_to_date_sums_never_fall(spark, small_dir):
    ytd = jobs.hotel_revenue_ytd(spark, small_dir)
    w = Window.partitionBy("hotel_id", F.year("stay_date")).orderBy("stay_date")
    with_prev = ytd.withColumn("prev", F.lag("ytd_room_nights").over(w))
    assert with_prev.where(F.col("ytd_room_nights") < F.col("prev")).count() == 0


def test_night_revenue_within_half_cent_per_night(layers):
    nights = layers.fact_room_nights.where("rooms_booked > 0 and stay_nights = datediff(checkout_date, checkin_date)")
    per_res = nights.groupBy("hotel_id", "source_system", "reservation_id").agg(
        F.sum("night_revenue_total").alias("spread"), F.first("room_revenue").alias("total"),
        F.count(F.lit(1)).alias("n"),
    )
    assert per_res.where(F.abs(F.col("spread") - F.col("total")) > F.col("n") * 0.005).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = compare.rows_of_spark(jobs.pricing_dashboard(spark, small_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = compare.rows_of_spark(jobs.pricing_dashboard(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert compare.diff(*one, *many) is None


def test_inventory_split_is_complete(spark, odd_dir):
    from innsight.operators import capacity
    from innsight.sources.readers import read_table

    inv = read_table(spark, odd_dir, "inventory_daily")
    kept = capacity.valid_inventory(inv).count()
    quarantined = capacity.inventory_key_violations(inv).count()
    assert kept + quarantined == inv.distinct().count()


def test_hotel_split_is_complete(spark, odd_dir):
    from innsight.operators import dimensions
    from innsight.sources.readers import read_table

    hotels = read_table(spark, odd_dir, "hotel_master")
    dim = dimensions.build_dim_hotel(hotels)
    assert dim.count() == dim.select("hotel_id").distinct().count()
    assert dim.count() + dimensions.hotel_master_violations(hotels).count() == hotels.distinct().count()


def test_inventory_builder_nets_outages(spark):
    import datetime as dt

    from innsight.operators import capacity

    # Made-up hotel with 10 units and two days of outages.
    hotels = spark.createDataFrame([(1, "Hotel One", 10)], "hotel_id bigint, hotel_name string, total_units int")
    outages = spark.createDataFrame(
        [(1, dt.date(2025, 1, 2), 1, 2, 0, 1), (1, dt.date(2025, 1, 3), 0, 0, 12, 0)],
        "hotel_id bigint, inventory_date date, ooo_units int, blocked_units int, closed_units int, maintenance_units int",
    )
    rows = capacity.build_inventory_daily(hotels, "2025-01-01", "2025-01-03", outages).orderBy("inventory_date").collect()
    assert [(r.available_units, r.is_open) for r in rows] == [(10, 1), (6, 1), (0, 0)]
    assert rows[0].inventory_date_key == 20250101
