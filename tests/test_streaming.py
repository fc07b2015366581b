"""Streams reproduce the batch results, survive restarts, and ignore late or re-landed files."""

import datetime as dt
import os

from pyspark.sql import functions as F

import compare
from builders import export_rows, land, second_pms, three_day_exports
from innsight.functions.dates import utc_day
from innsight.operators import facts, market, staging
from innsight.sources.readers import read_table
from innsight.streaming.alerts import BookingAlertStream, hourly_bookings, in_time, with_hour
from innsight.streaming.booking_history import BookingHistoryStream
from innsight.streaming.market import MarketStream
from innsight.streaming.sources import exported_versions, stream_table
from innsight.streaming.staging import StagingStream

UTC = dt.timezone.utc


def by_day(df, ts):
    days = sorted(r.d for r in df.select(utc_day(ts).alias("d")).distinct().collect())
    return [df.where(utc_day(ts) == d) for d in days]


def late_older_version(spark):
    """A made-up export of R1 written before its later versions, landing after them."""
    return export_rows(spark, [{
        "code": "R1", "status": "Confirmed", "created": "01/03/2025 09:00", "date_from": "10/03/2025",
        "date_to": "15/03/2025", "nights": "5", "agency": "Phone", "row_type": "ROOM", "price": "999,00",
        "export_file": "f0", "file_line": 2, "exported_at": dt.datetime(2025, 3, 1, 1, 0, tzinfo=UTC),
    }])


def test_staging_stream_restart_late_and_repeated_files(spark, scratch_dir):
    lines, staged = three_day_exports(spark), second_pms(spark)
    landing = os.path.join(scratch_dir, "landing")
    days = by_day(lines, "exported_at")
    land(days[0], landing, "pms_export_lines-01.parquet", scratch_dir)
    land(days[1], landing, "pms_export_lines-02.parquet", scratch_dir)
    land(staged, landing, "staged_reservations-01.parquet", scratch_dir)
    state = os.path.join(scratch_dir, "state")
    first = StagingStream(spark, state)
    first.run_exports(stream_table(spark, landing, "pms_export_lines", max_files_per_trigger=1))
    first.run_second(stream_table(spark, landing, "staged_reservations"))

    land(days[2], landing, "pms_export_lines-03.parquet", scratch_dir)
    land(days[0], landing, "pms_export_lines-04-repeat.parquet", scratch_dir)
    land(late_older_version(spark), landing, "pms_export_lines-05-late.parquet", scratch_dir)
    restarted = StagingStream(spark, state)
    restarted.run_exports(stream_table(spark, landing, "pms_export_lines", max_files_per_trigger=1))
    restarted.run_second(stream_table(spark, landing, "staged_reservations"))

    all_lines = lines.unionByName(days[0]).unionByName(late_older_version(spark))
    expected = staging.stg_reservations(
        staging.collapse_export(staging.typed_export_lines(all_lines)), staging.current_staged_reservations(staged)
    )
    assert compare.diff(*compare.rows_of_spark(restarted.staging()), *compare.rows_of_spark(expected)) is None
    # Each of the five files adds only the reservations that it carries.
    written = spark.read.parquet(restarted.exported.path).groupBy("epoch").count().orderBy("epoch").collect()
    assert [r["count"] for r in written] == [2, 1, 1, 2, 1]


def test_market_stream_restart_counts_every_row_once(spark, scratch_dir, odd_dir):
    rates = read_table(spark, odd_dir, "competitor_rates")
    early = rates.where(F.col("shopper_date") < "2025-03")
    late = rates.where(~(F.col("shopper_date") < "2025-03") | F.col("shopper_date").isNull())
    landing = os.path.join(scratch_dir, "landing")
    land(early, landing, "competitor_rates-01.parquet", scratch_dir)
    state = os.path.join(scratch_dir, "state")
    MarketStream(spark, state).run(stream_table(spark, landing, "competitor_rates"))
    land(late, landing, "competitor_rates-02.parquet", scratch_dir)
    job = MarketStream(spark, state)
    job.run(stream_table(spark, landing, "competitor_rates"))
    expected = market.market_daily(facts.fact_competitor_rates(rates))
    assert compare.diff(*compare.rows_of_spark(job.market()), *compare.rows_of_spark(expected)) is None


def brute_force_history(spark, lines):
    """Known rooms and revenue per (hotel, stay date) after each export day, rebuilt from scratch per day."""
    days = sorted(r.d for r in lines.select(utc_day("exported_at").alias("d")).distinct().collect())
    previous, out = {}, []
    for d in days:
        upto = lines.where(utc_day("exported_at") <= F.lit(d))
        stg = staging.collapse_export(staging.typed_export_lines(upto))
        nights = facts.fact_room_nights(facts.fact_reservations(stg)).where("is_cancelled = 0")
        known = {
            (r.hotel_id, r.stay_date): (r.rooms, r.revenue)
            for r in nights.groupBy("hotel_id", "stay_date").agg(
                F.sum("rooms_booked").alias("rooms"), F.sum("night_revenue_total").alias("revenue")
            ).collect()
        }
        for key in set(known) | set(previous):
            now, before = known.get(key, (0, 0)), previous.get(key, (0, 0))
            if now != before:
                out.append((key[0], key[1], d, now[0], now[1], now[0] - before[0], now[1] - before[1]))
        previous = known
    return out


def test_booking_history_matches_brute_force_across_restart(spark, scratch_dir):
    lines = three_day_exports(spark)
    landing = os.path.join(scratch_dir, "landing")
    days = by_day(lines, "exported_at")
    land(days[0], landing, "pms_export_lines-01.parquet", scratch_dir)
    state = os.path.join(scratch_dir, "state")
    BookingHistoryStream(spark, state).run(stream_table(spark, landing, "pms_export_lines"))
    land(days[1], landing, "pms_export_lines-02.parquet", scratch_dir)
    land(days[2], landing, "pms_export_lines-03.parquet", scratch_dir)
    job = BookingHistoryStream(spark, state)
    job.run(stream_table(spark, landing, "pms_export_lines", max_files_per_trigger=1))
    got = compare.rows_of_spark(job.history())
    expected_rows = [tuple(compare._norm(v) for v in r) for r in brute_force_history(spark, lines)]
    assert compare.diff(got[0], got[1], got[0], expected_rows) is None
    assert any(r[5] < 0 for r in expected_rows)


def test_booking_history_counts_a_late_file_on_its_own_day(spark, scratch_dir):
    lines = three_day_exports(spark)
    landing, days = os.path.join(scratch_dir, "landing"), by_day(lines, "exported_at")
    job = BookingHistoryStream(spark, os.path.join(scratch_dir, "state"))
    for number in (1, 0, 2):
        land(days[number], landing, f"pms_export_lines-{number}.parquet", scratch_dir)
        job.run(stream_table(spark, landing, "pms_export_lines"))
    names, got = compare.rows_of_spark(job.history())
    assert compare.diff(names, got, names, [tuple(compare._norm(v) for v in r) for r in brute_force_history(spark, lines)]) is None


def test_versions_of_an_export_stream_need_no_python(spark, small_dir):
    versions = exported_versions(read_table(spark, small_dir, "pms_export_lines"))
    assert "Python" not in versions._jdf.queryExecution().executedPlan().toString()


def test_lines_of_one_export_in_two_files_of_a_folder(spark, scratch_dir):
    lines = three_day_exports(spark)
    landing = os.path.join(scratch_dir, "landing")
    halves = [lines.where("file_line % 2 = 0"), lines.where("file_line % 2 = 1")]
    land(halves[0], os.path.join(landing, "pms_export_lines.parquet"), "part-0.parquet", scratch_dir)
    state = os.path.join(scratch_dir, "state")
    for half in (0, 1):
        if half:
            land(halves[1], os.path.join(landing, "pms_export_lines.parquet"), "part-1.parquet", scratch_dir)
        current, history = StagingStream(spark, f"{state}/staging"), BookingHistoryStream(spark, f"{state}/history")
        current.run_exports(stream_table(spark, landing, "pms_export_lines"))
        history.run(stream_table(spark, landing, "pms_export_lines"))
    expected = staging.collapse_export(staging.typed_export_lines(lines))
    assert compare.diff(*compare.rows_of_spark(current.staging()), *compare.rows_of_spark(expected)) is None
    names, got = compare.rows_of_spark(history.history())
    assert compare.diff(names, got, names, [tuple(compare._norm(v) for v in r) for r in brute_force_history(spark, lines)]) is None


def test_alerts_do_not_depend_on_how_events_are_cut(spark, scratch_dir, odd_dir):
    events = read_table(spark, odd_dir, "web_bookings")
    bounds = events.selectExpr("percentile_approx(unix_micros(received_at), array(0.4, 0.7)) b").first().b
    at = F.unix_micros("received_at")
    parts = [events.where(at < bounds[0]), events.where((at >= bounds[0]) & (at < bounds[1])), events.where(at >= bounds[1])]
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    for number, part in enumerate(parts):
        land(part, landing, f"web_bookings-0{number}.parquet", scratch_dir)
        if number != 1:  # the second part waits for the restart
            job = BookingAlertStream(spark, state)
            job.run(stream_table(spark, landing, "web_bookings", max_files_per_trigger=1))
    hours = with_hour(events)
    expected = hourly_bookings(hours.where(in_time()), 10)
    assert compare.diff(*compare.rows_of_spark(job.alerts()), *compare.rows_of_spark(expected)) is None
    late = hours.where(~in_time()).distinct()
    assert late.count() > 0
    assert compare.diff(*compare.rows_of_spark(job.late_events()), *compare.rows_of_spark(late)) is None
