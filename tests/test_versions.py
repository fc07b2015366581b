"""Pace by channel and cancellations, with figures worked out by hand from a few made-up reservations."""

import datetime as dt
from decimal import Decimal

from builders import export_rows
from innsight.operators import facts, pace, staging

UTC = dt.timezone.utc


def line(code, status, day, price="200,00", agency="Phone", created="08/06/2025"):
    """A made-up two-night stay from 20 June, exported on a day of June."""
    return {
        "code": code, "status": status, "created": created, "date_from": "20/06/2025", "date_to": "22/06/2025", "nights": "2",
        "agency": agency, "row_type": "ROOM", "price": price, "export_file": f"f{day}", "file_line": int(code[1:]),
        "exported_at": dt.datetime(2025, 6, day, 22, tzinfo=UTC),
    }


def test_cancellations_by_days_before_arrival(spark):
    lines = export_rows(spark, [
        line("R1", "Confirmed", 10), line("R1", "Confirmed", 12, "300,00"), line("R1", "Cancelled", 15),
        line("R1", "Confirmed", 16), line("R1", "Cancelled", 21),  # reinstated, then cancelled after arrival
        line("R2", "Cancelled", 10), line("R3", "Confirmed", 10), line("R3", "Confirmed", 10),
    ])
    typed = staging.typed_export_lines(lines).selectExpr("*", "exported_at AS version")
    versions = staging.collapse_export(typed, keep_version=True, extra_keys=["version"]).drop("version")
    found = {(r.stay_date.day, r.days_out, r.cancellations, r.cancelled_rooms, r.cancelled_revenue) for r in pace.cancellation_pace(versions).collect()}
    assert found == {
        (20, 5, 1, 1, Decimal(150)), (21, 6, 1, 1, Decimal(150)), (20, -1, 1, 1, Decimal(100)), (21, 0, 1, 1, Decimal(100)),
    }


def test_pickup_by_channel(spark):
    lines = export_rows(spark, [
        line("R1", "Confirmed", 10, created="08/06/2025"), line("R2", "Confirmed", 10, created="09/06/2025"),
        line("R3", "Confirmed", 16, created="16/06/2025"), line("R4", "Cancelled", 10), line("R5", "Confirmed", 10, agency="phone"),
    ])
    nights = facts.fact_room_nights(facts.fact_reservations(staging.collapse_export(staging.typed_export_lines(lines))))
    found = {tuple(r)[2:] for r in pace.pickup_by_channel(nights, "2025-06-15").where("stay_date = '2025-06-20'").collect()}
    assert found == {("Phone", 1, Decimal(100), 2, Decimal(200)), ("phone", 0, Decimal(0), 1, Decimal(100))}
