"""Builders of small input tables for tests; every value they hold is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from innsight.sources import schemas
from innsight.sources.schemas import STAGED_RESERVATIONS

UTC = dt.timezone.utc


def export_rows(spark, rows: list[dict]):
    """Raw export lines from dicts of landing-column values; missing columns are NULL."""
    names = schemas.PMS_EXPORT_LINES.fieldNames()
    data = []
    for i, r in enumerate(rows):
        base = {"hotel_id": 1, "export_file": "exp_1_20250312_00.csv", "file_line": i + 2,
                "exported_at": dt.datetime(2025, 3, 12, 1, 40, tzinfo=UTC)}
        base.update(r)
        data.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(data, schemas.PMS_EXPORT_LINES)


def empty(spark, name: str):
    return spark.createDataFrame([], schemas.INPUT_SCHEMAS[name])


def inventory_rows(spark, hotel_id: int, start: dt.date, available: list[int], name: str = "Hotel One"):
    data = []
    for i, a in enumerate(available):
        d = start + dt.timedelta(days=i)
        key = d.year * 10000 + d.month * 100 + d.day
        data.append((d, key, hotel_id, name, a, 0, 0, 0, 0, a, 1 if a > 0 else 0))
    return spark.createDataFrame(data, schemas.INVENTORY_DAILY)


def rate_rows(spark, rows: list[tuple]):
    """(shopper_date, stay_date, hotel_id, competitor_name, price) tuples; other columns NULL."""
    data = [
        (shop, stay, hotel, name, None if price is None else Decimal(str(price)), None, None, None, None, None, None)
        for shop, stay, hotel, name, price in rows
    ]
    cols = ["shopper_date", "stay_date", "hotel_id", "competitor_name", "price_amount", "room_type_raw", "board_raw",
            "cancellation_policy_raw", "currency_code", "availability_status", "source_name"]
    df = spark.createDataFrame(data, ", ".join(
        f"{c} {t}" for c, t in zip(cols, ["string", "string", "bigint", "string", "decimal(18,6)"] + ["string"] * 6)
    ))
    return df.select(*schemas.COMPETITOR_RATES.fieldNames())


def three_day_exports(spark):
    """Made-up exports over three days: R1 booked, then modified, then cancelled; R2 landed twice."""
    def res(code, status, date_to, price, file, at, line):
        return {"code": code, "status": status, "created": "01/03/2025 09:00", "date_from": "10/03/2025",
                "date_to": date_to, "nights": "2", "agency": "Website", "row_type": "ROOM", "price": price,
                "type_code": "DBL", "adults": "2", "export_file": file, "file_line": line, "exported_at": at,
                "hotel_id": 1}
    d1, d2, d3 = (dt.datetime(2025, 3, d, 2, 0, tzinfo=UTC) for d in (1, 2, 3))
    return export_rows(spark, [
        res("R1", "Confirmed", "12/03/2025", "200,00", "f1", d1, 2),
        res("R2", "ok", "11/03/2025", "90,00", "f1", d1, 3),
        res("R2", "ok", "11/03/2025", "90,00", "f1", d1, 3),
        res("R1", "Confirmed", "13/03/2025", "300,00", "f2", d2, 2),
        res("R1", "Cancelled", "13/03/2025", "300,00", "f3", d3, 2),
        res("", "ok", "13/03/2025", "10,00", "f3", d3, 3),
    ])


def second_pms(spark):
    def row(rid, status, at, revenue):
        values = {
            "hotel_id": 2, "source_system": "OtherPMS ", "reservation_id": rid, "reservation_status": status,
            "booking_date": dt.date(2025, 3, 1), "checkin_date": dt.date(2025, 3, 20),
            "checkout_date": dt.date(2025, 3, 22), "rooms_booked": 1, "stay_nights": 2,
            "room_revenue": Decimal(revenue), "updated_at": at,
        }
        return tuple(values.get(f.name) for f in STAGED_RESERVATIONS.fields)
    return spark.createDataFrame([
        row("S1", "Confirmed", dt.datetime(2025, 3, 1, 5, tzinfo=UTC), "100"),
        row("S1", "Confirmed", dt.datetime(2025, 3, 3, 5, tzinfo=UTC), "150"),
        row("S2", "Option", dt.datetime(2025, 3, 2, 5, tzinfo=UTC), "80"),
    ], STAGED_RESERVATIONS)


def land(df, folder: str, file_name: str, scratch: str) -> str:
    """Write ``df`` as one Parquet file named ``file_name`` into ``folder`` (a landing delivery)."""
    import os
    import uuid

    tmp = os.path.join(scratch, f"w-{uuid.uuid4().hex[:8]}")
    df.coalesce(1).write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.startswith("part-") and f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, file_name)
    os.replace(os.path.join(tmp, part), target)
    return target
