"""Month-end closing: frozen figures, late changes, and the tables as they stood at each month's end."""

import datetime as dt
from decimal import Decimal

from builders import empty, export_rows
from innsight.plans.layers import Layers
from innsight.plans.month_end import close_months, month_end_close
from innsight.sources.store import TableStore
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def line(code, month, day, price, status="Confirmed"):
    """A made-up two-night stay from 20 June."""
    return {
        "code": code, "status": status, "created": "01/06/2025", "date_from": "20/06/2025", "date_to": "22/06/2025", "nights": "2",
        "row_type": "ROOM", "price": price, "export_file": f"f{month}-{day}", "file_line": int(code[1:]),
        "exported_at": dt.datetime(2025, month, day, tzinfo=UTC),
    }


def test_a_closed_month_stays_as_it_was(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)

    def close(*lines):
        inputs = {"pms_export_lines": export_rows(spark, list(lines)), "staged_reservations": empty(spark, "staged_reservations")}
        return [tuple(r) for r in close_months(store, Layers(spark, inputs=inputs)).collect()]

    first = [line("R1", 6, 10, "200,00"), line("R2", 6, 30, "80,00")]
    assert close(*first) == []  # June has not ended
    june = dt.date(2025, 6, 1)
    later = [*first, line("R2", 7, 1, "80,00", "Cancelled")]  # at midnight, so after the month's end
    assert close(*later) == [(1, june, 4, Decimal(280), 2, Decimal(200), -2, Decimal(-80))]
    late = [*later, line("R3", 6, 25, "50,00")]  # an export of June that landed after the closing
    assert close(*late) == [(1, june, 4, Decimal(280), 4, Decimal(250), 0, Decimal(-30))]


def test_closed_figures_are_those_of_the_tables_at_month_end(spark, small_dir):
    found = month_end_close(spark, small_dir)
    cutoff = F.lit("2025-07-01T00:00:00Z").cast("timestamp")
    whole = Layers(spark, small_dir)
    then = Layers(spark, inputs={
        "pms_export_lines": whole.input("pms_export_lines").where(F.col("exported_at") < cutoff),
        "staged_reservations": whole.input("staged_reservations").where(F.col("updated_at") < cutoff),
    })
    for layers, state in ((then, "closed"), (whole, "current")):
        nights = layers.fact_room_nights.where("is_cancelled = 0 AND trunc(stay_date, 'month') = '2025-06-01'")
        expected = {tuple(r) for r in nights.groupBy("hotel_id").agg(F.sum("rooms_booked"), F.sum("night_revenue_total")).collect()}
        rows = found.where("month = '2025-06-01'").select("hotel_id", f"{state}_room_nights", f"{state}_revenue").collect()
        assert expected and {tuple(r) for r in rows if r[1] or r[2]} == {r for r in expected if r[1] or r[2]}
