import csv
import datetime as dt
import os

import compare
import pytest
from builders import export_rows
from innsight.operators import staging
from innsight.plans import jobs
from innsight.plans.layers import Layers
from innsight.plans.refresh import warehouse_root
from innsight.sources.readers import read_export_csv, read_pms_export_csv
from innsight.sources.schemas import EXPORT_CSV_HEADERS
from innsight.sources.store import TableStore


def test_publish_replaces_atomically_and_keeps_previous(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert not store.exists("t")
    store.publish(spark.range(3), "t")
    first = store.current_version("t")
    store.publish(spark.range(5), "t", tag="run-2")
    assert store.read("t").count() == 5 and store.current_tag("t") == "run-2"
    store.publish(spark.range(7), "t")
    names = set(os.listdir(os.path.join(scratch_dir, "t")))
    assert first not in names and len([n for n in names if n.startswith("v-")]) == 2
    assert store.read("t").count() == 7


def test_create_stores_a_table_once(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert store.create(spark.range(3), "t") and not store.create(spark.range(5), "t")
    assert store.read("t").count() == 3


@pytest.mark.parametrize("name", ["fact_reservations", "market_daily", "dim_rate_plan", "pricing_dashboard"])
def test_layers_are_stored_and_replaced_in_full(spark, small_dir, odd_dir, name):
    for folder in (odd_dir, small_dir):
        found = getattr(jobs, name)(spark, folder)
        stored = TableStore(spark, warehouse_root(spark)).read(name)
        assert compare.diff(*compare.rows_of_spark(stored), *compare.rows_of_spark(getattr(Layers(spark, folder), name))) is None
        assert found.count() == stored.count() > 0


def test_markers(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.mark("ledger", "2025-01-01")
    store.mark("ledger", "2025-01-02")
    assert store.has_mark("ledger", "2025-01-01") and sorted(store.marks("ledger")) == ["2025-01-01", "2025-01-02"]


def test_csv_export_reads_like_the_landed_table(spark, scratch_dir):
    # Made-up export file: two reservations, one with a blank agency and a decimal-comma price.
    lines = [
        ["R1", "Confirmed", "01/03/2025 10:00", "", "10/03/2025", "12/03/2025", "Website", "BB", "Flex", "ROOM",
         "200,00", "0,00", "2", "100,00", "DBL", "Double", "101", "2", "", "0", "Ann Example", "IT", ""],
        ["R1", "Confirmed", "01/03/2025 10:00", "", "10/03/2025", "12/03/2025", "", "", "", "TOTAL",
         "200,00", "", "2", "", "", "", "", "", "", "", "Ann Example", "IT", ""],
        ["R2", "ok", "02/03/2025 11:00", "", "11/03/2025", "12/03/2025", "Phone", "RO", "NR", "ROOM",
         "1.234,56", "", "1", "", "SGL", "Single", "", "1", "", "", "Bo Sample", "DE", "vip"],
    ]
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "exp_1_20250302_00.csv"), "w", encoding="utf-8") as f:
        f.write(";".join(EXPORT_CSV_HEADERS) + "\n")
        for row in lines:
            f.write(";".join(row) + "\n")
    from_csv = read_pms_export_csv(spark, folder, hotel_id_pattern=r"exp_(\d+)_")
    assert [r.file_line for r in from_csv.orderBy("file_line").collect()] == [2, 3, 4]
    exported_at = from_csv.first().exported_at
    rows = []
    for i, row in enumerate(lines):
        rec = dict(zip(
            ["code", "status", "created", "cancellation", "date_from", "date_to", "agency", "board", "policy",
             "row_type", "price", "paid", "nights", "room_daily_price", "type_code", "type_name", "room_name",
             "adults", "teens", "children", "booker", "country", "tags"],
            [v if v != "" else None for v in row],
        ))
        rec.update({"export_file": "exp_1_20250302_00.csv", "file_line": i + 2, "exported_at": exported_at})
        rows.append(rec)
    landed = export_rows(spark, rows)
    a = compare.rows_of_spark(staging.collapse_export(staging.typed_export_lines(from_csv)))
    b = compare.rows_of_spark(staging.collapse_export(staging.typed_export_lines(landed)))
    assert compare.diff(*a, *b) is None
    assert a[1] and len(a[1]) == 2
    assert isinstance(exported_at, dt.datetime)


def write_csv(folder, name, header, *rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        csv.writer(f).writerows([header, *rows])


def test_csv_fields_go_by_their_header(spark, scratch_dir):
    # Made-up lines with spaces, quotes, a line break and other scripts in their text.
    names = ["hotel_id", "export_file", "file_line", "exported_at", *EXPORT_CSV_HEADERS]
    values = {"hotel_id": "1", "export_file": "f1", "file_line": "2", "exported_at": "2025-03-01T02:00:00Z", "Code": " R1 ",
              "Status": "ok", "Booker": 'Zoë "Z", Example\nsecond line', "Tags": "  "}
    row = [values.get(n, "") for n in names]
    write_csv(f"{scratch_dir}/in", "a.csv", names, row, row)
    write_csv(f"{scratch_dir}/in", "b.csv", names[::-1], ["f2" if v == "f1" else v for v in row[::-1]])
    found = read_export_csv(spark, f"{scratch_dir}/in").orderBy("export_file").collect()
    assert [r.export_file for r in found] == ["f1", "f2"]
    for r in found:
        assert (r.hotel_id, r.file_line, r.code, r.status, r.booker, r.tags, r.agency) == (1, 2, " R1 ", "ok", values["Booker"], "  ", None)
        assert r.exported_at == dt.datetime.fromtimestamp(1740794400)


def test_copies_of_csv_lines_are_found_with_one_sort(spark, scratch_dir):
    # Made-up lines of one long file, delivered twice.
    names = ["export_file", "file_line", "hotel_id", "exported_at", *EXPORT_CSV_HEADERS]
    for copy in "ab":
        write_csv(f"{scratch_dir}/in", f"{copy}.csv", names, *[["f1", n, *[""] * (len(names) - 2)] for n in range(1, 25_000, 1000)])
    found = read_export_csv(spark, f"{scratch_dir}/in")
    assert sorted(r.file_line for r in found.collect()) == list(range(1, 25_000, 1000))
    plan = read_export_csv(spark, f"{scratch_dir}/in")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("Sort")


@pytest.mark.parametrize("change, problem", [
    (lambda names: names[:-1], "lacks the header 'Tags'"),
    (lambda names: [*names, "Colour"], "unknown header 'Colour'"),
    (lambda names: [*names, "Code"], "repeats the header 'Code'"),
])
def test_a_wrong_header_is_an_error(spark, scratch_dir, change, problem):
    write_csv(f"{scratch_dir}/in", "bad.csv", change(EXPORT_CSV_HEADERS))
    with pytest.raises(ValueError, match=f"bad.csv .*{problem}"):
        read_pms_export_csv(spark, f"{scratch_dir}/in", sep=",")


def test_rejected_rows_are_stored(spark, odd_dir):
    for job, table, audit in [
        (jobs.export_quarantine, "export_quarantine", jobs.export_quarantine),
        (jobs.ingest_inventory_daily, "inventory_key_violations", jobs.inventory_key_violations),
        (jobs.build_dim_hotel, "hotel_master_violations", jobs.hotel_master_violations),
    ]:
        assert job(spark, odd_dir).count() > 0
        stored = TableStore(spark, warehouse_root(spark)).read(table)
        assert stored.count() == audit(spark, odd_dir).count() > 0


def test_command_line_runs_a_job(spark, small_dir, scratch_dir):
    from innsight.__main__ import job_names, main

    assert "daily_performance" in job_names() and "_layers" not in job_names()
    out = os.path.join(scratch_dir, "daily")
    assert main(["run", "daily_performance", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
