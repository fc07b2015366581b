"""Daily merges reproduce the full rebuild; reruns and resumed runs change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import compare
from builders import export_rows, second_pms, three_day_exports
from innsight.functions.dates import utc_day
from innsight.operators import facts, staging
from innsight.plans.incremental import ExportFileLoader, StagingIncrement

UTC = dt.timezone.utc


@pytest.fixture()
def inputs(spark):
    return three_day_exports(spark), second_pms(spark)


def full_rebuild(lines, staged):
    return staging.stg_reservations(
        staging.collapse_export(staging.typed_export_lines(lines)), staging.current_staged_reservations(staged)
    )


def nights_of(stg):
    return facts.fact_room_nights(facts.fact_reservations(stg))


def assert_same(got, expected):
    assert compare.diff(*compare.rows_of_spark(got), *compare.rows_of_spark(expected)) is None


def test_staging_takes_the_latest_version_as_a_whole(spark, scratch_dir, inputs):
    inc = StagingIncrement(spark, scratch_dir)
    inc.run(*inputs, with_nights=False)
    assert_same(inc.staging(), full_rebuild(*inputs))
    assert inc.staging()._jdf.queryExecution().optimizedPlan().toString().count("max_by(") == 1


def test_nights_are_stored_without_moving_them(spark, scratch_dir, inputs, monkeypatch):
    inc, plans, append = StagingIncrement(spark, scratch_dir), {}, StagingIncrement._append

    def noted(self, rows, name, run):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        append(self, rows, name, run)

    monkeypatch.setattr(StagingIncrement, "_append", noted)
    inc.run(*inputs)
    assert "Exchange" in plans["staging_versions"] and "Exchange" not in plans["night_versions"]
    assert_same(inc.room_nights(), nights_of(full_rebuild(*inputs)))


def test_state_after_each_day_equals_a_rebuild(spark, scratch_dir, inputs):
    lines, staged = inputs
    inc = StagingIncrement(spark, scratch_dir)
    days = inc.run(lines, staged)
    assert len(days) == 3 and inc.run(lines, staged) == []
    for day in days:
        so_far = full_rebuild(lines.where(utc_day("exported_at") <= F.lit(day)), staged.where(utc_day("updated_at") <= F.lit(day)))
        assert_same(inc.staging(day), so_far)
        assert_same(inc.room_nights(day), nights_of(so_far))


def test_stop_part_way_and_repeated_batches_change_nothing(spark, scratch_dir, inputs, monkeypatch):
    lines, staged = inputs
    inc = StagingIncrement(spark, scratch_dir)
    assert inc.run(lines, staged, until=dt.date(2025, 3, 1)) == [dt.date(2025, 3, 1)]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(facts, "nights_of_versions", stop)  # after the versions are written, before the rest
        inc.run(lines, staged)
    resumed = StagingIncrement(spark, scratch_dir)
    assert len(resumed.run(lines, staged)) == 2
    resumed.apply(lines, staged, [dt.date(2025, 3, 2)])
    assert_same(resumed.staging(), full_rebuild(lines, staged))
    assert_same(resumed.room_nights(), nights_of(full_rebuild(lines, staged)))


def test_late_files_and_changes_of_merged_days_are_merged(spark, scratch_dir, inputs):
    lines, staged = inputs
    early = staged.where("reservation_id != 'S2'")
    inc = StagingIncrement(spark, scratch_dir)
    assert len(inc.run(lines, early)) == 3
    late = export_rows(spark, [{  # a made-up file of 2 March that lands after the batch of 3 March
        "code": "R9", "status": "ok", "created": "01/03/2025 09:00", "date_from": "10/03/2025", "date_to": "12/03/2025", "nights": "2",
        "row_type": "ROOM", "price": "70,00", "export_file": "late", "exported_at": dt.datetime(2025, 3, 2, 4, tzinfo=UTC),
    }])
    lines = lines.union(late)
    assert inc.run(lines, staged) == [dt.date(2025, 3, 2)] and inc.run(lines.union(late), staged) == []
    assert_same(inc.staging(), full_rebuild(lines, staged))
    assert_same(inc.room_nights(), nights_of(full_rebuild(lines, staged)))


def test_export_files_load_once_and_append(spark, scratch_dir):
    lines = three_day_exports(spark)
    loader = ExportFileLoader(spark, scratch_dir)
    loader.load(lines.where("export_file = 'f3'"))
    loader.load(lines.where("export_file IN ('f1', 'f3')"))
    loader.load(lines)
    loader.load(lines)
    assert loader.store.read(ExportFileLoader.HISTORY).count() == 4  # R1, R2 from f1; R1 from f2; R1 from f3
    assert loader.loaded_files().count() == 3
    assert_same(loader.current(), staging.collapse_export(staging.typed_export_lines(lines)))
    for file in ("f1", "f2", "f3"):
        expected = staging.collapse_export(staging.typed_export_lines(lines.where(F.col("export_file") == file)))
        assert_same(loader.history().where(F.col("export_file") == file).drop("export_file", "exported_at"), expected)
