"""Tests for data cleaning, incremental jobs and table maintenance."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from serieslake.jobs import cleaning, incremental, maintenance, retraction, star
from serieslake.operators.quality import validate
from serieslake.plans.quality import REJECTED_RECORDS_SQL
from serieslake.sources.inputs import Inputs
from serieslake.sources.tables import Table
from tests.compare import assert_same_table, run_sql
from tests.rows import (
    START_TIME,
    create_arrow_table,
    make_bronze_row,
    create_df,
    month,
    collect_sorted_tuples,
)
from tests.tasks import measure_peak_task_memory

LATER_TIMESTAMP = datetime(2026, 2, 1)


def write_bronze_file(tmp_path, name: str, rows: list[tuple]) -> str:
    """Write rows to a Parquet file in the bronze directory and return the directory path."""
    bronze_dir = tmp_path / "bronze files"
    bronze_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table("bronze_observations", rows), bronze_dir / f"{name}.parquet"
    )
    return str(bronze_dir)


@pytest.fixture
def awkward(spark, data_dirs) -> Inputs:
    return Inputs(spark, data_dirs["awkward"])


@pytest.fixture
def revised_bronze(tmp_path) -> str:
    """Return a bronze path with two series, one later revision and one late-arriving record."""
    rows = [
        make_bronze_row(series_id, month(n), n)
        for series_id in (1, 2)
        for n in (0, 12, 13)
    ]
    rows += [
        make_bronze_row(1, month(12), 20, LATER_TIMESTAMP),
        make_bronze_row(2, month(-12), 5, LATER_TIMESTAMP),
    ]
    return write_bronze_file(tmp_path, "first", rows)


def test_cleaning_quarantines_rejected_records_and_detects_row_loss(
    lake, awkward, monkeypatch
):
    table = cleaning.build_clean_silver(lake, awkward.bronze, awkward.catalog)
    expected_rejects = run_sql(awkward.data_dir, REJECTED_RECORDS_SQL)
    assert_same_table(lake.quarantine("rows").read(), expected_rejects)

    def validate_and_drop_series(bronze_df, catalog_df):
        result = validate(bronze_df, catalog_df)
        return replace(result, accepted=result.accepted.filter("series_id != 50"))

    monkeypatch.setattr(cleaning, "validate", validate_and_drop_series)
    with pytest.raises(cleaning.RowCountError):
        cleaning.build_clean_silver(lake, awkward.bronze, awkward.catalog)
    assert table.version().number == 1


def test_quality_gate_allows_five_percent_invalid_and_quarantines_failed_loads(
    spark, lake
):
    rows = [
        make_bronze_row(1, month(n), "x" if n < n_invalid else n, load_id=n_invalid)
        for n_invalid in (1, 2)
        for n in range(20)
    ]
    results_df = cleaning.gate_loads(
        lake, create_df(spark, "bronze_observations", rows)
    ).read()
    assert collect_sorted_tuples(results_df, "load_id", "passed") == [
        (1, True),
        (2, False),
    ]
    assert collect_sorted_tuples(
        lake.table("gated_silver").read(), "load_id", "obs_date", "value"
    ) == [(1, month(n), n) for n in range(1, 20)]
    assert collect_sorted_tuples(lake.quarantine("loads").read()) == sorted(rows[20:])


def test_colliding_headers_are_quarantined(spark, lake, caplog):
    files = [(1, 1, START_TIME, "data,valor"), (2, 1, START_TIME, "valor,Value")]
    cleaning.check_headers(lake, create_df(spark, "landing_files", files))
    quarantined_rows = collect_sorted_tuples(
        lake.quarantine("colliding_headers").read()
    )
    assert quarantined_rows == [(2, "Value", "value"), (2, "valor", "value")]
    assert "'file_id': 2" in caplog.text


def test_merge_files_is_idempotent(lake, awkward):
    incremental.initialize_merged_silver(lake, awkward.bronze)
    first_df, second_df = (
        incremental.merge_files(lake, awkward.landing_files) for _ in range(2)
    )
    assert_same_table(first_df.drop("outcome"), second_df.drop("outcome"))
    assert len(set(collect_sorted_tuples(first_df, "outcome"))) == 4
    assert set(collect_sorted_tuples(second_df, "outcome")) == {("kept",)}
    assert ("x",) in collect_sorted_tuples(lake.quarantine("records").read(), "valor")


def test_refresh_recomputes_only_affected_means_and_is_idempotent(lake, revised_bronze):
    gold = incremental.refresh_annual_means(lake, revised_bronze, until=LATER_TIMESTAMP)
    unaffected_partitions = [
        folder for folder in gold.version().folders if folder.endswith("2015")
    ]
    incremental.refresh_annual_means(lake, revised_bronze)
    recomputed_df = gold.read().filter("refresh_no = 1")
    assert collect_sorted_tuples(recomputed_df) == [
        (1, 2016, 2, 16.5, 1),
        (2, 2014, 1, 5.0, 1),
    ]
    assert unaffected_partitions[0] in gold.version().folders

    refreshed_version = gold.version()
    assert (
        incremental.refresh_annual_means(lake, revised_bronze).version()
        == refreshed_version
    )


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, lake, data_dirs
):
    maintenance.build_silver_by_ingestion_month(
        lake, Inputs(spark, data_dirs["sf0.01"]).bronze
    )
    uncompacted_df = lake.silver.read()

    maintenance.compact_silver(lake)
    assert_same_table(lake.silver.read().drop("ano"), uncompacted_df.drop("load_month"))
    n_years = len(lake.silver.version().folders)
    assert (
        len(lake.silver.read().inputFiles())
        == n_years
        < len(uncompacted_df.inputFiles())
    )

    target_bytes = lake.silver.size() // 50
    maintenance.compact_silver(lake, target_bytes)
    assert (
        target_bytes / 2
        < lake.silver.size() / len(lake.silver.read().inputFiles())
        < target_bytes * 2
    )


def test_partitioned_write_and_compaction_do_not_buffer_rows(spark, lake):
    rows = [
        make_bronze_row(1, month(n), n, START_TIME + timedelta(10 * n))
        for n in range(36)
    ]
    bronze_df = create_df(spark, "bronze_observations", rows)
    assert (
        measure_peak_task_memory(
            spark, lambda: maintenance.build_silver_by_ingestion_month(lake, bronze_df)
        )
        == 0
    )
    assert (
        measure_peak_task_memory(spark, lambda: maintenance.compact_silver(lake)) == 0
    )
    assert collect_sorted_tuples(lake.silver.read()) == [
        (1, month(n), n, month(n).year) for n in range(36)
    ]


def test_small_batch_spanning_all_years_writes_only_changed_rows(spark, lake, tmp_path):
    history = [
        make_bronze_row(series_id, month(n), n)
        for series_id in range(20)
        for n in range(144)
    ]
    incremental.refresh_annual_means(
        lake, write_bronze_file(tmp_path, "history", history)
    )
    tables = incremental.current_observations(lake), incremental.annual_means(lake)
    initial_files = {path for table in tables for path in table.read().inputFiles()}

    batch = [
        make_bronze_row(3, month(12 * year), -1, LATER_TIMESTAMP) for year in range(12)
    ]
    incremental.refresh_annual_means(lake, write_bronze_file(tmp_path, "batch", batch))
    for table in tables:
        assert spark.read.parquet(
            *set(table.read().inputFiles()) - initial_files
        ).count() == len(batch)


def test_retraction_restores_and_deletes_rows_when_retried_after_crash(
    spark, lake, tmp_path
):
    bad_load_at = LATER_TIMESTAMP + timedelta(1)
    corrected_at = LATER_TIMESTAMP + timedelta(28)
    rows = [
        *(
            make_bronze_row(1, month(0), value, ts)
            for value, ts in ((1, START_TIME), (100, bad_load_at))
        ),
        *(
            make_bronze_row(1, month(1), value, ts)
            for value, ts in ((200, LATER_TIMESTAMP), (3, corrected_at))
        ),
        *(make_bronze_row(1, month(n), 300, bad_load_at, load_id=2) for n in (2, 12)),
    ]
    path = write_bronze_file(tmp_path, "first", rows)
    gold = incremental.refresh_annual_means(lake, path)
    original_publish = Table._publish

    def fail_on_gold_publish(table, version):
        if table.path == gold.path:
            raise OSError("power cut")
        original_publish(table, version)

    def run_retraction():
        retraction.retract_loads(
            lake, spark.read.parquet(path), LATER_TIMESTAMP, corrected_at
        )
        return gold.version()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_publish", fail_on_gold_publish)
        run_retraction()
    assert run_retraction() == run_retraction()
    incremental.refresh_annual_means(lake, write_bronze_file(tmp_path, "again", rows))

    assert collect_sorted_tuples(gold.read().drop("refresh_no")) == [(1, 2015, 2, 2.0)]
    changes = collect_sorted_tuples(
        retraction.retractions(lake).read(), "obs_date", "old_value", "new_value"
    )
    assert changes == [
        (month(0), 100, 1),
        (month(2), 300, None),
        (month(12), 300, None),
    ]
    assert collect_sorted_tuples(lake.table("withdrawn_loads").read()) == [
        (1, LATER_TIMESTAMP, 1),
        (1, bad_load_at, 1),
        (2, bad_load_at, 2),
    ]


def test_star_schema_has_complete_dimensions_and_rejects_duplicate_keys(spark, lake):
    def read_rows(table_name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            spark.read.parquet(lake.path(table_name)), *columns
        )

    rows = [
        make_bronze_row(1, date(2025, 5, 30), 1),
        make_bronze_row(9, date(2025, 6, 3), 2),
    ]
    bronze_df = create_df(spark, "bronze_observations", rows)
    catalog_df = create_df(spark, "series_catalog", [(1, "rate", "credit"), (2,)])
    holidays_df = create_df(
        spark, "holidays", [(date(2025, 6, 2), name) for name in "ab"]
    )
    for _ in range(2):
        star.build_star_schema(lake, bronze_df, catalog_df, holidays_df)
    with pytest.raises(star.KeyIntegrityError):
        star.build_star_schema(
            lake, bronze_df.limit(1), catalog_df.union(catalog_df), holidays_df
        )

    assert read_rows(star.FACT_TABLE) == [(1, 20250530, 1.0), (9, 20250603, 2.0)]
    assert read_rows("dim_series") == [
        (1, "credit", "unknown", True),
        (2, "unknown", "unknown", True),
        (9, "unknown", "unknown", False),
    ]
    assert read_rows(
        "dim_calendar", "date_key", "is_business_day", "business_day_no"
    ) == [
        (20250530, True, 22),
        (20250531, False, 22),
        (20250601, False, 0),
        (20250602, False, 0),
        (20250603, True, 1),
    ]
