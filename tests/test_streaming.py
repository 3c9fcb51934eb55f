"""Test that streaming jobs match batch results despite out-of-order data, restarts and crashes."""

import os
import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from serieslake.jobs.incremental import current_observations
from serieslake.operators import revisions
from serieslake.plans.common import CALLS_CTE, WITH_TYPED
from serieslake.plans.registry import QUERIES, get_reference_sql
from serieslake.session import TASK_BYTES_SETTING, session_settings
from serieslake.sources.inputs import Inputs
from serieslake.sources.tables import MOST_WRITES, Table
from serieslake.streaming import calls, observations
from tests.compare import assert_same_table, run_sql
from tests.rows import (
    create_arrow_table,
    make_response_body,
    make_bronze_row,
    make_api_call,
    month,
    collect_sorted_tuples,
)

CALL_JOBS = {
    "stream_bronze_ingest": (calls.ingest_responses, calls.streamed_bronze),
    "stream_fetch_health": (calls.monitor_health, calls.fetch_health_table),
    "stream_failure_episodes": (calls.track_episodes, calls.failure_episodes_table),
}
BRONZE_JOBS = {
    "stream_silver_upsert": (observations.upsert_observations, current_observations),
    "stream_annual_mean": (
        observations.maintain_annual_means,
        observations.running_gold_table,
    ),
    "stream_revision_alerts": (
        observations.monitor_revisions,
        observations.revision_alerts_table,
    ),
    "stream_bound_alerts": (observations.monitor_bounds, observations.bound_alerts),
}
QUARANTINE_CASES = {
    "stream_bronze_ingest": (
        "responses",
        f"WITH {CALLS_CTE} FROM calls WHERE NOT good",
    ),
    "stream_silver_upsert": (
        "streamed_rows",
        f"{WITH_TYPED} FROM typed WHERE (obs_date IS NOT NULL AND isfinite(value)) IS NOT TRUE",
    ),
}


def inject_crash_after_next_publish(patch: pytest.MonkeyPatch) -> None:
    original_publish = Table._publish

    def publish_and_crash(table, version):
        original_publish(table, version)
        raise OSError("power cut")

    patch.setattr(Table, "_publish", publish_and_crash)


@pytest.mark.parametrize("name", [*CALL_JOBS, *BRONZE_JOBS])
def test_stream_recovers_from_restarts_and_crash(
    spark, lake, data_dirs, tmp_path, name
):
    start_stream, get_result_table = (CALL_JOBS | BRONZE_JOBS)[name]
    source = "api_responses" if name in CALL_JOBS else "bronze_observations"
    catalog_args = (
        [Inputs(spark, data_dirs["awkward"]).catalog] if "bound" in name else []
    )
    source_table = pq.read_table(Path(data_dirs["awkward"]) / f"{source}.parquet")
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 3
    )
    input_dir = tmp_path / f"{source}.parquet"
    input_dir.mkdir()
    shutil.copy(Path(data_dirs["awkward"]) / "series_catalog.parquet", tmp_path)

    def write_and_process_batch(batch_no: int) -> None:
        pq.write_table(
            source_table.take(batch_indices[batch_no]),
            input_dir / f"{batch_no}.parquet",
        )
        # Each file's mtime is a year earlier than the previous one's, but it must still be ingested.
        os.utime(
            input_dir / f"{batch_no}.parquet",
            (0, datetime(2025 - batch_no, 1, 1).timestamp()),
        )
        start_stream(
            lake, Inputs(spark, str(tmp_path)).stream(source), *catalog_args
        ).awaitTermination()

    write_and_process_batch(0)
    assert_same_table(
        get_result_table(lake).read().drop("obs_year", "month"),
        run_sql(tmp_path, get_reference_sql(name)),
    )
    folders = get_result_table(lake).version().folders
    assert len(get_result_table(lake).read().inputFiles()) == len(folders)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_after_next_publish(patch)
        write_and_process_batch(1)
    write_and_process_batch(2)

    expected = run_sql(data_dirs["awkward"], get_reference_sql(name))
    assert_same_table(
        get_result_table(lake).read().select(expected.schema.names), expected
    )
    if name in QUARANTINE_CASES:
        quarantine_name, rejected_sql = QUARANTINE_CASES[name]
        assert lake.quarantine(quarantine_name).read().count() == len(
            run_sql(tmp_path, rejected_sql)
        )


def test_late_failure_merges_episodes_across_months_in_running_stream(
    spark, lake, tmp_path
):
    input_dir = tmp_path / "api_responses.parquet"
    input_dir.mkdir()
    query = calls.track_episodes(
        lake, Inputs(spark, str(tmp_path)).response_stream, "0 seconds"
    )

    def write_and_process_calls(minutes: list[int], status: int = 500) -> list[tuple]:
        api_calls = [
            make_api_call(minute, 1, "", minute, status=status) for minute in minutes
        ]
        pq.write_table(
            create_arrow_table("api_responses", api_calls), tmp_path / "draft"
        )
        (tmp_path / "draft").rename(input_dir / f"from{minutes[0]}.parquet")
        query.processAllAvailable()
        return collect_sorted_tuples(
            calls.failure_episodes_table(lake).read(), "n_failures"
        )

    try:
        assert write_and_process_calls([-30, 30, 61]) == [(1,), (1,), (1,)]
        assert write_and_process_calls([1], status=200) == [(1,), (1,), (1,)]
        assert write_and_process_calls([0]) == [(1,), (3,)]
        assert len(query.lastProgress["stateOperators"]) == 1
    finally:
        query.stop()


def test_micro_batch_ingestion_bounds_folder_count_without_reading_bronze(
    spark, lake, tmp_path
):
    input_dir = tmp_path / "api_responses.parquet"
    input_dir.mkdir()
    for batch_no in range(50):
        api_calls = [
            make_api_call(n, 1, make_response_body(("01/01/2020", str(n))))
            for n in (batch_no, batch_no // 2)
        ]
        pq.write_table(
            create_arrow_table("api_responses", api_calls),
            input_dir / f"{batch_no}.parquet",
        )
    bronze_table = calls.streamed_bronze(lake)
    original_read = Table.read
    tables_read = set()

    def read_spy(table, matching=None):
        tables_read.add(Path(table.path).name)
        return original_read(table, matching)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "read", read_spy)
        per_file_stream = Inputs(spark, str(tmp_path)).stream(
            "api_responses", batch_bytes=1
        )
        calls.ingest_responses(lake, per_file_stream).awaitTermination()

    assert tables_read == {"streamed_calls"}
    assert (
        bronze_table.version().number == 50
        and len(bronze_table.version().folders) <= MOST_WRITES
    )
    assert collect_sorted_tuples(bronze_table.read(), "response_id") == [
        (n,) for n in range(50)
    ]


def measure_max_task_row_share(
    spark, query_name: str, data_dir: Path, table_name: str
) -> float:
    """Verify a query's result and return the largest fraction of a table's rows from one task."""
    original_add, task_sizes = Table._add, []

    def add_spy(table, df, *args, **kwargs):
        if Path(table.path).name == table_name:
            task_sizes_df = (
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
            )
            task_sizes.extend(size for _, size in task_sizes_df.collect())
        original_add(table, df, *args, **kwargs)

    small_task_conf = {TASK_BYTES_SETTING: 10_000}
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, small_task_conf
    ):
        patch.setattr(Table, "_add", add_spy)
        result_df = QUERIES[query_name](spark, str(data_dir))
    assert_same_table(result_df, run_sql(data_dir, get_reference_sql(query_name)))
    return max(task_sizes) / sum(task_sizes)


def test_response_backlog_is_parsed_in_small_tasks(spark, tmp_path):
    # The API responses are synthetic.
    values = np.random.default_rng(0).random((2000, 8))
    api_calls = [
        make_api_call(
            n,
            1,
            make_response_body(
                *(("01/01/2020", str(value)) for value in response_values)
            ),
        )
        for n, response_values in enumerate(values)
    ]
    responses_table = create_arrow_table("api_responses", api_calls)
    pq.write_table(
        responses_table, tmp_path / "api_responses.parquet", row_group_size=200
    )
    assert (
        measure_max_task_row_share(
            spark, "stream_bronze_ingest", tmp_path, "streamed_bronze"
        )
        < 0.1
    )


def test_observation_backlog_is_aggregated_in_small_tasks(spark, tmp_path, monkeypatch):
    values = np.random.default_rng(0).random(20_000)
    rows = [
        make_bronze_row(n // 4, month(n % 2), value) for n, value in enumerate(values)
    ]
    bronze_table = create_arrow_table("bronze_observations", rows)
    pq.write_table(
        bronze_table, tmp_path / "bronze_observations.parquet", row_group_size=500
    )
    original_sightings = revisions.sightings
    task_sizes = []

    def sightings_spy(df):
        task_sizes_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        task_sizes.extend(size for _, size in task_sizes_df.collect())
        return original_sightings(df)

    monkeypatch.setattr(revisions, "sightings", sightings_spy)
    max_share = measure_max_task_row_share(
        spark, "stream_revision_alerts", tmp_path, "value_sightings"
    )
    assert max_share < 0.1 and max(task_sizes) <= 1000
