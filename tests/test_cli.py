"""Tests for the CLI commands of each pipeline stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from serieslake.cli import main
from serieslake.plans.registry import QUERIES
from serieslake.session import session_settings
from serieslake.sources.database import SETTINGS_PREFIX
from tests.rows import create_arrow_table, collect_sorted_tuples


def test_file_drop_loads_into_layers_queryable_with_sql(lake, tmp_path, capsys):
    csv_by_series = {
        7: "﻿data,valor\r\n01/01/2020,1\r\n01/01/2001,9\r\n",
        8: "Valor,Data\n2,01/01/2020",
    }
    for series_id, text in csv_by_series.items():
        partition_dir = tmp_path / "drop" / f"series_id={series_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "export.csv").write_bytes(text.encode())

    main(["bronze", "--lake", lake.root, "--files", str(tmp_path / "drop")])
    for command in (
        ["silver"],
        ["retain", "--run-date", "2026-05-25"],
        ["compact"],
        ["gold"],
    ):
        main([*command, "--lake", lake.root])
    assert collect_sorted_tuples(lake.gold.read()) == [
        (7, 2020, 1, 1.0),
        (8, 2020, 1, 2.0),
    ]

    query = (
        "SELECT 1000 * sum(valor + media_valor) FROM silver JOIN gold USING (series_id)"
    )
    main(["sql", query, "--lake", lake.root])
    assert "6000.0" in capsys.readouterr().out


def test_queries_jobs_and_streams_store_their_results(spark, lake, database, data_dirs):
    data_args = ["--data-dir", data_dirs["sf0.001"]]
    main(["query", "plan_requests", *data_args, "--into", lake.root])
    with session_settings(spark, {f"{SETTINGS_PREFIX}url": database.url}):
        for command in (
            ["stream", "bounds"],
            ["job", "start-merged-silver"],
            ["serve-latest"],
        ):
            main([*command, *data_args, "--lake", lake.root])
    table_names = {
        "plan_requests",
        "bound_alerts",
        "merged_silver",
        "newest_observations",
    }
    assert set(lake.stored()) == {*table_names, "latest_values_progress"}


def test_calls_to_unreachable_endpoint_are_logged_and_retried(spark, tmp_path):
    pq.write_table(
        create_arrow_table("series_catalog", [(7,)]),
        tmp_path / "series_catalog.parquet",
    )
    options = [
        "--data-dir",
        str(tmp_path),
        "--since",
        "2026-05-01",
        "--run-date",
        "2026-05-25",
    ]
    for plan in ("backfill", "retry"):
        main(["fetch", plan, "nowhere:{id}/{start}", *options])
    responses_df = spark.read.parquet(str(tmp_path / "api_responses.parquet"))
    assert (
        collect_sorted_tuples(responses_df, "url", "status")
        == [("nowhere:7/01/05/2026", None)] * 2
    )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_serve_requires_jdbc_url(lake):
    with pytest.raises(SystemExit, match="jdbc.url"):
        main(["serve", "--lake", lake.root])


def test_plain_csv_file_loads_into_bronze(spark, lake, tmp_path):
    (tmp_path / "rates.csv").write_text(
        "series_id,data,valor\n7,01/01/2020,0.5\n7,02/01/2020,1\n"
    )
    main(["bronze", "--lake", lake.root, "--csv", str(tmp_path / "rates.csv")])
    with pytest.raises(AnalysisException):
        main(["bronze", "--lake", lake.root, "--csv", str(tmp_path / "missing.csv")])
    assert collect_sorted_tuples(spark.read.parquet(lake.bronze.path)) == [
        (7, "01/01/2020", 0.5),
        (7, "02/01/2020", 1),
    ]
    for command in ("silver", "gold"):
        main([command, "--lake", lake.root])
    assert collect_sorted_tuples(lake.gold.read()) == [(7, 2020, 2, 0.75)]
