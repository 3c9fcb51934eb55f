"""Test JDBC loads and upserts against an embedded database."""

from contextlib import nullcontext

import pytest
from pyspark.sql import DataFrameWriter

from serieslake.session import session_settings
from serieslake.sources.database import SETTINGS_PREFIX, Database
from tests.rows import create_df, collect_sorted_tuples

VALUES_SCHEMA = "series_id bigint, value double"


def list_table_names(database: Database) -> list[tuple]:
    query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
    return collect_sorted_tuples(database.spark.read.jdbc(database.url, query))


def test_replace_overwrites_rows_and_schema(spark, database):
    database.replace(create_df(spark, VALUES_SCHEMA, [(1, 1.0)]), "served")
    database.replace(create_df(spark, "title string", [(" é ",), (None,)]), "served")
    assert collect_sorted_tuples(database.read("served")) == [(None,), (" é ",)]
    assert database.read("served").filter("title = ' é '").count() == 1
    assert list_table_names(database) == [("SERVED",)]


def test_upsert_writes_only_new_and_changed_rows(spark, database):
    initial_df = create_df(
        spark, VALUES_SCHEMA, [(1, 1.0), (2, None), (3, None), (4, 4.0), (5, 5.0)]
    )
    updates_df = create_df(
        spark, VALUES_SCHEMA, [(1, 1.0), (2, None), (3, 3.0), (4, 0.0), (6, 6.0)]
    )
    rows_written = [
        database.upsert(df, "served", ["series_id"])
        for df in (initial_df, updates_df, updates_df)
    ]
    assert rows_written == [5, 3, 0]
    assert collect_sorted_tuples(database.read("served")) == sorted(
        [*collect_sorted_tuples(updates_df), (5, 5.0)]
    )


@pytest.mark.parametrize("doubled_loads, served", [(1, 2.0), (9, 1.0)])
def test_duplicates_from_task_retry_never_reach_target_table(
    spark, database, monkeypatch, doubled_loads, served
):
    database.replace(create_df(spark, VALUES_SCHEMA, [(1, 1.0)]), "served")
    original_jdbc = DataFrameWriter.jdbc
    faults = [True] * doubled_loads

    def write_twice(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if faults and faults.pop():
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    with (
        pytest.raises(RuntimeError, match="could not stage")
        if served == 1.0
        else nullcontext()
    ):
        database.replace(create_df(spark, VALUES_SCHEMA, [(1, 2.0)]), "served")
    assert collect_sorted_tuples(database.read("served")) == [(1, served)]
    assert list_table_names(database) == [("SERVED",)]


def test_reads_connection_and_parallelism_from_session_config(spark, database):
    assert Database.configured(spark) is None
    derby_driver = "org.apache.derby.jdbc.EmbeddedDriver"
    options = {"url": database.url, "connections": 3, "driver": derby_driver}
    with session_settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in options.items()}
    ):
        configured_db = Database.configured(spark)
    configured_db.replace(spark.range(100), "served")
    df = configured_db.read("served", split_by="id")
    assert df.selectExpr("spark_partition_id()").distinct().count() == 3
    assert collect_sorted_tuples(df) == collect_sorted_tuples(spark.range(100))


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="plain table name"):
        database.replace(spark.range(1), "served; DROP TABLE other")
