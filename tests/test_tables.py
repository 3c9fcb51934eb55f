"""Tests for lake tables, plain files and the scratch directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from serieslake.session import (
    materialize,
    new_scratch_path,
    session_settings,
    get_shared_folder,
)
from serieslake.sources import tables
from serieslake.sources.files import Folder, read_csv
from serieslake.sources.lake import Lake
from tests.rows import create_df, collect_sorted_tuples

YEARLY_SCHEMA = "key int, year int, value double"


def test_replace_overwrites_table_and_preserves_reader_snapshots(spark, lake):
    table = lake.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3), {"run": "a"})
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id * 10 AS tens"))

    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,), (2,)]
    assert collect_sorted_tuples(lake.table("numbers").read(), "tens") == [
        (0,),
        (10,),
        (20,),
    ]
    assert table.notes() == {}
    assert len(table.unused_folders()) == 1


def test_failed_write_or_validation_leaves_table_unchanged(spark, lake):
    def fail_validation(df):
        raise ValueError(f"{df.count()} rows are too many")

    table = lake.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken row')) AS id")
        )
    with pytest.raises(ValueError, match="9 rows"):
        table.replace(spark.range(9), check=fail_validation)
    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_resolves_latest_table_version(spark, lake):
    table = lake.table("numbers")
    for number in range(1, 12):
        table.replace(spark.range(0), {"written": number})
        assert (table.version().number, table.notes()) == (number, {"written": number})


def test_write_fails_on_concurrent_commit(spark, lake):
    table = lake.table("numbers")
    with pytest.raises(FileExistsError):
        table.replace(spark.range(5), check=lambda _: table.replace(spark.range(1)))
    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_upsert_does_not_rewrite_existing_files(spark, lake):
    table = lake.table("years", partition_by="year")
    initial_rows = [(1, 2020, 1.0), (1, 2021, 2.0), (2, 2021, 3.0), (1, None, 4.0)]
    table.replace(create_df(spark, YEARLY_SCHEMA, initial_rows))
    initial_files = set(table.read().inputFiles())

    changes_df = create_df(
        spark, YEARLY_SCHEMA, [(1, 2021, 5.0), (1, None, 6.0), (3, 2022, 7.0)]
    )
    table.upsert(changes_df, ["key", "year"], {"batch": 1})
    table.upsert(
        changes_df.limit(0), ["key", "year"], delete=changes_df.filter("key = 3")
    )

    expected = [(1, None, 6.0), (1, 2020, 1.0), (1, 2021, 5.0), (2, 2021, 3.0)]
    assert collect_sorted_tuples(lake.stored()["years"]) == expected
    assert collect_sorted_tuples(table.read(changes_df.select("key", "year"))) == [
        expected[0],
        expected[2],
    ]
    assert initial_files < set(table.read().inputFiles())
    assert table.notes() == {"batch": 1}


def test_compacting_small_writes_preserves_latest_records_and_deletes(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_WRITES", 3)
    table = lake.table("years", partition_by="year")
    rng = random.Random(0)
    table.replace(
        spark.range(20_000).selectExpr("int(id) AS key", "2020 AS year", "5D AS value")
    )
    (base_write,), expected = table.version().writes, dict.fromkeys(range(8), 5.0)
    for _ in range(10):
        updates = {key: float(rng.randrange(10)) for key in rng.sample(range(8), 2)}
        deleted_key = rng.randrange(8)
        changes_df = create_df(
            spark, YEARLY_SCHEMA, [(key, 2020, value) for key, value in updates.items()]
        )
        table.upsert(
            changes_df,
            ["key"],
            delete=create_df(spark, YEARLY_SCHEMA, [(deleted_key, 2020)]),
            newest_by=["value"],
        )
        expected.pop(deleted_key, None)
        expected |= {
            key: max(value, expected.get(key, 0)) for key, value in updates.items()
        }

    assert table.version().writes[0] == base_write and len(table.version().writes) <= 3
    snapshot_df = table.read()
    table.compact()
    for df in (snapshot_df, table.read()):
        assert (
            dict(collect_sorted_tuples(df.filter("key < 8"), "key", "value"))
            == expected
        )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_plain_table_exposes_only_current_rows_to_external_readers(
    spark, lake, file_format
):
    table = lake.plain_table("numbers", file_format)
    table.replace(spark.range(5))
    table.replace(
        table.read().filter("id > 2").selectExpr("string(id) AS text"), {"run": "b"}
    )
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken row')) AS id")
        )

    external_df = spark.read.load(table.path, file_format, header=True)
    assert (external_df.columns, collect_sorted_tuples(external_df)) == (
        ["text"],
        [("3",), ("4",)],
    )
    assert table.notes() == {"run": "b"} and len(table.unused_folders()) == 2


def test_plain_table_recovers_interrupted_swap_and_rejects_unmanaged_directories(
    spark, lake
):
    table = lake.plain_table("numbers")
    original_rename = Folder.rename

    def rename_and_crash(folder, old, new):
        original_rename(folder, old, new)
        if "superseded" in new:
            raise OSError("power cut")

    table.replace(spark.range(5))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", rename_and_crash)
        table.replace(spark.range(1))
    assert collect_sorted_tuples(table.read()) == [(0,)]

    spark.range(1).write.parquet(lake.path("foreign"))
    with pytest.raises(FileExistsError):
        lake.plain_table("foreign").replace(spark.range(2))


def test_appends_skip_existing_keys_and_can_be_compacted(spark, lake):
    table = lake.table("years", partition_by="year")
    for batch_id, rows in enumerate(
        [[(1, 2020, 1.0)], [(1, 2020, 9.0), (2, 2020, 2.0)]]
    ):
        table.append(
            create_df(spark, YEARLY_SCHEMA, rows), {"batch": batch_id}, unless=["key"]
        )
    table.compact()
    assert collect_sorted_tuples(table.read()) == [(1, 2020, 1.0), (2, 2020, 2.0)]
    assert (len(table.read().inputFiles()), table.notes()) == (1, {"batch": 1})


def test_rebalance_option_controls_output_file_count(spark, lake):
    repartitioned_df = spark.range(1000).repartition(3)
    for rebalance, n_files in ((False, 3), (True, 1)):
        table = lake.layer("numbers", rebalance=rebalance)
        table.replace(repartitioned_df)
        assert len(table.read().inputFiles()) == n_files


def test_csv_tables_write_header_and_round_trip_special_characters(spark, lake):
    texts = [
        None,
        " padded ",
        'a "quote"',
        "a,b",
        "two\nlines",
        "a\r\nb",
        "\\",
        '\\"',
        "#",
        "é",
    ]
    table = lake.landing
    df = create_df(spark, "at int, text string", enumerate(texts))
    table.replace(df)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)
    files = Path(table.path).glob("*.csv")
    assert {file.read_text().splitlines()[0] for file in files} == {"at,text"}


@pytest.mark.parametrize(
    "lines, inferred",
    [
        (["27/05/2016,0.05", "30/05/2016,"], ["string", "double"]),
        (["27/05/2016,5"], ["string", "bigint"]),
        (['27/05/2016,"0,05"'], ["string", "string"]),
        (["2016-05-27,0.05"], ["date", "double"]),
        (["2016-05-27,1", "2016-05-27 10:00:00.5,1e3"], ["timestamp_ntz", "double"]),
        (["2016-05-27,", "7,"], ["string", "string"]),
    ],
)
def test_csv_schema_inference_is_opt_in(spark, tmp_path, lines, inferred):
    (tmp_path / "series.csv").write_text("\n".join(["data,valor", *lines]))
    assert list(dict(read_csv(spark, str(tmp_path)).dtypes).values()) == [
        "string",
        "string",
    ]
    assert (
        list(dict(read_csv(spark, str(tmp_path), infer=True).dtypes).values())
        == inferred
    )


def test_large_csv_file_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    lines = ["\ufeffid,some.text", *(f'{n}," a,""b"" "' for n in range(5000))]
    path = tmp_path / "export.txt"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        for last_field, expected_text, is_split in (
            ("x", "x", True),
            ('"x\ny"', "x\ny", False),
        ):
            path.write_text("\n".join([*lines, f"0.5,{last_field}"]))
            df = read_csv(spark, str(path), infer=True)
            assert df.dtypes == [("id", "double"), ("some.text", "string")]
            assert (
                collect_sorted_tuples(df)[:2]
                == [(0.0, ' a,"b" '), (0.5, expected_text)]
                and df.count() == 5001
            )
            assert (
                df.selectExpr("spark_partition_id()").distinct().count() > 1
            ) == is_split


def has_delta(spark) -> bool:
    return "delta" in spark.conf.get("spark.sql.extensions", "")


def test_delta_layers_round_trip(spark, tmp_path):
    if not has_delta(spark):
        pytest.skip("the session has no Delta Lake package")
    silver = Lake(spark, str(tmp_path), "delta").silver
    silver.replace(spark.range(5))
    silver.replace(spark.range(1), {"run_id": "b"})
    assert (collect_sorted_tuples(silver.read()), silver.notes()) == (
        [(0,)],
        {"run_id": "b"},
    )


def test_delta_never_falls_back_to_parquet(spark, tmp_path):
    if has_delta(spark):
        pytest.skip("the session has the Delta Lake package")
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        Lake(spark, str(tmp_path), "delta").silver.replace(spark.range(1))


def test_scratch_data_is_written_to_shared_folder(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))
    assert collect_sorted_tuples(materialize(spark.range(2))) == [(0,), (1,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
