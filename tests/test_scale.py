"""Test physical plans and force the code paths for large or skewed data on small inputs."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from serieslake.operators import (
    benchmarks,
    conform,
    cross_section,
    graphs,
    lookups,
    periods,
)
from serieslake.operators.asof import sliced_asof_join
from serieslake.operators.conform import (
    compute_monthly_changes,
    get_monthly_values,
    get_current_observations,
)
from serieslake.operators.quality import evaluate_load_quality, validate
from serieslake.operators.skew import BROADCAST_SETTING, lookup_join, salt_hot_keys
from serieslake.plans.registry import QUERIES, get_reference_sql
from serieslake.session import TASK_BYTES_SETTING, session_settings, limit_task_size
from serieslake.sources.inputs import Inputs
from tests.compare import assert_same_table, run_sql
from tests.rows import create_df, collect_sorted_tuples
from tests.tasks import count_shuffle_records


@pytest.fixture
def as_if_large(spark):
    """Disable size-based broadcast joins to simulate large tables."""
    no_broadcast_conf = {
        BROADCAST_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, no_broadcast_conf):
        yield spark


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


FINELY_PARTITIONED_QUERIES = {
    "lookup_range_means": lambda inputs: lookups.compute_range_means(
        inputs.lookups, get_current_observations(inputs.bronze), 9
    ),
    "lookup_as_known": lambda inputs: lookups.lookup_point_in_time(
        inputs.lookups, inputs.bronze, 9
    ),
    "benchmark_spread": lambda inputs: benchmarks.compute_spreads(
        get_current_observations(inputs.bronze), inputs.catalog, 1
    ),
    "deflate_money": lambda inputs: benchmarks.deflate(
        get_current_observations(inputs.bronze),
        get_monthly_values(inputs.bronze),
        inputs.catalog,
        1,
    ),
    "benchmark_lead_lag": lambda inputs: benchmarks.compute_lead_lag(
        compute_monthly_changes(get_monthly_values(inputs.bronze)),
        inputs.catalog,
        followers_per_split=1,
    ),
    "release_correlations": lambda inputs: cross_section.release_correlations(
        compute_monthly_changes(get_monthly_values(inputs.bronze)), inputs.catalog, 3
    ),
}


@pytest.mark.parametrize("name", FINELY_PARTITIONED_QUERIES)
def test_results_are_independent_of_hot_key_splitting(spark, data_dir, name):
    result_df = FINELY_PARTITIONED_QUERIES[name](Inputs(spark, data_dir))
    assert_same_table(result_df, run_sql(data_dir, get_reference_sql(name)))


def test_salting_splits_hot_key_and_replicates_only_matching_rows(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id < 3000, 0, id % 100) AS key")
    skewed_df, lookup_df = salt_hot_keys(
        skewed_df, spark.range(100).toDF("key"), ["key"], ["id"], 400
    )
    assert (
        max(size for _, _, size in skewed_df.groupBy("key", "salt").count().collect())
        < 500
    )
    assert lookup_df.count() == 99 + 8


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    df = spark.range(10)
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 100) AS text")
    with session_settings(spark, {BROADCAST_SETTING: 1000}):
        assert "salt" in get_final_plan(lookup_join(df, lookup_df, ["id"]))
        assert "salt" not in get_final_plan(lookup_join(df, lookup_df.limit(5), ["id"]))


@pytest.mark.parametrize("strict", [False, True])
def test_sliced_asof_join_matches_brute_force_search(spark, strict):
    rng = random.Random(0)
    probes = [(n, rng.choice([1, 1, 2, 3]), rng.randrange(100)) for n in range(400)]
    targets = [
        (key, ts) for key, n in ((1, 60), (2, 3)) for ts in rng.sample(range(100), n)
    ]
    joined_df = sliced_asof_join(
        create_df(spark, "id int, key int, asked int", probes),
        create_df(spark, "key int, at int", targets),
        keys=["key"],
        on=("asked", "at"),
        into="match",
        spread_by=["id"],
        slice_of=lambda position: (position / 10).cast("int"),
        strict=strict,
        rows_per_split=5,
    )
    assert collect_sorted_tuples(joined_df, "id", "match.at") == [
        (
            n,
            max(
                (ts for k, ts in targets if k == key and ts <= probe_ts - strict),
                default=None,
            ),
        )
        for n, key, probe_ts in probes
    ]


def test_top_movers_applies_window_group_limit_before_shuffle(as_if_large, data_dirs):
    plan = get_final_plan(QUERIES["top_movers"](as_if_large, data_dirs["sf0.001"]))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_connected_components_handle_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((9999, node) for node in range(1000, 3000))]
    components_df = graphs.connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    expected = [(node, 0) for node in range(1, 300)]
    assert collect_sorted_tuples(components_df) == expected + [
        (node, 1000) for node in [*range(1001, 3000), 9999]
    ]


def test_leaf_shares_handle_deep_hierarchy_with_cycle(spark):
    parents = enumerate([*range(1, 201), 150])
    nodes = [
        {"series_id": n, "parent_id": parent, "weight": 0.5} for n, parent in parents
    ]
    shares_df = graphs.compute_leaf_shares(create_df(spark, "series_catalog", nodes))
    assert collect_sorted_tuples(shares_df) == [(0, n, 0.5**n) for n in range(1, 201)]


def test_silver_has_no_shuffle_and_gold_has_one(as_if_large, data_dirs):
    silver_df = conform.conform(Inputs(as_if_large, data_dirs["sf0.001"]).bronze)
    assert "Exchange" not in get_final_plan(silver_df)
    plan = get_final_plan(periods.compute_annual_mean(silver_df))
    assert plan.count("Exchange") == 1 and "partial_avg" in plan
    assert "ReadSchema: struct<series_id:bigint,data:string,valor:string>" in plan


@pytest.mark.parametrize("name", ["annual_changes", "sql_over_layers"])
def test_observations_are_shuffled_by_series_only_once(spark, data_dirs, name):
    with session_settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(QUERIES[name](spark, data_dirs["sf0.001"]))
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == 2


def test_validation_parses_each_bronze_row_once(spark, lake, data_dirs):
    inputs = Inputs(spark, data_dirs["sf0.001"])
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    validation = validate(
        inputs.bronze.mapInArrow(count_rows, inputs.bronze.schema), inputs.catalog
    )
    for df in (validation.accepted, validation.rejected, validation.absorbed):
        assert "RLIKE" not in get_final_plan(df)
    assert n_read.value == inputs.bronze.count()


def test_load_quality_avoids_materializing_every_date(spark):
    observations_df = spark.range(120_000, numPartitions=1).selectExpr(
        "id % 10 AS load_id",
        "1 AS series_id",
        "date_from_unix_date(int(id div 10 % 6000) - 70) AS obs_date",
        "1d AS value",
    )
    quality_df = evaluate_load_quality(observations_df)
    assert count_shuffle_records(spark, quality_df.collect) < 1200
    assert collect_sorted_tuples(quality_df) == [
        (n, 1, 12_000, 0, 0, 0, 6000, True) for n in range(10)
    ]


def test_limit_task_size_bounds_partitions_and_restores_config(spark, tmp_path):
    path = str(tmp_path / "keys")
    keys_df = spark.range(100_000, numPartitions=1).selectExpr("xxhash64(id) AS key")
    keys_df.write.option("parquet.block.size", 10_000).parquet(path)
    df = spark.read.parquet(path)
    original_conf = spark.conf.getAll
    with session_settings(spark, {TASK_BYTES_SETTING: 20_000}), limit_task_size(df):
        for stage_df in (df, df.distinct()):
            task_sizes_df = (
                stage_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
            assert max(size for _, size in task_sizes_df.collect()) < 5000
    assert spark.conf.getAll == original_conf


def test_trailing_window_filter_is_pushed_down_to_scan(spark, lake):
    lake.silver.replace(create_df(spark, "data date", [(date(2020, 1, 1),)]))
    plan = get_final_plan(
        conform.filter_trailing_window(lake.silver.read(), date(2026, 5, 25))
    )
    assert "GreaterThanOrEqual(data,2016-05-27)" in plan
