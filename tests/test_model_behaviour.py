"""Test model accuracy, absence of look-ahead bias and determinism on series with known structure."""

from datetime import date, datetime, time, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from serieslake.models import (
    clusters,
    factors,
    forecasting,
    neighbours,
    risk,
    seasonal,
    smoothing,
)
from serieslake.models.nowcast import nowcast
from serieslake.models.profiles import build_profiles
from serieslake.models.structural import Covariance, estimate_stochastic_components
from serieslake.operators.conform import (
    compute_monthly_changes,
    get_monthly_values,
    get_current_observations,
)
from serieslake.plans.modelling import model_seasonal_adjustment
from serieslake.session import materialize
from serieslake.sources.inputs import Inputs
from tests.compare import assert_same_table
from tests.rows import make_bronze_row, create_df, month, collect_sorted_tuples

MONTHLY_SCHEMA = "series_id bigint, month_no int, value double"
FIRST_MONTH = 2015 * 12


def create_monthly_df(spark, histories: dict):
    rows = [
        (series_id, FIRST_MONTH + offset, float(value))
        for series_id, history in histories.items()
        for offset, value in enumerate(history)
        if not np.isnan(value)
    ]
    return create_df(spark, MONTHLY_SCHEMA, rows)


def create_profiles_df(spark, histories):
    return build_profiles(
        compute_monthly_changes(create_monthly_df(spark, dict(enumerate(histories))))
    )


@pytest.fixture(scope="module")
def sample(spark, data_dirs) -> Inputs:
    return Inputs(spark, data_dirs["sf0.01"])


@pytest.fixture(scope="module")
def sample_profiles(sample):
    return materialize(
        build_profiles(compute_monthly_changes(get_monthly_values(sample.bronze)))
    )


def test_hp_filter_returns_zero_cycle_for_linear_series_with_large_gaps(spark):
    rows = [
        (1, month_no, 3.0 + month_no / 7)
        for month_no in (100, 101, 24_000, 24_001, 24_005, 119_000)
    ]
    cycles = collect_sorted_tuples(
        smoothing.hodrick_prescott_filter(create_df(spark, MONTHLY_SCHEMA, rows)),
        "cycle",
    )
    assert np.abs(cycles).max() < 1e-8


def test_profile_models_are_independent_of_block_size_and_partitioning(
    sample, sample_profiles, lake
):
    repartitioned_df = sample_profiles.repartition(5)
    assert_same_table(
        neighbours.find_similar_series(
            repartitioned_df, search=neighbours.AnnSearchConfig(profiles_per_block=10)
        ),
        neighbours.find_similar_series(sample_profiles),
    )
    assert_same_table(
        factors.theme_factors(repartitioned_df, sample.catalog, series_per_block=4),
        factors.theme_factors(sample_profiles, sample.catalog),
    )
    assert_same_table(
        clusters.cluster_profiles(repartitioned_df, lake.table("one"), n_clusters=2),
        clusters.cluster_profiles(sample_profiles, lake.table("other"), n_clusters=2),
    )
    assert_same_table(lake.table("one").read(), lake.table("other").read())


def test_clustering_and_neighbour_search_handle_many_duplicate_profiles(spark, lake):
    histories = np.random.default_rng(0).normal(size=(8, 30))
    profiles_df = materialize(
        create_profiles_df(
            spark, [*histories, *(n * histories[0] for n in range(1, 1500))]
        )
    )

    assignments = collect_sorted_tuples(
        clusters.cluster_profiles(profiles_df, lake.table("centres")),
        "cluster_no",
        "distance",
    )
    assert {cluster_no for cluster_no, _ in assignments} == set(range(8))
    assert max(distance for _, distance in assignments) < 1e-9
    neighbours_df = neighbours.find_similar_series(profiles_df)
    assert neighbours_df.count() == 5 * profiles_df.count()
    duplicate_neighbours = collect_sorted_tuples(
        neighbours_df.where("series_id = 1500"), "neighbor_id", "similarity"
    )
    assert duplicate_neighbours == [(series_id, 1.0) for series_id in (0, 8, 9, 10, 11)]


@pytest.mark.parametrize("n_series", [1, 3])
def test_clustering_and_neighbour_search_handle_fewer_than_k_profiles(
    spark, lake, n_series
):
    profiles_df = create_profiles_df(
        spark, np.random.default_rng(0).normal(size=(n_series, 30))
    )
    assert neighbours.find_similar_series(profiles_df).count() == n_series * (
        n_series - 1
    )
    assignments = collect_sorted_tuples(
        clusters.cluster_profiles(profiles_df, lake.table("centres")), "cluster_no"
    )
    assert assignments == [(cluster_no,) for cluster_no in range(n_series)]


def test_pooled_forecasts_have_no_lookahead_bias(spark, lake):
    history = np.random.default_rng(0).normal(size=(5, 100))
    perturbed = np.where(np.arange(100) >= 90, 50 * history, history)
    forecasts = [
        forecasting.backtest_pooled(
            create_monthly_df(spark, dict(enumerate(values))),
            month(84),
            lake.table("m"),
            lake.table("r"),
        ).where(F.col("month_start") <= month(90))
        for values in (history, perturbed)
    ]
    assert collect_sorted_tuples(forecasts[0].drop("actual")) == collect_sorted_tuples(
        forecasts[1].drop("actual")
    )
    assert lake.table("r").read().columns == [
        "forecast_median_error",
        "naive_median_error",
    ]


def test_revision_risk_ignores_later_loads_and_reports_exact_auc(sample, lake):
    cutoff = datetime(2025, 7, 1)
    horizon = "TIMESTAMP_NTZ '2025-10-01'"
    bronze_df = sample.bronze
    catalog_df = sample.catalog
    early_df = risk.backtest(
        lake, bronze_df.where(f"ingested_at < {horizon}"), catalog_df, cutoff
    )
    full_df = risk.backtest(lake, bronze_df, catalog_df, cutoff)
    assert_same_table(
        early_df.drop("revised"),
        full_df.where(f"first_seen < {horizon}").drop("revised"),
    )

    pdf = full_df.toArrow().to_pandas()
    margins = np.subtract.outer(
        pdf.risk[pdf.revised].values, pdf.risk[~pdf.revised].values
    )
    reported_auc = lake.table("revision_risk_report").read().first().auc
    assert reported_auc == pytest.approx((np.sign(margins).mean() + 1) / 2)


def test_seasonal_model_recovers_moving_seasonality_calendar_effects_and_outliers(
    spark,
):
    rng, t = np.random.default_rng(1), np.arange(132)
    holidays = sorted(
        {month(0) + timedelta(int(day)) for day in rng.integers(0, 4000, 120)}
    )
    working_days = np.busday_count(
        [*map(month, t)], [*map(month, t + 1)], holidays=holidays
    )
    seasonality = (0.05 + 0.05 * t / 132) * np.sin(2 * np.pi * t / 12)
    underlying = np.exp(5 + 0.003 * t + 0.2 * (t >= 80) + rng.normal(0, 0.004, 132))
    underlying[40] *= 100
    level = underlying * np.exp(
        seasonality + 0.01 * (working_days - working_days.mean())
    )
    level[[20, 21]], level[60] = np.nan, -9999
    quarterly_rate = np.where(
        t % 3 == 0, (t % 12 == 0) + rng.normal(0, 0.02, 132), np.nan
    )

    histories = {1: level, 2: quarterly_rate, 3: level[:18], 4: np.full(60, 7.0)}
    catalog = [{"series_id": n, "periodicity": "M", "unit": "index"} for n in (1, 3, 4)]
    catalog.append({"series_id": 2, "periodicity": "Q", "unit": "pct_month"})
    result_df = seasonal.seasonally_adjust(
        create_monthly_df(spark, histories),
        create_df(spark, "series_catalog", catalog),
        create_df(spark, "holidays", [(day, "closed") for day in holidays]),
    )
    by_series = dict(
        list(
            result_df.toArrow()
            .to_pandas()
            .set_index("period_start")
            .groupby("series_id")
        )
    )

    assert [group.model.iloc[0] for group in by_series.values()] == [
        "multiplicative",
        "additive",
        "none",
        "multiplicative",
    ]
    expected_outliers = {
        month(40): "additive",
        month(60): "additive",
        month(80): "level_shift",
    }
    assert by_series[1].outlier.dropna().to_dict() == expected_outliers
    errors = (
        by_series[1].adjusted[[*map(month, t[level > 0])]] / underlying[level > 0] - 1
    )
    assert np.sqrt(np.mean(errors**2)) < 0.004
    assert (by_series[1].calendar / by_series[1].value).std() > 0.005
    assert by_series[2].adjusted.std() < 0.03
    assert list(by_series[3].adjusted) == list(by_series[3].value)
    assert (
        np.allclose(by_series[4][["adjusted", "trend"]], 7)
        and by_series[4].outlier.isna().all()
    )


def test_nowcast_updates_with_each_indicator_load(spark):
    def get_release_time(month_offset: int, delay_days: int) -> datetime:
        return datetime.combine(month(month_offset), time()) + timedelta(delay_days)

    indicator = 100 * np.exp(np.cumsum(np.random.default_rng(0).normal(0, 0.02, 243)))
    quarterly_totals = indicator.reshape(-1, 3).sum(axis=1)
    rows = [
        make_bronze_row(1, month(n), x, get_release_time(n, 35), n)
        for n, x in enumerate(indicator)
    ]
    rows += [
        make_bronze_row(2, month(3 * n), x, get_release_time(3 * n, 140))
        for n, x in enumerate(quarterly_totals)
    ]
    rows.append(
        make_bronze_row(1, month(241), indicator[241], get_release_time(242, 36), 1000)
    )
    catalog = [
        {"series_id": 1, "periodicity": "M"},
        {"series_id": 2, "periodicity": "Q", "benchmark_id": 1},
    ]
    updates = nowcast(
        create_df(spark, "bronze_observations", rows),
        create_df(spark, "series_catalog", catalog),
        as_of=get_release_time(242, 40),
    )
    updates = updates.orderBy("update_no").toArrow().to_pandas()

    assert set(updates.quarter_start) == {month(240)}
    assert list(updates.load_id[1:]) == [238, 239, 240, 241, 242]
    assert list(updates.is_current) == [False] * 5 + [True]
    assert updates.nowcast[0] + updates.impact.sum() == pytest.approx(
        updates.nowcast[5]
    )
    assert updates.nowcast[5] == pytest.approx(quarterly_totals[-1], rel=0.01)


def test_nowcasts_beat_seasonal_baseline_out_of_sample(spark, data_dirs):
    inputs = Inputs(spark, data_dirs["sf0.1"])
    as_of = datetime(2025, 10, 25)
    updates_df = nowcast(inputs.bronze, inputs.catalog, as_of)
    actuals_df = get_current_observations(inputs.bronze).withColumnRenamed(
        "obs_date", "quarter_start"
    )
    pdf = (
        updates_df.join(actuals_df, ["series_id", "quarter_start"])
        .toArrow()
        .to_pandas()
    )
    pdf = pdf[pdf.quarter_start == date(2025, 7, 1)]

    error = (pdf.nowcast / pdf.value - 1).abs()
    assert pdf.is_current.sum() > 100 and pdf.known_at.max() < as_of
    assert error[pdf.is_current].median() < 0.9 * error[pdf.update_no == 0].median()


def test_later_loads_do_not_change_earlier_nowcast_updates(sample):
    cutoff = datetime(2026, 4, 10)
    early, late = (
        nowcast(sample.bronze, sample.catalog, as_of)
        .drop("is_current")
        .toArrow()
        .to_pandas()
        for as_of in (cutoff, datetime(2026, 5, 26))
    )
    join_keys = ["series_id", "quarter_start"]
    shared_keys = early[join_keys].merge(late[join_keys]).drop_duplicates()
    early = early.merge(shared_keys)
    late = late.merge(shared_keys)
    assert len(late) > len(early) > 2 * len(shared_keys) > 0
    before_cutoff = late[late.known_at < cutoff].reset_index(drop=True)
    assert_same_table(pa.Table.from_pandas(before_cutoff), pa.Table.from_pandas(early))


def test_blockwise_covariance_matches_dense_covariance():
    rng = np.random.default_rng(0)
    t = np.sort(rng.choice(200, 130, replace=False))
    seasonal_dummies = np.eye(12)[t % 12] - 1 / 12
    variances = np.array([0.3, 1e-3, 1e-4, 1e-2])
    t_min = np.minimum.outer(t, t)
    t_max = np.maximum.outer(t, t)
    seasonal_gram = seasonal_dummies @ seasonal_dummies.T
    kernels = [
        t_min + 1,
        t_min**2 * (3 * t_max - t_min) / 6,
        t_min * t_max * seasonal_gram,
        t_min * seasonal_gram,
    ]
    kernels = variances[:, None, None] * kernels
    dense = kernels.sum(axis=0) + 0.7 * np.eye(130)
    blockwise = Covariance(variances, t, seasonal_dummies)

    event_regressors = np.hstack([np.eye(130), np.tri(130)])
    weights = rng.normal(size=130)
    solution = np.linalg.solve(dense, event_regressors)
    assert np.allclose(blockwise.solve(event_regressors), solution)
    assert np.allclose(
        blockwise.event_precisions(), (event_regressors * solution).sum(axis=0)
    )
    assert blockwise.log_determinant == pytest.approx(np.linalg.slogdet(dense)[1])
    components = (kernels @ weights).reshape(2, 2, -1).sum(axis=1)
    assert np.allclose(
        estimate_stochastic_components(variances, t, seasonal_dummies, weights),
        components,
    )


def test_seasonal_adjustment_handles_long_series_and_flags_erratic_series(spark):
    rng = np.random.default_rng(0)
    t = np.arange(12_000)
    values = np.sin(2 * np.pi * t / 12) + rng.normal(0, 0.01, len(t))
    erratic = values[:120].copy()
    erratic[rng.choice(120, 45, replace=False)] += 1.3 ** np.arange(45)
    catalog = [
        {"series_id": n, "periodicity": "M", "unit": "pct_month"} for n in (1, 2, 3)
    ]
    result_df = seasonal.seasonally_adjust(
        create_monthly_df(spark, {1: values[:1210], 2: values, 3: erratic}),
        create_df(spark, "series_catalog", catalog),
        create_df(spark, "holidays", []),
    )
    pdf = result_df.toArrow().to_pandas()
    assert set(pdf.model) == {"additive"} and list(pdf.is_erratic) == list(
        pdf.series_id == 3
    )
    assert pdf.adjusted[pdf.series_id < 3].abs().max() < 0.06


def test_adjusted_sample_data_has_no_residual_seasonality(spark, data_dirs):
    def is_seasonal(pdf, column: str) -> bool:
        """Run a Kruskal-Wallis test on first differences at the 0.001 significance level."""
        ranks = pdf[column].diff().dropna().rank()
        by_season = ranks.groupby(pdf.period_start.map(lambda day: day.month))
        ss_between = (by_season.size() * (by_season.mean() - ranks.mean()) ** 2).sum()
        return (
            ss_between
            > {4: 16.3, 12: 31.3}[by_season.ngroups]
            * len(ranks)
            * (len(ranks) + 1)
            / 12
        )

    pdf = model_seasonal_adjustment(spark, data_dirs["sf0.01"]).toArrow().to_pandas()
    fitted = pdf[pdf.model != "none"].sort_values("period_start").groupby("series_id")
    assert sum(is_seasonal(group, "value") for _, group in fitted) > 20
    assert not any(is_seasonal(group, "adjusted") for _, group in fitted)


@pytest.mark.parametrize(
    "common_part, growth", [(1.5, 1.3), (0, 1.75)], ids=["groups", "noise"]
)
def test_neighbour_search_scales_subquadratically(spark, lake, common_part, growth):
    n_pairs = []
    for n_series in (2000, 16_000):
        noise, group_signal = np.random.default_rng(0).normal(size=(2, n_series, 120))
        matrix = noise + common_part * group_signal[np.arange(n_series) // 40]
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        profiles_table = pa.table(
            {"series_id": np.arange(n_series), "weights": list(matrix)}
        )
        profiles_df = spark.createDataFrame(profiles_table).withColumn(
            "months", F.expr("sequence(1, 120)")
        )
        neighbours_df = neighbours.find_similar_series(
            profiles_df, report=lake.table("report")
        )
        report = lake.table("report").read().first()
        subset = neighbours_df.where("series_id < 500").toArrow()

        fifth_best = np.sort(matrix[:500] @ matrix.T)[
            subset["series_id"].to_numpy(), -6
        ]
        hit_rate = np.mean(subset["similarity"].to_numpy() >= fifth_best - 0.05)
        assert hit_rate > 0.85 and report.hit_rate == pytest.approx(hit_rate, abs=0.05)
        assert neighbours_df.count() == 5 * n_series
        n_pairs.append(report.n_pairs)
    assert n_pairs[1] / n_pairs[0] < 8**growth
