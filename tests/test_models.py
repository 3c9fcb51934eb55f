"""Test queries with no SQL equivalent against brute-force implementations and held-out data."""

import statistics

import numpy as np
import pandas as pd
import pytest

from serieslake.plans import estimates, modelling
from serieslake.plans.common import (
    WITH_CHANGES,
    WITH_MONTHS,
    WITH_OBSERVATIONS,
    WITH_VALID,
)
from tests.compare import assert_same_table, run_sql
from tests.rows import create_arrow_table


def run_sql_as_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def run_query_as_pandas(query, spark, data_dir: str) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def load_observations(data_dir: str) -> pd.DataFrame:
    sql = f"{WITH_OBSERVATIONS} SELECT *, year(obs_date) AS year FROM obs ORDER BY obs_date"
    return run_sql_as_pandas(data_dir, sql)


def load_filtered_months(data_dir: str, condition: str) -> pd.DataFrame:
    return run_sql_as_pandas(
        data_dir,
        f"""{WITH_MONTHS} SELECT months.*, year(month_start) * 12 + month(month_start) AS number
        FROM months JOIN series_catalog USING (series_id) WHERE {condition} ORDER BY number""",
    )


def compute_expected_profiles(data_dir: str) -> pd.DataFrame:
    """Return normalised changes with a row per profiled series and a column per month (NaN if missing)."""
    changes = run_sql_as_pandas(data_dir, f"{WITH_CHANGES} FROM changes")
    wide = changes.pivot(index="series_id", columns="month_start", values="change")
    wide = wide[(wide.count(axis=1) >= 24) & (wide.nunique(axis=1) > 1)]
    centred = wide.sub(wide.mean(axis=1), axis=0)
    return centred.div(np.sqrt((centred**2).sum(axis=1)), axis=0)


def test_exponential_smoothing_matches_holt_recursion(spark, data_dir):
    expected = []
    for series_id, group in load_observations(data_dir).groupby("series_id"):
        level, slope = group.value.iloc[0], 0.0
        expected.append((series_id, group.obs_date.iloc[0], level, None, level, slope))
        for obs_date, value in zip(group.obs_date[1:], group.value[1:]):
            forecast, prev_level = level + slope, level
            level = 0.3 * value + 0.7 * forecast
            slope = 0.1 * (level - prev_level) + 0.9 * slope
            expected.append((series_id, obs_date, value, forecast, level, slope))
    schema = "series_id bigint, obs_date date, value double, forecast double, level double, slope double"
    smoothed_df = modelling.exponential_smoothing(spark, data_dir)
    assert_same_table(smoothed_df, create_arrow_table(schema, expected))


def test_trend_matches_penalised_least_squares_solution(spark, data_dir):
    result = run_query_as_pandas(modelling.trend_and_cycle, spark, data_dir)
    months = load_filtered_months(data_dir, "periodicity = 'M'")
    months = months.groupby("series_id").filter(lambda group: len(group) >= 3)
    joined = months.merge(
        result, on=["series_id", "month_start", "value"], validate="1:1"
    )
    assert len(joined) == len(months) == len(result)
    assert np.allclose(
        joined.trend + joined.cycle, joined.value, atol=1e-9 * joined.value.abs().max()
    )

    for _, group in joined.groupby("series_id"):
        offsets = (group.number - group.number.min()).to_numpy()
        if offsets.max() > 1000:
            continue
        identity = np.eye(offsets.max() + 1)
        design_matrix = np.vstack(
            [identity[offsets], 120 * np.diff(identity, 2, axis=0)]
        )
        trend = np.linalg.lstsq(
            design_matrix, np.pad(group.value, (0, offsets.max() - 1))
        )[0]
        assert (
            np.abs(trend[offsets] - group.trend).max() <= 1e-8 * group.value.abs().max()
        )


def test_clipped_means_match_per_group_sigma_clipping(spark, data_dir):
    expected = []
    for (series_id, year), group in load_observations(data_dir).groupby(
        ["series_id", "year"]
    ):
        values, n_rounds = list(group.value), 0
        while len(values) > 1:
            mean, threshold = statistics.mean(values), 3 * statistics.stdev(values)
            inliers = [value for value in values if abs(value - mean) <= threshold]
            if inliers == values:
                break
            values, n_rounds = inliers, n_rounds + 1
        expected.append(
            (
                series_id,
                year,
                len(group),
                len(values),
                n_rounds,
                statistics.mean(values),
            )
        )
    schema = (
        "series_id bigint, obs_year int, n_obs bigint, n_kept bigint, n_rounds int, "
        "clipped_mean double"
    )
    assert_same_table(
        modelling.clipped_annual_mean(spark, data_dir),
        create_arrow_table(schema, expected),
    )


def test_level_breaks_match_brute_force_binary_segmentation(spark, data_dir):
    def split_segments(pdf: pd.DataFrame) -> list[pd.DataFrame]:
        values = pdf.value.to_numpy()
        costs = {
            split: values[:split].var() * split
            + values[split:].var() * (len(values) - split)
            for split in range(12, len(values) - 11)
        }
        if not costs or len(set(values)) == 1:
            return [pdf]
        split = min(costs, key=costs.get)
        if costs[split] >= 0.8 * values.var() * len(values):
            return [pdf]
        return split_segments(pdf[:split]) + split_segments(pdf[split:])

    months = load_filtered_months(data_dir, "unit IN ('pct_day', 'pct_month')")
    expected = [
        (
            series_id,
            min(segment.month_start),
            max(segment.month_start),
            len(segment),
            segment.value.mean(),
        )
        for series_id, group in months.groupby("series_id")
        for segment in split_segments(group)
    ]
    schema = "series_id bigint, first_month date, last_month date, n_months bigint, mean_value double"
    assert_same_table(
        modelling.level_breaks(spark, data_dir), create_arrow_table(schema, expected)
    )


def test_similar_series_approximate_exact_nearest_neighbours(spark, data_dir):
    profiles = compute_expected_profiles(data_dir).fillna(0)
    exact_similarity = profiles.to_numpy() @ profiles.to_numpy().T
    np.fill_diagonal(exact_similarity, -np.inf)
    result = run_query_as_pandas(modelling.approx_similar_series, spark, data_dir)
    series_idx, neighbour_idx = (
        profiles.index.get_indexer(result[name])
        for name in ("series_id", "neighbor_id")
    )

    n_neighbours = result.groupby("series_id").neighbor_id.nunique()
    assert n_neighbours.to_dict() == dict.fromkeys(profiles.index, 5)
    assert np.allclose(
        result.similarity,
        exact_similarity[series_idx, neighbour_idx],
        rtol=0,
        atol=1e-10,
    )
    assert (
        np.mean(result.similarity >= np.sort(exact_similarity)[series_idx, -5] - 0.05)
        >= 0.9
    )
    sort_keys = ["series_id", "similarity", "neighbor_id"]
    ranked = result.sort_values(sort_keys, ascending=[True, False, True])
    assert list(ranked.place) == [1, 2, 3, 4, 5] * len(profiles)


def test_cluster_assignments_converge_to_nearest_centroid(spark, data_dir):
    profiles = compute_expected_profiles(data_dir).fillna(0)
    result = run_query_as_pandas(modelling.series_clusters, spark, data_dir)
    result = result.set_index("series_id").sort_index()
    assert list(result.index) == list(profiles.index)
    assert set(result.cluster_no) == set(range(8))

    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[range(len(result)), result.cluster_no], atol=1e-10
    )
    assert np.mean(result.distance <= distances.min(axis=1) + 1e-10) >= 0.98


def test_common_factors_are_first_principal_components(spark, data_dir):
    profiles = compute_expected_profiles(data_dir)
    themes = (
        run_sql_as_pandas(data_dir, "FROM series_catalog").set_index("series_id").theme
    )
    by_theme = profiles.groupby(themes.reindex(profiles.index))
    result = run_query_as_pandas(modelling.common_factors, spark, data_dir)
    assert set(result.theme) == set(by_theme.size().index)

    for theme, members in by_theme:
        members = members.dropna(axis=1, how="all").fillna(0)
        theme_result = result[result.theme == theme].sort_values("month_start")
        assert list(theme_result.month_start) == list(members.columns)
        explained_variance = np.linalg.norm(members, 2) ** 2 / len(members)
        assert np.linalg.norm(theme_result.factor) == pytest.approx(1)
        assert np.mean(
            (members.to_numpy() @ theme_result.factor) ** 2
        ) == pytest.approx(explained_variance)
        assert np.allclose(theme_result.explained, explained_variance)


def test_pooled_forecasts_cover_test_period(spark, data_dir):
    result = modelling.pooled_forecast_backtest(spark, data_dir).toArrow()
    expected_sql = f"""{WITH_MONTHS}
        SELECT series_id, m.month_start, m.value AS actual, p.value AS naive
        FROM months m JOIN months p USING (series_id) JOIN series_catalog USING (series_id)
        WHERE p.month_start = m.month_start - INTERVAL 1 MONTH AND unit = 'pct_month'
            AND year(m.month_start) >= 2022"""
    assert_same_table(result.drop_columns("forecast"), run_sql(data_dir, expected_sql))
    assert np.isfinite(result["forecast"]).all()


def test_pooled_forecasts_beat_naive_baseline(spark, data_dirs):
    result = run_query_as_pandas(
        modelling.pooled_forecast_backtest, spark, data_dirs["sf0.01"]
    )
    errors = result[["forecast", "naive"]].sub(result.actual, axis=0).abs().median()
    assert errors.forecast < 0.9 * errors.naive


def test_revision_risk_scores_all_held_out_observations(spark, data_dir):
    result = modelling.revision_risk(spark, data_dir).toArrow()
    expected_sql = f"""{WITH_VALID}
        SELECT series_id, obs_date, min(ingested_at) AS first_seen,
            count(DISTINCT value) > 1 AS revised
        FROM valid GROUP BY ALL HAVING first_seen >= '2025-07-01'"""
    assert_same_table(result.drop_columns("risk"), run_sql(data_dir, expected_sql))
    assert result["risk"].to_pandas().between(0, 1).all()


def test_revision_risk_has_high_auc_on_held_out_data(spark, data_dirs):
    result = run_query_as_pandas(modelling.revision_risk, spark, data_dirs["sf0.01"])
    n_revised = result.revised.sum()
    n_unrevised = (~result.revised).sum()
    assert (
        result.risk.rank()[result.revised].mean() - (n_revised + 1) / 2
    ) / n_unrevised > 0.85


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""{WITH_VALID} SELECT unit, year(obs_date) AS year, list(value ORDER BY value) AS sorted
        FROM valid LEFT JOIN series_catalog USING (series_id) GROUP BY ALL""",
    )
    groups = {(row["unit"], row["year"]): row["sorted"] for row in exact.to_pylist()}
    result = estimates.approx_value_quantiles(spark, data_dir).collect()
    for unit, year, n_rows, *quantiles in result:
        values = np.array(groups.pop((unit, year)))
        assert n_rows == len(values)
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - probability * n_rows).min() <= 0.002 * n_rows + 1
    assert not groups


def test_approx_distinct_coverage_is_within_tolerance(spark, data_dir):
    exact = run_sql_as_pandas(
        data_dir,
        f"""{WITH_VALID}
        SELECT month_start, count(*) AS n_rows, count(DISTINCT series_id) AS est_series,
            count(DISTINCT (series_id, obs_date)) AS est_observations,
            (sum(count(*) FILTER (turn = 1)) OVER (ORDER BY month_start))::BIGINT
                AS est_observations_to_date
        FROM (
            SELECT *, date_trunc('month', ingested_at)::DATE AS month_start,
                row_number() OVER (PARTITION BY series_id, obs_date ORDER BY ingested_at) AS turn
            FROM valid)
        GROUP BY month_start ORDER BY month_start""",
    )
    result = run_query_as_pandas(estimates.approx_distinct_coverage, spark, data_dir)
    result = result.sort_values("month_start", ignore_index=True)
    pd.testing.assert_frame_equal(result.iloc[:, :2], exact.iloc[:, :2])
    pd.testing.assert_frame_equal(result, exact, check_exact=False, rtol=0.03, atol=1)
