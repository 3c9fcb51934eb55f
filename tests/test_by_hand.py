"""Test queries on small inputs against hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from serieslake.plans.registry import QUERIES
from tests.rows import (
    LOOKBACK_START,
    RUN_DATE,
    make_response_body,
    make_bronze_row,
    make_api_call,
    month,
    collect_sorted_tuples,
    write_tables,
)

day = date.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on ``{series: {date: value}}``, with the same catalog entry for each series."""

    def run_query(name: str, series=(), catalog_entry=(), **tables) -> list:
        series = dict(series)
        rows = [
            make_bronze_row(series_id, obs_date, value)
            for series_id, values in series.items()
            for obs_date, value in values.items()
        ]
        catalog = [
            {"series_id": series_id, **dict(catalog_entry)} for series_id in series
        ]
        tables = {"bronze_observations": rows, "series_catalog": catalog} | tables
        result = collect_sorted_tuples(
            QUERIES[name](spark, write_tables(tmp_path, **tables))
        )
        return [pytest.approx(row, abs=1e-9) for row in result]

    return run_query


def index_by_month(*values) -> dict:
    return {
        month(offset): value for offset, value in enumerate(values) if value is not None
    }


def test_period_means_handle_week_spanning_year_boundary(run):
    values = {day("2024-12-31"): 1, day("2025-01-05"): 2, day("2025-01-06"): 6}
    assert run("period_means", {1: values}) == [
        (1, "month", day("2024-12-01"), 1, 1.0),
        (1, "month", day("2025-01-01"), 2, 4.0),
        (1, "quarter", day("2024-10-01"), 1, 1.0),
        (1, "quarter", day("2025-01-01"), 2, 4.0),
        (1, "week", day("2024-12-30"), 2, 1.5),
        (1, "week", day("2025-01-06"), 1, 6.0),
        (1, "year", day("2024-01-01"), 1, 1.0),
        (1, "year", day("2025-01-01"), 2, 4.0),
    ]


def test_annual_changes_handle_negative_zero_and_missing_prior_year(run):
    values = {month(0): -1, month(1): -3, month(12): 0, month(24): 5, month(48): 7}
    assert run("annual_changes", {1: values}) == [
        (1, 2015, -2.0, None, None),
        (1, 2016, 0.0, 2.0, -100.0),
        (1, 2017, 5.0, 5.0, None),
        (1, 2019, 7.0, None, None),
    ]


def test_quarterly_ohlc(run):
    assert run(
        "quarterly_bars", {1: index_by_month(2, 9, 4, None, None, None, None, -1)}
    ) == [
        (1, month(0), 2.0, 9.0, 2.0, 4.0, month(2), 15.0, 3),
        (1, month(6), -1.0, -1.0, -1.0, -1.0, month(7), -1.0, 1),
    ]


def test_time_weighted_mean_forward_fills_year_without_observations(run):
    assert run(
        "time_weighted_annual_mean", {1: {day("2019-12-30"): 1, day("2021-01-04"): 9}}
    ) == [
        (1, 2019, 2, 1.0),
        (1, 2020, 366, 1.0),
        (1, 2021, 4, 3.0),
    ]


def test_rate_plateaus_ignore_gaps_and_number_formatting(run):
    values = index_by_month("1.5", None, "15e-1", 2, 1.5)
    assert run("rate_plateaus", {1: values}, {"unit": "pct_day"}) == [
        (1, month(0), month(2), 2, 1.5, None),
        (1, month(3), month(3), 1, 2.0, 0.5),
        (1, month(4), month(4), 1, 1.5, -0.5),
    ]


def test_unchanged_rate_does_not_end_rate_cycle(run):
    series = {1: index_by_month(1, 2, 2, None, 5, 4), 2: index_by_month(3, 3)}
    assert run("rate_cycles", series, {"unit": "pct_day"}) == [
        (1, month(1), month(4), "up", 2, 1.0, 5.0),
        (1, month(5), month(5), "down", 1, 5.0, 4.0),
    ]


def test_daily_rates_compound_monthly_and_year_to_date(run):
    values = {
        day("2015-01-05"): 1,
        day("2015-01-09"): 1,
        month(1): 0,
        month(2): -100,
        month(12): -1,
    }
    assert run("compound_daily_rates", {1: values}, {"unit": "pct_day"}) == [
        (1, month(0), 2, 2.01, 100 * (1.01**252 - 1), 2.01),
        (1, month(1), 1, 0.0, 0.0, 2.01),
        (1, month(12), 1, -1.0, 100 * (0.99**252 - 1), -1.0),
    ]


def test_twelve_month_accumulation_requires_consecutive_months(run):
    values = index_by_month(100, 50, *[0] * 10, -50, None, 10)
    assert run("twelve_month_accumulation", {1: values}, {"unit": "pct_month"})[
        10:
    ] == [
        (1, month(10), 0.0, None, 300.0),
        (1, month(11), 0.0, 200.0, 300.0),
        (1, month(12), -50.0, -25.0, 150.0),
        (1, month(14), 10.0, None, 165.0),
    ]


def test_real_rate_compounds_daily_and_is_deflated_by_closing_values(run):
    rate = index_by_month(10, *[0] * 12) | {day("2015-01-02"): 20}
    inflation = index_by_month(99, *[0] * 11) | {
        day("2015-01-02"): 10,
        day("2015-01-03"): -100,
    }
    tables = {
        "series_catalog": [{"series_id": 1, "unit": "pct_day"}],
        "series_deflators": [(1, 2)],
    }
    assert run("real_interest_rates", {1: rate, 2: inflation}, **tables)[10:] == [
        (1, month(10), 2, None, None, None),
        (1, month(11), 2, 32.0, 10.0, 20.0),
        (1, month(12), 2, 0.0, None, None),
    ]


def test_rolling_volatility_requires_21_returns(run):
    rows = run(
        "rolling_volatility", {1: index_by_month(*[4] * 21, 0, 1)}, {"unit": "price"}
    )
    assert rows[20:] == [
        (1, month(20), 0.0, None, 0.0),
        (1, month(22), -math.log(4), math.log(4) / math.sqrt(21), -0.75),
    ]


def test_seasonal_adjustment_removes_december_peak_from_linear_trend(run):
    values = index_by_month(
        *(offset + 12 * (offset % 12 == 11) for offset in range(24))
    )
    rows = run("seasonal_adjustment", {1: values}, {"periodicity": "M"})
    assert [rows[0], rows[11]] == [
        (1, month(0), 0.0, None, -1.0, 1.0),
        (1, month(11), 23.0, 12.0, 11.0, 12.0),
    ]


def test_refresh_diff_detects_expired_removed_revised_and_added_rows(run):
    old_body = make_response_body(
        ("26/05/2016", "1"),
        ("27/05/2016", "2"),
        ("01/01/2020", "3"),
        ("02/01/2020", "4"),
    )
    new_body = make_response_body(
        ("01/01/2020", "3.0"), ("02/01/2020", "5"), ("25/05/2026", "6")
    )
    previous_window = {
        "start_date": LOOKBACK_START - timedelta(1),
        "end_date": RUN_DATE - timedelta(1),
    }
    calls = [
        make_api_call(1, 1, old_body, **previous_window),
        make_api_call(2, 1, "[]", 1),
        make_api_call(3, 1, new_body, 2),
    ]
    assert run("refresh_diff", api_responses=calls) == [
        (3, day("2016-05-26"), 1, "expired", 1.0, None),
        (3, day("2016-05-27"), 1, "removed", 2.0, None),
        (3, day("2020-01-02"), 1, "revised", 4.0, 5.0),
        (3, day("2026-05-25"), 1, "added", None, 6.0),
    ]


def test_coverage_counts_periods_rather_than_observations(run):
    # 2021 has 53 Fridays and 261 weekdays, and began on a Friday.
    values = dict.fromkeys(
        map(day, ["2021-01-01", "2021-01-02", "2021-01-04", "2021-04-01"]), 1
    )
    assert run(
        "annual_coverage",
        dict.fromkeys(range(6), values),
        series_catalog=[
            {"series_id": n, "periodicity": code} for n, code in enumerate("DWMQA")
        ],
        holidays=[(day("2021-01-01"), "new year")],
    ) == [
        (0, 2021, 4, 1.0, 260, 2 / 260),
        (1, 2021, 4, 1.0, 53, 3 / 53),
        (2, 2021, 4, 1.0, 12, 2 / 12),
        (3, 2021, 4, 1.0, 4, 0.5),
        (4, 2021, 4, 1.0, 1, 1.0),
        (5, 2021, 4, 1.0, None, None),
    ]


def test_spliced_history_prefers_series_id_with_latest_observation(run):
    series = {
        5: index_by_month(*range(14)),
        3: index_by_month(None, None, *range(2, 16)),
    }
    assert run("spliced_histories", series) == [
        (3, month(n), n, 5 if n < 2 else 3) for n in range(16)
    ]
