"""Cross-series queries over benchmarks, releases, themes and related series."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.operators import benchmarks, cross_section, graphs
from serieslake.operators.conform import (
    compute_monthly_changes,
    get_monthly_values,
    get_current_observations,
)
from serieslake.plans.common import (
    LEVEL_UNITS,
    WITH_CHANGES,
    WITH_MONTHS,
    WITH_OBSERVATIONS,
    read_filtered_bronze,
)
from serieslake.session import materialize
from serieslake.sources.inputs import Inputs


def benchmark_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's benchmark spread, aligning calendars with an as-of join."""
    inputs = Inputs(spark, data_dir)
    return benchmarks.compute_spreads(
        get_current_observations(inputs.bronze), inputs.catalog
    )


BENCHMARK_SPREAD_SQL = f"""{WITH_OBSERVATIONS},
followers AS (
    SELECT obs.*, c.benchmark_id FROM obs JOIN series_catalog c USING (series_id)
    JOIN series_catalog b ON b.series_id = c.benchmark_id AND b.unit = c.unit)
SELECT f.series_id, f.obs_date, f.value, benchmark_id, b.obs_date AS benchmark_date,
    b.value AS benchmark_value, f.value - b.value AS spread
FROM followers f ASOF LEFT JOIN obs b ON b.series_id = benchmark_id AND f.obs_date >= b.obs_date
"""


def deflate_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert money series to real terms, using their price index's latest month as the base."""
    inputs = Inputs(spark, data_dir)
    amounts = get_current_observations(read_filtered_bronze(inputs, unit=["money"]))
    indexes = get_monthly_values(read_filtered_bronze(inputs, unit=["index"]))
    return benchmarks.deflate(amounts, indexes, inputs.catalog)


DEFLATE_MONEY_SQL = f"""{WITH_MONTHS},
bases AS (
    SELECT series_id, max(month_start) AS base_month, arg_max(value, month_start) AS base
    FROM months WHERE value > 0 GROUP BY ALL)
SELECT o.series_id, obs_date, o.value, base_month, o.value * base / m.value AS real_value
FROM obs o
JOIN series_catalog c ON c.series_id = o.series_id AND c.unit = 'money'
JOIN series_catalog i ON i.series_id = c.benchmark_id AND i.unit = 'index'
LEFT JOIN bases ON bases.series_id = i.series_id
LEFT JOIN months m ON m.series_id = i.series_id AND m.value > 0
    AND m.month_start = date_trunc('month', obs_date)
"""


def benchmark_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' monthly changes with its benchmark's at lags of -6 to +6 months."""
    inputs = Inputs(spark, data_dir)
    return benchmarks.compute_lead_lag(
        compute_monthly_changes(get_monthly_values(inputs.bronze)), inputs.catalog
    )


_CORRELATION = """
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
        THEN corr(a.change, b.change) END"""

BENCHMARK_LEAD_LAG_SQL = f"""{WITH_CHANGES}
SELECT a.series_id, lag_months, count(*) AS n_months, {_CORRELATION} AS correlation,
    CASE WHEN min(b.change) < max(b.change) THEN regr_slope(a.change, b.change) END AS slope
FROM (
    SELECT changes.*, benchmark_id, unnest(range(-6, 7))::INT AS lag_months
    FROM changes JOIN series_catalog USING (series_id)) a
JOIN changes b
    ON b.series_id = benchmark_id AND b.month_start = a.month_start - to_months(lag_months)
GROUP BY a.series_id, lag_months HAVING n_months >= 24
"""


def release_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of monthly changes within each release."""
    inputs = Inputs(spark, data_dir)
    changes = compute_monthly_changes(get_monthly_values(inputs.bronze))
    return cross_section.release_correlations(changes, inputs.catalog)


RELEASE_CORRELATIONS_SQL = f"""{WITH_CHANGES},
members AS (SELECT changes.*, release_id FROM changes JOIN series_catalog USING (series_id))
SELECT a.series_id AS series_a, b.series_id AS series_b, release_id, count(*) AS n_months,
    {_CORRELATION} AS correlation
FROM members a JOIN members b USING (release_id, month_start) WHERE a.series_id < b.series_id
GROUP BY series_a, series_b, release_id HAVING n_months >= 24
"""


def theme_diffusion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly diffusion index per theme and unit, with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return cross_section.compute_diffusion_cube(
        compute_monthly_changes(get_monthly_values(inputs.bronze)), inputs.catalog
    )


THEME_DIFFUSION_CUBE_SQL = f"""{WITH_CHANGES}
SELECT month_start, theme, unit, count(*) AS n_series,
    count(*) FILTER (change > 0) AS n_rising, count(*) FILTER (change < 0) AS n_falling,
    100 * (n_rising + count(*) FILTER (change = 0) / 2) / n_series AS diffusion
FROM (
    SELECT changes.*, coalesce(theme, 'unknown') AS theme, coalesce(unit, 'unknown') AS unit
    FROM changes LEFT JOIN series_catalog USING (series_id))
GROUP BY month_start, CUBE (theme, unit)
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten level series per theme and month by absolute year-on-year growth rate."""
    inputs = Inputs(spark, data_dir)
    levels = get_monthly_values(read_filtered_bronze(inputs, unit=LEVEL_UNITS))
    return cross_section.top_movers(levels, inputs.catalog)


TOP_MOVERS_SQL = f"""{WITH_MONTHS},
moves AS (
    SELECT theme, m.month_start, series_id, m.value / p.value - 1 AS growth
    FROM months m JOIN months p USING (series_id) JOIN series_catalog USING (series_id)
    WHERE p.month_start = m.month_start - INTERVAL 12 MONTHS AND m.value > 0 AND p.value > 0
        AND unit IN {LEVEL_UNITS})
SELECT theme, month_start, (row_number() OVER w)::INT AS place, series_id, growth FROM moves
WINDOW w AS (PARTITION BY theme, month_start ORDER BY abs(growth) DESC, series_id)
QUALIFY place <= 10
"""


def recoded_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series IDs linked by matching history, directly or transitively."""
    return graphs.find_recoded_groups(
        get_current_observations(Inputs(spark, data_dir).bronze)
    )


RECODED_SERIES_GROUPS_SQL = f"""{WITH_OBSERVATIONS},
stretches AS (
    SELECT series_id, list(obs_date) OVER w AS dates, list(value) OVER w AS numbers FROM obs
    WINDOW w AS (PARTITION BY series_id ORDER BY obs_date ROWS 11 PRECEDING)
    QUALIFY len(dates) = 12 AND list_unique(numbers) >= 6),
links AS MATERIALIZED (
    SELECT DISTINCT a.series_id AS one, b.series_id AS other
    FROM stretches a JOIN stretches b USING (dates, numbers)),
reached(series_id, relative_id) AS (
    SELECT DISTINCT series_id, series_id FROM obs
    UNION SELECT series_id, other FROM reached JOIN links ON one = relative_id)
SELECT series_id, min(relative_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""


def spliced_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice each group of recoded series IDs into a single history."""
    current = materialize(
        get_current_observations(Inputs(spark, data_dir).bronze).drop("ingested_at")
    )
    return graphs.splice_series(current, graphs.find_recoded_groups(current))


SPLICED_HISTORIES_SQL = f"""{WITH_OBSERVATIONS}
SELECT group_id, obs_date, value, series_id
FROM obs JOIN ({RECODED_SERIES_GROUPS_SQL}) USING (series_id)
JOIN (SELECT series_id, max(obs_date) AS last_date FROM obs GROUP BY ALL) USING (series_id)
QUALIFY row_number() OVER (
    PARTITION BY group_id, obs_date ORDER BY last_date DESC, series_id DESC) = 1
"""


def composite_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each composite series' monthly values from the leaves of its hierarchy."""
    inputs = Inputs(spark, data_dir)
    return graphs.roll_up(get_monthly_values(inputs.bronze), inputs.catalog)


COMPOSITE_ROLLUP_SQL = f"""{WITH_MONTHS},
walks(leaf_id, node, share, visited) AS (
    SELECT series_id, series_id, 1::DOUBLE, [series_id] FROM series_catalog c
    WHERE NOT EXISTS (FROM series_catalog WHERE parent_id = c.series_id)
    UNION ALL
    SELECT leaf_id, p.series_id, share * c.weight, list_append(visited, p.series_id)
    FROM walks JOIN series_catalog c ON c.series_id = node
    JOIN series_catalog p ON p.series_id = c.parent_id
    WHERE c.weight > 0 AND isfinite(c.weight) AND NOT list_contains(visited, p.series_id))
SELECT node AS series_id, month_start, count(*) AS n_leaves, sum(share) AS covered_weight,
    sum(share * value) / sum(share) AS value
FROM walks JOIN months ON months.series_id = leaf_id WHERE node <> leaf_id
GROUP BY node, month_start
"""
