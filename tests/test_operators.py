"""Test operators on small inputs with hand-computed expected results."""

import math
from datetime import date

import pytest

from serieslake.operators import conform, periods, quality, responses, windows
from serieslake.operators.frames import preview
from tests.rows import make_bronze_row, make_api_call, create_df, collect_sorted_tuples

OBSERVATIONS_SCHEMA = "series_id bigint, obs_date date, value double"

# Synthetic records with duplicates, an invalid date, a decimal comma, NaN and nulls.
DIRTY_RECORDS = [
    ("30/12/2019", "1.0"),
    ("31/12/2019", "3.0"),
    ("02/01/2020", "4.0"),
    ("02/01/2020", "4.0"),
    ("29/02/2020", "7.0"),
    ("02/03/2020", None),
    ("31/04/2020", "9.0"),
    ("04/01/2021", "0,05"),
    ("03/01/2022", "NaN"),
    ("04/01/2022", "2.0"),
    (None, "5.0"),
]


def create_bronze_df(spark, records):
    return create_df(
        spark,
        "bronze_observations",
        [make_bronze_row(1, *record) for record in records],
    )


def test_annual_mean_includes_all_conformed_rows(spark):
    silver_df = conform.conform(
        create_df(spark, "data string, valor string", DIRTY_RECORDS)
    )
    assert silver_df.dtypes == [("data", "date"), ("valor", "double")]
    assert (silver_df.count(), conform.drop_missing(silver_df).count()) == (11, 6)

    gold_df = periods.compute_annual_mean(silver_df, keys=(), mean_name="mean_rate")
    assert gold_df.dtypes == [("ano", "int"), ("mean_rate", "double")]
    *non_nan_means, (last_year, last_mean) = collect_sorted_tuples(gold_df)
    assert non_nan_means == [(None, 7.0), (2019, 2.0), (2020, 5.0), (2021, None)]
    assert last_year == 2022 and math.isnan(last_mean)


@pytest.mark.parametrize(
    "extra, mean_2020", [([], 5.5), ([("29/02/2020", "8.0")], 4.0)]
)
def test_validation_deduplicates_and_rejects_conflicting_values(
    spark, extra, mean_2020
):
    validation = quality.validate(
        create_bronze_df(spark, DIRTY_RECORDS + extra),
        create_df(spark, "series_catalog", []),
    )
    means = collect_sorted_tuples(
        periods.compute_series_annual_means(validation.accepted),
        "obs_year",
        "mean_value",
    )
    assert means == [(2019, 2.0), (2020, mean_2020), (2022, 2.0)]


def test_conform_supports_custom_formats_and_failing_on_parse_errors(spark):
    df = create_df(
        spark, "day string, note string, rate double", [("2020.02.01", "x", 1.5), {}]
    )
    typed_df = conform.conform(df, "day", "rate", pattern="yyyy.MM.dd", on_error="fail")
    assert collect_sorted_tuples(typed_df) == [
        (None, None, None),
        (date(2020, 2, 1), "x", 1.5),
    ]
    with pytest.raises(Exception, match="cannot type day: 2020.02.01"):
        conform.conform(df, "day", "rate", on_error="fail").collect()


def test_standardize_names_rejects_column_name_collisions(spark):
    df = spark.range(1).selectExpr("1 AS ` Data`", "2 AS VALOR", "3 AS `%`")
    assert conform.standardize_names(df).columns == ["obs_date", "value", "col_3"]
    with pytest.raises(ValueError, match="valor"):
        conform.standardize_names(df, {"data": "valor"})


def test_row_and_range_windows_differ_at_date_gaps(spark):
    records = [(1, 4, 2.0), (1, 5, 4.0), (1, 8, 0.0), (1, 9, 8.0), (2, 5, 10.0)]
    df = create_df(
        spark,
        OBSERVATIONS_SCHEMA,
        [(key, date(2024, 1, day), x) for key, day, x in records],
    )
    changes = [row[-2:] for row in collect_sorted_tuples(windows.compute_changes(df))]
    assert changes == [
        (None, None),
        (2.0, 100.0),
        (-4.0, -100.0),
        (8.0, None),
        (None, None),
    ]
    means = [
        row[-3:-1]
        for row in collect_sorted_tuples(
            windows.compute_moving_means(df, rows=3, days=3)
        )
    ]
    assert means == [(2.0, 2.0), (3.0, 3.0), (2.0, 0.0), (4.0, 4.0), (10.0, 10.0)]
    assert collect_sorted_tuples(preview(df, 2, order_by=["value"]), "value") == [
        (0.0,),
        (2.0,),
    ]


def test_field_drift_keeps_last_duplicate_json_key_and_deduplicates_calls(spark):
    api_call = make_api_call(1, 1, '[{"a":1,"b":"1","a":[]},{"a":[2],"":null}]')
    drift_df = responses.detect_field_drift(
        create_df(spark, "api_responses", [api_call] * 3)
    )
    result = collect_sorted_tuples(
        drift_df, "field_name", "json_type", "n_records", "n_responses"
    )
    assert result == [("", "null", 1, 1), ("a", "array", 2, 1), ("b", "string", 1, 1)]
