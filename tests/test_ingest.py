"""Tests for fetching, landing and full refresh. The API and its responses are synthetic."""

import csv
import email
import io
import json
import urllib.error
import urllib.request
import urllib.response
import uuid
from pathlib import Path

import pytest

from serieslake.jobs import wide_landing
from serieslake.plans.fetching import REFRESH_KEEP_LAST_GOOD_SQL
from serieslake.session import session_settings
from serieslake.sources.tables import CSV_CELLS_SETTING
from tests.rows import (
    make_response_body,
    make_api_call,
    create_df,
    collect_sorted_tuples,
)

SAMPLE_RECORDS = [
    ("27/05/2016", "0.052531"),
    ("30/05/2016", "0.052531"),
    ("31/05/2016", "0.052531"),
]


@pytest.fixture
def catalog(spark):
    return create_df(
        spark, "series_catalog", [(series_id,) for series_id in range(1, 7)]
    )


def test_wide_landing_has_one_column_per_key_and_preserves_raw_values(spark, lake):
    body = r"""[{"valor": 1, "val\u006fr": 1.50, "Valor": " a,\"b\"\n", "series_id": true}, {},
        {"": "x", "a.`b": {"k y": [1e3, "\u00e9 😀", null]}, "none": null, "empty": ""}]"""
    calls = [
        make_api_call(1, 7, body),
        make_api_call(1, 7, body),
        make_api_call(2, 7, '[{"lost": 1}]', status=500),
    ]
    wide_landing.land_all_fields(
        lake, create_df(spark, "api_responses", [make_api_call(3, 7, '[{"old": 1}]')])
    )
    wide_landing.land_all_fields(lake, create_df(spark, "api_responses", calls))
    with pytest.raises(ValueError, match="more than 2 different keys"):
        wide_landing.land_all_fields(
            lake, create_df(spark, "api_responses", calls), most_keys=2
        )

    assert collect_sorted_tuples(wide_landing.read_landing_unpivoted(lake)) == [
        (1, 1, "Valor", 7, ' a,"b"\n'),
        (1, 1, "series_id", 7, "true"),
        (1, 1, "valor", 7, "1.50"),
        (1, 3, "", 7, "x"),
        (1, 3, "a.`b", 7, r'{"k y":[1e3,"\u00e9 😀",null]}'),
    ]
    quarantined_df = lake.quarantine("bad_responses").read()
    assert collect_sorted_tuples(quarantined_df, "response_id", "reason") == [
        (2, "http_error")
    ]
    paths = Path(wide_landing.wide_landing(lake).path).glob("*.csv")
    files = [list(csv.reader(io.StringIO(path.read_text()))) for path in paths]
    keys = ("", "Valor", "a.`b", "empty", "none", "series_id", "valor")
    assert {tuple(header[3:]) for header, *_ in files} == {keys}
    assert (
        sum(len(records) for _, *records in files)
        == lake.stored()["wide_landing"].count()
        == 3
    )


def count_records_per_file(table) -> list[int]:
    counts_df = (
        table.read().selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    return sorted(count for _, count in counts_df.collect())


def test_wide_landing_splits_files_at_cell_limit(spark, lake):
    body = make_response_body(*(("01/01/2020", f"line\n{n:03d}") for n in range(250)))
    with session_settings(spark, {CSV_CELLS_SETTING: 500}):
        wide_landing.land_all_fields(
            lake, create_df(spark, "api_responses", [make_api_call(1, 7, body)])
        )
    assert count_records_per_file(wide_landing.wide_landing(lake)) == [50, 100, 100]
    values_df = wide_landing.read_landing_unpivoted(lake).filter("field_name = 'valor'")
    assert collect_sorted_tuples(values_df, "field_text") == [
        (f"line\n{n:03d}",) for n in range(250)
    ]
