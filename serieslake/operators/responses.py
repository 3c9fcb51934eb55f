"""Validate, decode and compare API responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.functions import json_text
from serieslake.functions.dates import minute_no
from serieslake.functions.parsing import parse_date
from serieslake.operators.asof import sliced_asof_join
from serieslake.operators.conform import LOOKBACK_DAYS, filter_valid_rows
from serieslake.operators.frames import repartition_by_keys, with_columns_no_pushdown
from serieslake.session import materialize

RECORD_FIELDS = ("data", "valor")
FIRST_ERROR_STATUS = 400


def with_records(
    responses: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Add each response's decoded ``records`` and its ``outcome``.

    The outcome is ``ok`` or ``empty`` for an array of objects with a success status. Otherwise
    ``records`` is null and the outcome is ``no_answer``, ``http_error``, ``not_json`` or
    ``not_records``.
    """
    status = F.col("status")
    body = F.col("body")
    records = F.col("records")
    decoded = F.when(status < FIRST_ERROR_STATUS, json_text.json_records(body, fields))
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(F.array_size(records) > 0, "ok")
        .when(records.isNotNull(), "empty")
        .when(json_text.is_json(body), "not_records")
        .otherwise("not_json")
    )
    return with_columns_no_pushdown(responses, {"records": decoded}).withColumn(
        "outcome", outcome
    )


def is_valid_response() -> Column:
    """Return whether a row from ``with_records`` is a valid, possibly empty, response."""
    return F.col("records").isNotNull()


def has_records() -> Column:
    """Return whether a row from ``with_records`` is a valid response with at least one record."""
    return is_valid_response() & (F.array_size("records") > 0)


def unnest_records(responses: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode ``with_records`` output, placing each record's fields after the given columns."""
    return responses.select(*columns, F.inline("records"))


def unnest_numbered_records(responses: DataFrame) -> DataFrame:
    """Explode responses to one row per record, keyed by response id and 1-based position."""
    records = responses.select("*", F.posexplode("records").alias("position", "record"))
    record_no = (F.col("position") + 1).alias("record_no")
    return records.select(
        "response_id", record_no, "series_id", "record.*", "requested_at"
    )


def filter_full_refreshes(responses: DataFrame) -> DataFrame:
    """Return the calls that requested the full lookback window, excluding incremental polls."""
    return responses.filter(F.datediff("end_date", "start_date") == LOOKBACK_DAYS)


def call_sort_key() -> Column:
    """Return a key that sorts calls by request time, with ``response_id`` as the tiebreaker."""
    return F.struct("requested_at", "response_id")


def get_latest_per_series(responses: DataFrame) -> DataFrame:
    """Return the latest non-empty response for each series."""
    response_struct = F.struct(
        "response_id", "requested_at", "start_date", "end_date", "records"
    )
    return (
        responses.filter(has_records())
        .groupBy("series_id")
        .agg(F.max_by(response_struct, call_sort_key()).alias("newest"))
        .select("series_id", "newest.*")
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Report each call's outcome, record count and count of records outside the requested range."""

    def is_out_of_range(record: Column) -> Column:
        obs_date = parse_date(record["data"])
        return (obs_date < F.col("start_date")) | (obs_date > F.col("end_date"))

    audit_rows = with_records(responses).select(
        "response_id",
        "series_id",
        "outcome",
        F.array_size("records").cast("bigint").alias("n_records"),
        F.array_size(F.filter("records", is_out_of_range))
        .cast("bigint")
        .alias("n_out_of_range"),
    )
    return audit_rows.distinct()


def detect_field_drift(responses: DataFrame) -> DataFrame:
    """Report counts and first/last seen times for each field and JSON type in valid responses.

    A call may be logged more than once. To avoid shuffling response bodies for deduplication,
    each call's counts are divided by the number of times it was logged.
    """
    successful = responses.filter(F.col("status") < FIRST_ERROR_STATUS)
    call_keys = ["response_id", "series_id", "requested_at"]
    decoded = json_text.json_members(F.col("body"))
    objects = successful.select(*call_keys, F.explode(decoded).alias("object"))
    members = objects.select(
        *call_keys, F.map_keys("object").alias("keys"), F.posexplode("object")
    )
    later_keys = F.slice("keys", F.col("pos") + 2, F.size("keys"))
    field_counts = (
        members.filter(~F.array_contains(later_keys, F.col("key")))
        .groupBy(
            *call_keys, "key", json_text.member_type(F.col("value")).alias("json_type")
        )
        .agg(F.count("*").alias("n_logged"))
    )
    copy_counts = successful.groupBy("response_id").agg(F.count("*").alias("n_copies"))
    return (
        field_counts.join(copy_counts.filter("n_copies > 1"), "response_id", "left")
        .groupBy(json_text.member_name(F.col("key")).alias("field_name"), "json_type")
        .agg(
            F.sum(F.expr("n_logged div coalesce(n_copies, 1)")).alias("n_records"),
            F.count("*").alias("n_responses"),
            F.count_distinct("series_id").alias("n_series"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
    )


def diff_full_refreshes(responses: DataFrame) -> DataFrame:
    """Return the dates added, revised, removed or expired between consecutive full refreshes."""
    refreshes = materialize(
        with_records(filter_full_refreshes(responses))
        .filter(has_records())
        .select(
            "response_id",
            "series_id",
            "start_date",
            call_sort_key().alias("call"),
            "records",
        )
        .dropDuplicates(["response_id"])
    )
    refresh_pairs = sliced_asof_join(
        refreshes.drop("records"),
        refreshes.select("series_id", "call"),
        keys=["series_id"],
        on=("call", "call"),
        into="previous",
        spread_by=["response_id"],
        slice_of=lambda call: minute_no(call["requested_at"]),
        strict=True,
    ).filter(F.col("previous").isNotNull())
    pair_members = refresh_pairs.select(
        F.col("response_id").alias("later_id"),
        F.col("start_date").alias("later_start"),
        F.explode(F.array("response_id", "previous.call.response_id")).alias(
            "response_id"
        ),
    )
    is_later = (F.col("response_id") == F.col("later_id")).alias("is_later")
    pair_keys = ["series_id", "later_id", "later_start"]
    joined = repartition_by_keys(refreshes, "response_id").join(
        pair_members.hint("shuffle_hash"), "response_id"
    )
    records = unnest_records(joined, *pair_keys, is_later)

    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNotNull(), "revised")
        .when(F.col("obs_date") < F.col("later_start"), "expired")
        .otherwise("removed")
    )
    return (
        filter_valid_rows(records)
        .groupBy(*pair_keys, "obs_date")
        .agg(
            F.max(F.when(~F.col("is_later"), F.col("value"))).alias("old_value"),
            F.max(F.when(F.col("is_later"), F.col("value"))).alias("new_value"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            F.col("later_id").alias("response_id"),
            "obs_date",
            "series_id",
            change_type.alias("change_type"),
            old,
            new,
        )
    )


def reconcile(responses: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count matches and mismatches per series between the lake and the latest full refresh."""
    latest_refreshes = materialize(
        get_latest_per_series(with_records(filter_full_refreshes(responses)))
    )
    source_rows = filter_valid_rows(
        unnest_records(latest_refreshes, "series_id")
    ).select("series_id", "obs_date", F.col("value").alias("source"))
    lake_rows = filter_valid_rows(bronze).select(
        "series_id", "obs_date", F.struct("ingested_at", "value").alias("lake")
    )
    values_by_date = (
        source_rows.unionByName(lake_rows, allowMissingColumns=True)
        .groupBy("series_id", "obs_date")
        .agg(F.max("source").alias("source"), F.max("lake")["value"].alias("lake"))
    )
    source, lake = F.col("source"), F.col("lake")
    in_range = F.col("obs_date").between(F.col("start_date"), F.col("end_date"))
    return (
        latest_refreshes.drop("records")
        .join(values_by_date, "series_id", "left")
        .groupBy("series_id", "response_id")
        .agg(
            F.count_if(in_range & (source == lake)).alias("n_equal"),
            F.count_if(in_range & (source != lake)).alias("n_different"),
            F.count_if(in_range & lake.isNull()).alias("n_only_source"),
            F.count_if(in_range & source.isNull()).alias("n_only_lake"),
        )
    )
