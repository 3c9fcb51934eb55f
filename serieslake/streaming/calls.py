"""Streaming jobs over the API call log. Duplicates of a call may arrive arbitrarily late."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from serieslake.functions.dates import timestamp_ntz_literal
from serieslake.operators.calls import (
    episode_gap,
    filter_failed_calls,
    aggregate_failure_bursts,
    aggregate_health_windows,
    merge_episodes,
)
from serieslake.operators.responses import (
    is_valid_response,
    unnest_numbered_records,
    with_records,
)
from serieslake.session import materialize
from serieslake.sources.lake import Lake
from serieslake.sources.tables import Table
from serieslake.streaming.runner import MicroBatch, start


def streamed_bronze(lake: Lake) -> Table:
    """Return the table that ``ingest_responses`` appends to, partitioned by request month."""
    return lake.table("streamed_bronze", partition_by="month", rebalance=False)


def fetch_health_table(lake: Lake) -> Table:
    """Return the table of windowed metrics written by ``monitor_health``."""
    return lake.table("fetch_health", partition_by="month")


def failure_episodes_table(lake: Lake) -> Table:
    """Return the table written by ``track_episodes``, partitioned by episode start month."""
    return lake.table("failure_episodes", partition_by="month")


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls by ``response_id`` using Spark's state store.

    Streaming deduplication has no map-side step. Deduplicating each Arrow batch statelessly first
    prevents a heavily duplicated call from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["response_id"], return_index=True)[1])

    return calls.mapInArrow(deduplicate_batches, calls.schema).dropDuplicates(
        ["response_id"]
    )


def _with_month(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("month", F.trunc(F.to_date(time_col), "month"))


def ingest_responses(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append records from valid responses to bronze and quarantine invalid responses.

    A table of processed call IDs deduplicates across batches and is written last. Duplicates of a
    call share its month, so each batch reads only the matching month partitions of that table.
    """
    bronze = streamed_bronze(lake)
    quarantine = lake.quarantine("responses", partition_by="month")
    processed_calls = lake.table("streamed_calls", partition_by="month")

    def parse_responses(calls: DataFrame) -> DataFrame:
        parsed = with_records(calls.dropDuplicates(["response_id"]))
        parsed = parsed.withColumnRenamed("outcome", "reason")
        return parsed.withColumn("body", F.when(~is_valid_response(), F.col("body")))

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(processed_calls):
            return
        calls = batch.rows
        if processed_calls.exists():
            batch_keys = _with_month(calls, "requested_at").select(
                "response_id", "month"
            )
            calls = calls.join(
                materialize(processed_calls.read(batch_keys)),
                "response_id",
                "left_anti",
            )
        appends = (
            (quarantine, calls.filter(~is_valid_response()).drop("records")),
            (bronze, unnest_numbered_records(calls)),
            (processed_calls, calls.select("response_id", "requested_at")),
        )
        for table, df in appends:
            if batch.is_new_to(table):
                table.append(_with_month(df, "requested_at"), batch.notes)

    return start(
        lake, "responses", responses, write_batch, every, prepare=parse_responses
    )


def monitor_health(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain failure and latency metrics over one-hour windows that slide every 15 minutes."""
    health_table = fetch_health_table(lake)

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(health_table):
            health_table.upsert(
                _with_month(batch.rows, "window_start"), ["window_start"], batch.notes
            )

    calls = _deduplicate_calls(
        responses.select("response_id", "requested_at", "status", "elapsed_ms")
    )
    return start(lake, "health", aggregate_health_windows(calls), write_batch, every)


def track_episodes(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize failed calls into episodes per series; late calls may extend or merge stored ones.

    Spark's built-in session windows would either drop late calls or emit every episode in every batch.
    """
    episodes = failure_episodes_table(lake)

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(episodes):
            return
        bursts = aggregate_failure_bursts(batch.rows)
        if not episodes.exists():
            episodes.replace(
                _with_month(merge_episodes(bursts), "started_at"), batch.notes
            )
        elif min_requested_at := batch.rows.agg(F.min("requested_at")).first()[0]:
            is_mergeable = (
                F.col("ended_at")
                >= timestamp_ntz_literal(min_requested_at) - episode_gap()
            )
            candidates = episodes.read(batch.rows.select("series_id")).filter(
                is_mergeable
            )
            merged = merge_episodes(candidates.drop("month").unionByName(bursts))
            key_cols = ["series_id", "started_at"]
            episodes.upsert(
                _with_month(merged, "started_at"),
                key_cols,
                batch.notes,
                delete=candidates,
            )

    calls = responses.select("response_id", "series_id", "requested_at", "status")
    return start(
        lake,
        "episodes",
        _deduplicate_calls(filter_failed_calls(calls)),
        write_batch,
        every,
    )
