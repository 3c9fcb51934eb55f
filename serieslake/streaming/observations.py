"""Streaming jobs over bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from serieslake.jobs.incremental import current_observations, merge_observations
from serieslake.operators import revisions
from serieslake.operators.conform import (
    conform,
    filter_invalid_rows,
    get_current_observations,
    filter_valid_rows,
)
from serieslake.operators.periods import compute_annual_mean, with_obs_year
from serieslake.operators.quality import find_bound_violations
from serieslake.operators.revisions import OBSERVATION_KEY
from serieslake.session import materialize
from serieslake.sources.lake import Lake
from serieslake.sources.tables import Table
from serieslake.streaming.runner import MicroBatch, start


def running_gold_table(lake: Lake) -> Table:
    """Return the table of running means written by ``maintain_annual_means``."""
    return lake.table("running_gold", partition_by="ano")


def revision_alerts_table(lake: Lake) -> Table:
    """Return the alerts table written by ``monitor_revisions``."""
    return lake.table("revision_alerts", partition_by="obs_year")


def bound_alerts(lake: Lake) -> Table:
    """Return the alerts table that ``monitor_bounds`` appends to."""
    return lake.table("bound_alerts", partition_by="obs_year")


def upsert_observations(
    lake: Lake, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert valid rows into the current observations and quarantine invalid rows.

    The target table is the only state: a stale redelivery never overwrites a newer row, however
    late it arrives.
    """
    silver = current_observations(lake)
    quarantine = lake.quarantine("streamed_rows")

    def deduplicate_observations(df: DataFrame) -> DataFrame:
        return with_obs_year(get_current_observations(df))

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(quarantine):
            quarantine.append(filter_invalid_rows(batch.source), batch.notes)
        if batch.is_new_to(silver):
            merge_observations(lake, batch.rows, batch.notes)

    return start(
        lake,
        "observations",
        bronze,
        write_batch,
        every,
        prepare=deduplicate_observations,
    )


def maintain_annual_means(
    lake: Lake, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the mean of all conformed rows per series and year, with a sum and count as state."""
    gold = running_gold_table(lake)

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(gold):
            gold.upsert(batch.rows, ["series_id", "ano"], batch.notes)

    means = compute_annual_mean(conform(bronze), count_name="n_rows")
    return start(lake, "annual_means", means, write_batch, every)


def monitor_revisions(
    lake: Lake, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each observation ingested with more than one distinct value.

    A history table records when each value was first and last ingested. A late row can change which
    value came first, so the alerts for all observations in a batch are recomputed from that history.
    """
    history = lake.table("value_sightings", partition_by="obs_year")
    alerts = revision_alerts_table(lake)

    def aggregate_value_history(df: DataFrame) -> DataFrame:
        return with_obs_year(revisions.sightings(filter_valid_rows(df)))

    def write_batch(batch: MicroBatch) -> None:
        updates = batch.rows
        if history.exists():
            existing = history.read(batch.rows.select(*OBSERVATION_KEY, "obs_year"))
            merged = revisions.merge_sightings(existing.unionByName(batch.rows))
            updates = materialize(with_obs_year(merged))
        if batch.is_new_to(history):
            history.upsert(updates, [*OBSERVATION_KEY, "value"], batch.notes)
        if batch.is_new_to(alerts):
            alerts.upsert(
                with_obs_year(revisions.find_revised_observations(updates)),
                OBSERVATION_KEY,
                batch.notes,
            )

    return start(
        lake,
        "revisions",
        bronze.drop("load_id"),
        write_batch,
        every,
        prepare=aggregate_value_history,
    )


def monitor_bounds(
    lake: Lake, bronze: DataFrame, catalog: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Log each value outside its series' bounds once, deduplicating against the alerts table."""
    alerts = bound_alerts(lake)

    def find_violations(df: DataFrame) -> DataFrame:
        return with_obs_year(find_bound_violations(df, catalog))

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(alerts):
            alerts.append(batch.rows, batch.notes, unless=[*OBSERVATION_KEY, "value"])

    observations = bronze.select("series_id", "data", "valor")
    return start(
        lake, "bounds", observations, write_batch, every, prepare=find_violations
    )
