"""Write micro-batches to lake tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from serieslake.session import (
    SHUFFLE_PARTITIONS,
    session_settings,
    get_shuffle_partitions,
    limit_task_size,
)
from serieslake.sources.lake import Lake
from serieslake.sources.tables import CommitMetadata, Table

# Streaming and caching disable adaptive query execution, but batch processing needs it to split
# skewed partitions and coalesce small ones.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": True,
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
}


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a named stream: its ``source`` rows and its prepared ``rows``.

    Spark replays the last batch after a crash. To stay idempotent, writers commit ``notes`` with
    the rows and skip tables that have already committed the batch.
    """

    stream: str
    number: int
    source: DataFrame
    rows: DataFrame

    @property
    def notes(self) -> CommitMetadata:
        """The commit metadata that marks this batch as applied."""
        return {self._note_key: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to the table."""
        return table.notes().get(self._note_key, -1) < self.number

    @property
    def _note_key(self) -> str:
        return f"last_batch_of_{self.stream}"


def start(
    lake: Lake,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to ``write_batch``.

    Progress is checkpointed in the lake. ``prepare`` is an optional batch transformation applied
    first. Its result is cached, so ``write_batch`` can reuse it. A larger batch is cached in more
    blocks, not larger ones.
    """

    def process_batch(source: DataFrame, batch_id: int) -> None:
        with session_settings(source.sparkSession, _BATCH_SETTINGS), limit_task_size(
            source
        ):
            prepared = (prepare(source) if prepare else source).persist()
            try:
                # Fully evaluate every batch, even a replayed one, so the query's state is committed.
                prepared.count()
                write_batch(MicroBatch(name, batch_id, source, prepared))
            finally:
                prepared.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", lake.path(f"_checkpoints/{name}"))
        .trigger(**trigger)
    )
    with session_settings(
        lake.spark, {SHUFFLE_PARTITIONS: get_shuffle_partitions(lake.spark)}
    ):
        return writer.start()


def process_backlog(
    job: Callable[[Lake, DataFrame], StreamingQuery], lake: Lake, stream: DataFrame
) -> None:
    """Run a job until it has processed all available data, regardless of backlog size.

    The file source partitions each batch using the session settings in effect at that time, so the
    overrides stay in place until the job ends.
    """
    with limit_task_size(stream):
        job(lake, stream).awaitTermination()
