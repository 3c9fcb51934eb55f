"""Data lake directory layout and table accessors."""

import logging

from pyspark.sql import DataFrame, SparkSession

from serieslake.session import new_scratch_path
from serieslake.sources.files import Folder
from serieslake.sources.tables import DeltaTable, PlainTable, Table

log = logging.getLogger(__name__)

LAYER_FORMATS = {"parquet": Table, "delta": DeltaTable}

_MAX_LOGGED_REJECTS = 20


class Lake:
    """A data lake root directory with one subdirectory per table.

    ``layer_format`` is the storage format of the silver and gold layers. Bronze is always a plain
    Parquet directory and the landing zone a plain CSV directory.
    """

    def __init__(self, spark: SparkSession, root: str, layer_format: str = "parquet"):
        if layer_format not in LAYER_FORMATS:
            raise ValueError(f"layer_format must be one of {sorted(LAYER_FORMATS)}")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.layer_format = layer_format

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        """Return the path of a table or checkpoint."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        rebalance: bool | None = None,
    ) -> Table:
        """Return a handle to the named versioned table, which may not exist yet."""
        return Table(self.spark, self.path(name), partition_by, file_format, rebalance)

    def plain_table(self, name: str, file_format: str = "parquet") -> PlainTable:
        """Return a handle to the named table as a plain directory that any tool can read."""
        return PlainTable(self.spark, self.path(name), file_format)

    def layer(
        self, name: str, partition_by: str | None = None, rebalance: bool | None = None
    ) -> Table | DeltaTable:
        """Return a handle to the named table in the lake's ``layer_format``."""
        table_cls = LAYER_FORMATS[self.layer_format]
        return table_cls(self.spark, self.path(name), partition_by, rebalance=rebalance)

    @property
    def landing(self) -> PlainTable:
        """The records from the latest fetch, as CSV."""
        return self.plain_table("landing", "csv")

    @property
    def bronze(self) -> PlainTable:
        """The raw records ingested from the landing zone."""
        return self.plain_table("bronze")

    @property
    def silver(self) -> Table | DeltaTable:
        """All bronze rows, with typed date and value columns."""
        return self.layer("silver")

    @property
    def gold(self) -> Table | DeltaTable:
        """The annual mean of each series."""
        return self.layer("gold")

    def stored(self) -> dict[str, DataFrame]:
        """Return the current snapshot of every committed table, keyed by name."""
        layers = {"silver": self.silver, "gold": self.gold}
        return {
            name: table.read()
            for name in Folder(self.spark, self.root).names()
            for table in (layers.get(name) or self.table(name), self.plain_table(name))
            if table.exists()
        }

    def quarantine(self, name: str, partition_by: str | None = None) -> Table:
        """Return the quarantine table for a job's rejected rows."""
        return self.table(f"quarantine_{name}", partition_by, rebalance=True)

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Overwrite a quarantine table with ``rejected_df`` and log a summary."""
        self.quarantine(name).replace(rejected_df)
        self.report(name)

    def report(self, name: str) -> None:
        """Log a quarantine table's row counts by rejection reason, along with sample rows."""
        table = self.quarantine(name)
        df = table.read()
        if sample_rows := df.take(_MAX_LOGGED_REJECTS):
            sample_text = "".join(
                f"\n  {str(row.asDict()):.200}" for row in sample_rows
            )
            has_reasons = "reason" in df.columns
            counts = (
                dict(df.groupBy("reason").count().collect())
                if has_reasons
                else df.count()
            )
            log.warning(
                "rows set aside in %s: %s, such as:%s", table.path, counts, sample_text
            )
