"""Input table readers. Each table is a ``NAME.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.session import get_int_setting
from serieslake.sources.files import Folder

SCHEMAS = {
    "bronze_observations": (
        "series_id bigint, data string, valor string, load_id bigint, ingested_at timestamp_ntz"
    ),
    "api_responses": (
        "response_id bigint, series_id bigint, start_date date, end_date date, url string, "
        "requested_at timestamp_ntz, status int, elapsed_ms int, body string"
    ),
    "landing_files": "file_id bigint, series_id bigint, landed_at timestamp_ntz, csv_text string",
    "series_catalog": (
        "series_id bigint, title string, theme string, periodicity string, unit string, "
        "release_id bigint, benchmark_id bigint, parent_id bigint, weight double, "
        "lower_bound double, upper_bound double"
    ),
    "series_lookups": (
        "lookup_id bigint, series_id bigint, start_date date, end_date date, "
        "asked_at timestamp_ntz, amount decimal(18,2)"
    ),
    "series_deflators": "series_id bigint, deflator_id bigint",
    "holidays": "holiday_date date, holiday_name string",
    "orders": "o_orderdate timestamp_ntz, o_totalprice double",
}

BATCH_SETTING = "spark.serieslake.batchBytes"
DEFAULT_BATCH_BYTES = 16 * 2**30
# By default, the file source ignores files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"


class Inputs:
    """Reads the input tables in a data directory with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Read a table as a file stream, with about ``batch_bytes`` per micro-batch.

        ``batch_bytes`` defaults to the ``spark.serieslake.batchBytes`` setting.
        """
        source = Folder(self.spark, self.path(name))
        batch_bytes = batch_bytes or get_int_setting(
            self.spark, BATCH_SETTING, DEFAULT_BATCH_BYTES
        )
        # The file source accepts directories and glob patterns, but not a single file path.
        path = (
            f"{self.data_dir}/{{{name}}}.parquet" if source.is_file() else source.path
        )
        options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": _MAX_FILE_AGE}
        return (
            self.spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
        )

    @property
    def bronze(self) -> DataFrame:
        """All ingested observations, as raw strings."""
        return self.table("bronze_observations")

    @property
    def bronze_path(self) -> str:
        """The path of ``bronze``, for jobs that track its files."""
        return self.path("bronze_observations")

    @property
    def bronze_stream(self) -> DataFrame:
        """``bronze`` as a stream."""
        return self.stream("bronze_observations")

    @property
    def responses(self) -> DataFrame:
        """The API request log, including response bodies."""
        return self.table("api_responses")

    @property
    def response_stream(self) -> DataFrame:
        """``responses`` as a stream."""
        return self.stream("api_responses")

    @property
    def landing_files(self) -> DataFrame:
        """CSV files awaiting ingestion, one per row."""
        return self.table("landing_files")

    @property
    def catalog(self) -> DataFrame:
        """One row of metadata per series."""
        return self.table("series_catalog")

    @property
    def lookups(self) -> DataFrame:
        """Series lookup requests from dashboards and reports."""
        return self.table("series_lookups")

    @property
    def deflators(self) -> DataFrame:
        """The mapping from each daily rate to its inflation series."""
        return self.table("series_deflators")

    @property
    def holidays(self) -> DataFrame:
        """The bank holiday calendar."""
        return self.table("holidays")


def read_dropped_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``series_id=N/*.csv`` files under ``path`` into the ``landing_files`` schema."""
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.csv")
    modified_at = F.col("_metadata.file_modification_time")
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("series_id").cast("bigint").alias("series_id"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("landed_at"),
        F.col("value").alias("csv_text"),
    )
